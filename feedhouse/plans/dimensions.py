"""Write the dimension tables that reports join to the warehouse tables."""

from pyspark.sql import DataFrame

from feedhouse.models.tickers import build_ticker_versions
from feedhouse.sources.tables import SnapshotTable
from feedhouse.sources.warehouse import Warehouse


def write_ticker_dimension(prices_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``<warehouse>/dimensions/tickers`` with the versions in staged prices; read it."""
    versions_df = build_ticker_versions(prices_df)
    table = SnapshotTable(
        warehouse.spark, f"{warehouse.root}/dimensions/tickers", versions_df.schema
    )
    table.overwrite(versions_df)
    return table.read()
