"""Read API and dashboard queries, computed directly from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedhouse.models import queries as models
from feedhouse.models import staging
from feedhouse.operators import series
from feedhouse.operators.combine import union_by_name
from feedhouse.scenario import CURRENT_BUILD
from feedhouse.serving import recent
from feedhouse.serving.sql import run_query
from feedhouse.sources.inputs import read_input
from feedhouse.sources.warehouse import Warehouse

SECTOR_TICKER_TOTALS = """
SELECT sector, ticker, count(*) AS sessions, sum(volume) AS total_volume,
       min(close_price) AS min_close, max(close_price) AS max_close
FROM stg_prices
WHERE sector = :sector AND trade_date >= :first_date
GROUP BY sector, ticker
"""


def _read_recent_market_summary(
    spark: SparkSession, data_dir: str, days: int
) -> DataFrame:
    return recent.get_recent_market_summary(
        read_input(spark, data_dir, "raw_prices"), days
    )


def parameterized_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query over stored staged prices for each of three sector values.

    The third is a SQL injection string. It matches nothing because it is bound as a literal.
    """
    warehouse = Warehouse.temporary(spark)
    staged = warehouse.draft("stg_prices", models.stage_prices(spark, data_dir))
    warehouse.publish("prices", {"stg_prices": staged}, CURRENT_BUILD)
    return union_by_name(
        run_query(
            warehouse,
            SECTOR_TICKER_TOTALS,
            {"sector": name, "first_date": date(2026, 1, 1)},
        )
        for name in ("Lending", "Fuels", "x' or '1'='1")
    )
