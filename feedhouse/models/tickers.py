"""The ticker dimension: SCD Type 2 history of each ticker's company and sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, lead, struct


def build_ticker_versions(prices_df: DataFrame) -> DataFrame:
    """Build one row per run of a ticker's consecutive staged days with the same company and sector.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version. Days with a
    null company or sector are ignored and do not close a version. Window sizes are bounded by the
    number of dates, and all windows share one shuffle by ticker.
    """
    date_window = Window.partitionBy("ticker").orderBy("trade_date")
    attributes = struct("company", "sector")
    version_window = Window.partitionBy("ticker").orderBy("version_no")
    return (
        prices_df.dropna(subset=["company", "sector"])
        .withColumn("begins", ~lag(attributes).over(date_window).eqNullSafe(attributes))
        .withColumn("version_no", count_if("begins").over(date_window).cast("int"))
        .groupBy("ticker", "version_no", "company", "sector")
        .agg(
            F.min("trade_date").alias("valid_from"),
            lead(F.min("trade_date")).over(version_window).alias("valid_to"),
            count("*").alias("sessions"),
        )
    )
