"""Daily overview combining the market and weather marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from feedhouse.functions.ranking import first_name_by


def daily_overview(market_mart: DataFrame, weather_mart: DataFrame) -> DataFrame:
    """Aggregate both marts by date and full outer join them, with nulls where one has no data."""
    market = market_mart.groupBy(col("trade_date").alias("calendar_date")).agg(
        F.sum("tickers").alias("tickers"),
        F.sum("total_volume").alias("total_volume"),
        first_name_by("sector", -col("avg_change_pct")).alias("best_sector"),
    )
    weather = weather_mart.groupBy(col("obs_date").alias("calendar_date")).agg(
        count("*").alias("cities"),
        avg("avg_temperature_c").alias("avg_temperature_c"),
        first_name_by("city", -col("max_temperature_c")).alias("hottest_city"),
    )
    return market.join(weather, "calendar_date", "full")
