"""The weather mart: one summary row per city and day."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedhouse.functions.numeric import mean_as_decimal, round_as_decimal

WEATHER_SUMMARY_KEY = ("obs_date", "city")


def observation_day() -> Column:
    """Return the local date of ``observed_at``."""
    return col("observed_at").cast("date")


def weather_summary(weather: DataFrame) -> DataFrame:
    """Aggregate staged temperature, humidity and wind by city and day, rounded to one decimal.

    Partial days are kept, and ``hours_reported`` is the number of observations in each group.
    """
    return weather.groupBy(observation_day().alias("obs_date"), "city").agg(
        *_daily_aggregates()
    )


@cache
def _daily_aggregates() -> tuple[Column, ...]:
    return (
        round_as_decimal(F.min("temperature_c"), 1).alias("min_temperature_c"),
        round_as_decimal(F.max("temperature_c"), 1).alias("max_temperature_c"),
        mean_as_decimal("temperature_c", 1).alias("avg_temperature_c"),
        mean_as_decimal("humidity_pct", 1).alias("avg_humidity_pct"),
        round_as_decimal(F.max("wind_speed_kmh"), 1).alias("max_wind_speed_kmh"),
        count("*").alias("hours_reported"),
    )
