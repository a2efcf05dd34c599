"""Staging models: clean, deduplicate and cast raw data to one row per key.

Rows missing their primary measure are dropped before deduplication, so they never replace a valid
row. Deduplication takes a maximum, so the result is independent of input order and batching.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedhouse.functions.numeric import (
    is_not_null_or_nan,
    nan_to_null,
    to_int,
    round_to_bigint,
)
from feedhouse.operators.dedup import deduplicate_by_priority
from feedhouse.operators.hourly import deduplicate_hourly
from feedhouse.schemas import INDICATORS, PRICE_MEASURES, WEATHER_MEASURES

PRICE_KEY = ("trade_date", "ticker")
WEATHER_KEY = ("observed_at", "city")
INDICATOR_KEY = ("year", "indicator_code")
FEED_KEYS = {"prices": PRICE_KEY, "weather": WEATHER_KEY, "indicators": INDICATOR_KEY}

# The highest-volume duplicate covers the most of the session. The other columns are tiebreakers.
PRICE_PRIORITY = ("volume", "close", "open", "high", "low", "company", "sector")

_STORED_COLUMN_NAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "reported_volume",
}


def drop_null_prices(raw: DataFrame) -> DataFrame:
    """Drop raw prices with a null or NaN close, and convert remaining NaNs to null."""
    measures = [nan_to_null(name).alias(name) for name in PRICE_MEASURES]
    return raw.filter(is_not_null_or_nan("close")).select(
        *PRICE_KEY, "company", "sector", *measures
    )


def drop_null_weather(raw: DataFrame) -> DataFrame:
    """Drop raw observations with a null or NaN temperature, and convert remaining NaNs to null."""
    measures = [nan_to_null(name).alias(name) for name in WEATHER_MEASURES]
    return raw.filter(is_not_null_or_nan("temperature_c")).select(
        *WEATHER_KEY, *measures
    )


def drop_null_indicators(raw: DataFrame) -> DataFrame:
    """Drop raw indicator rows with a null or NaN value. Zero values are kept."""
    return raw.filter(is_not_null_or_nan("value")).select(*INDICATORS.names)


def deduplicate_prices(raw: DataFrame) -> DataFrame:
    """Deduplicate prices by ticker and trading day, keeping the raw column names and types."""
    return deduplicate_by_priority(drop_null_prices(raw), PRICE_KEY, PRICE_PRIORITY)


def storable_prices(raw: DataFrame) -> DataFrame:
    """Return staged prices plus the unrounded ``reported_volume`` used to rank later duplicates."""
    return to_storable_prices(deduplicate_prices(raw))


def to_storable_prices(deduped_df: DataFrame) -> DataFrame:
    """Convert deduplicated raw prices to the ``storable_prices`` schema."""
    return deduped_df.select(
        *PRICE_KEY,
        "company",
        "sector",
        *(col(name).alias(stored) for name, stored in _STORED_COLUMN_NAMES.items()),
        round_to_bigint("volume").alias("volume"),
    )


def to_raw_prices(storable_df: DataFrame) -> DataFrame:
    """Convert ``storable_prices`` output back to the raw schema, for restaging with newer rows."""
    measures = [
        col(stored).alias(name) for name, stored in _STORED_COLUMN_NAMES.items()
    ]
    return storable_df.select(*PRICE_KEY, "company", "sector", *measures)


def stage_prices(raw: DataFrame) -> DataFrame:
    """Stage prices, keeping the highest-volume row for each ticker and trading day."""
    return storable_prices(raw).drop("reported_volume")


def stage_prices_since(raw: DataFrame, start_date: date) -> DataFrame:
    """Stage prices from ``start_date`` onward, plus each ticker's last close before that date.

    Price changes from ``start_date`` onward need nothing else. Older history is pre-aggregated to
    one row per ticker in each input task, so very little of it is shuffled.
    """
    is_recent = col("trade_date") >= start_date
    history_df = drop_null_prices(raw.filter(~is_recent)).select(
        *PRICE_KEY, "volume", "close"
    )
    latest_df = deduplicate_by_priority(
        history_df, ["ticker"], ["trade_date", "volume", "close"]
    )
    prev_closes_df = latest_df.select(*PRICE_KEY, col("close").alias("close_price"))
    return stage_prices(raw.filter(is_recent)).unionByName(
        prev_closes_df, allowMissingColumns=True
    )


def stage_weather(raw: DataFrame, by_date: bool = False) -> DataFrame:
    """Stage one row per city and time, preferring the highest temperature, humidity, then wind.

    With ``by_date``, also add a ``date`` column and repartition and sort for the warehouse write.
    """
    return deduplicate_hourly(
        drop_null_weather(raw), *WEATHER_KEY, WEATHER_MEASURES, by_date
    )


def stage_indicators(raw: DataFrame) -> DataFrame:
    """Stage one row per indicator and year, preferring the highest value, then name.

    Fails if a year overflows a 32-bit integer.
    """
    deduped_df = deduplicate_by_priority(
        drop_null_indicators(raw), INDICATOR_KEY, ("value", "indicator_name")
    )
    return deduped_df.withColumn("year", to_int("year"))
