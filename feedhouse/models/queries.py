"""Queries that build staging tables and marts directly from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.models import market, staging, weather
from feedhouse.operators.dedup import deduplicate_by_priority
from feedhouse.sources.inputs import read_input


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per ticker and trading day, keeping the highest-volume duplicate."""
    return staging.stage_prices(read_input(spark, data_dir, "raw_prices"))


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city and observation time, deduplicating overlapping fetches."""
    return staging.stage_weather(read_input(spark, data_dir, "raw_weather"))


def stage_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per indicator and year."""
    return staging.stage_indicators(read_input(spark, data_dir, "raw_indicators"))


def dedup_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated raw prices, before staging renames columns and rounds the volume."""
    return staging.deduplicate_prices(read_input(spark, data_dir, "raw_prices"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed record per city and hour, even if its measurements are missing."""
    raw = read_input(spark, data_dir, "raw_weather")
    return deduplicate_by_priority(raw, staging.WEATHER_KEY, ["landed_at"])


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged close with the ticker's previous one, across weekends and suspensions."""
    return market.with_previous_close(stage_prices(spark, data_dir)).select(
        "trade_date", "ticker", "close_price", "prev_trade_date", "prev_close"
    )


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's percent change from its previous available close."""
    return market.compute_daily_changes(stage_prices(spark, data_dir))


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market mart: trading volume, top gainer and top loser per day and sector."""
    return market.market_summary(stage_prices(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's top gainer and loser across all sectors."""
    return market.get_market_movers(stage_prices(spark, data_dir))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather mart: temperature, humidity, wind and hours reported by local day and city."""
    return weather.weather_summary(stage_weather(spark, data_dir))
