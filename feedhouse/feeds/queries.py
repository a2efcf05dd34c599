"""Queries that run the feed normalisers and their reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from feedhouse.feeds import indicators, prices, weather
from feedhouse.feeds.landed import (
    read_indicator_inputs,
    read_indicator_replies,
    read_price_inputs,
    read_weather_replies,
)
from feedhouse.feeds.replies import log_invalid_replies
from feedhouse.feeds.weather_bodies import FALLBACK, PRIMARY
from feedhouse.operators.combine import union_by_name
from feedhouse.scenario import BACKFILL_RANGE
from feedhouse.schemas import WEATHER
from feedhouse.sources.inputs import read_input
from feedhouse.sources.scratch import materialize


def ohlcv_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all price downloads and add company and sector, without deduplicating overlaps."""
    downloads, catalog = read_price_inputs(spark, data_dir)
    return prices.enrich(prices.unpivot(downloads).drop("fetched_at"), catalog)


def catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw prices for tickers in the catalog, with their current company and sector."""
    raw_prices = read_input(spark, data_dir, "raw_prices").drop("landed_at")
    return prices.enrich(raw_prices, read_input(spark, data_dir, "ticker_catalog"))


def price_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, tickers and trading days per download, with zeros for non-trading days."""
    return prices.download_stats(*read_price_inputs(spark, data_dir))


def backfill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and total row counts for a backfill dry run."""
    return prices.batch_row_counts(
        prices.get_latest_prices(*read_price_inputs(spark, data_dir), *BACKFILL_RANGE)
    )


def hourly_arrays_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the primary provider's parallel arrays into hourly rows. Log invalid replies."""
    return _provider_rows(spark, data_dir, PRIMARY)


def nested_timeseries_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fallback provider's current hours, in local time and km/h. Log invalid replies."""
    return _provider_rows(spark, data_dir, FALLBACK)


def _provider_rows(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    responses = read_input(spark, data_dir, "weather_responses")
    replies = materialize(
        weather.parse_replies(responses.filter(col("provider") == provider))
    )
    log_invalid_replies(replies, f"{provider} weather")
    return weather.explode_hours(replies).select(
        "response_id", "entry_no", *WEATHER.names
    )


def provider_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's hourly rows from the primary, or from the fallback if any city failed."""
    replies = materialize(read_weather_replies(spark, data_dir))
    selected_replies = weather.select_provider_replies(
        replies, weather.run_report(replies)
    )
    return weather.explode_hours(selected_replies).drop("fetched_at")


def weather_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider, row and city counts, and latest observation per successful weather run."""
    runs = weather.run_report(read_weather_replies(spark, data_dir)).filter(
        isnull("failure")
    )
    return runs.select("run_id", "source", "row_count", "cities", "latest_observation")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored weather with the rows from both providers, keeping duplicates."""
    raw_weather = read_input(spark, data_dir, "raw_weather")
    return weather.union_sources(raw_weather, read_weather_replies(spark, data_dir))


def drop_future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw weather rows that were still forecasts when they landed."""
    return weather.drop_forecasts(
        read_input(spark, data_dir, "raw_weather"), col("landed_at")
    )


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entries from the indicator envelopes. Log failed and malformed replies."""
    responses, _ = read_indicator_inputs(spark, data_dir)
    replies = materialize(indicators.parse_replies(responses))
    log_invalid_replies(replies, "indicators")
    return indicators.explode_entries(replies)


def indicator_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all replies to yearly values with indicator names, skipping nulls and other periods."""
    return indicators.explode_years(read_indicator_replies(spark, data_dir)).drop(
        "fetched_at"
    )


def indicator_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, indicator count and latest year per successful indicator run."""
    runs = indicators.summarize_runs(read_indicator_replies(spark, data_dir)).filter(
        isnull("failure")
    )
    return runs.select("run_id", "row_count", "indicators", "latest_year")


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid replies with their failure reasons, for reporting to the providers."""
    feeds = [
        ("weather", read_weather_replies(spark, data_dir), "city"),
        ("indicators", read_indicator_replies(spark, data_dir), "indicator_code"),
    ]
    return union_by_name(
        replies.filter(isnotnull("problem")).select(
            lit(feed).alias("feed"),
            "run_id",
            "response_id",
            col(entity_column).alias("entity"),
            "fetched_at",
            "problem",
        )
        for feed, replies, entity_column in feeds
    )
