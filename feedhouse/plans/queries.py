"""Queries that run each batch job in fresh scratch directories and return its stored output."""

from contextlib import suppress
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, lit

from feedhouse import scenario
from feedhouse.errors import EmptyFeedError
from feedhouse.feeds import indicators, weather
from feedhouse.feeds.landed import (
    read_indicator_replies,
    read_price_inputs,
    read_weather_replies,
)
from feedhouse.feeds.prices import get_latest_prices
from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.models import queries as models
from feedhouse.models.weather import observation_day
from feedhouse.operators.combine import union_by_name
from feedhouse.plans import (
    alerts,
    build,
    export,
    incremental,
    ingest,
    quarantine,
    refresh,
)
from feedhouse.plans.dimensions import write_ticker_dimension
from feedhouse.quality import profile
from feedhouse.scenario import CURRENT_BUILD, PREVIOUS_BUILD
from feedhouse.schemas import INDICATORS, PRICES, WEATHER
from feedhouse.serving.published import build_api_responses
from feedhouse.session import run_concurrently
from feedhouse.sources.inputs import FlatLake, read_input
from feedhouse.sources.lake import FEEDS, Lake
from feedhouse.sources.scratch import materialize, work_folder
from feedhouse.sources.warehouse import Warehouse


def load_prices_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price lake after loading a trading day, a non-trading day and the first again."""
    lake = Lake.temporary(spark)
    for day in (scenario.TRADING_DAY, scenario.CLOSED_DAY, scenario.TRADING_DAY):
        ingest.load_prices_day(*read_price_inputs(spark, data_dir), day, lake)
    return lake.prices.read().select(*PRICES.names)


def backfill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price lake after backfilling six months of downloads in one pass."""
    lake = Lake.temporary(spark)
    ingest.backfill_prices(
        *read_price_inputs(spark, data_dir), *scenario.BACKFILL_RANGE, lake
    )
    return lake.prices.read().select(*PRICES.names)


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lake of raw prices after overwriting a few daily partitions from the downloads."""
    prices = Lake.temporary(spark).prices
    prices.overwrite(read_input(spark, data_dir, "raw_prices").drop("landed_at"))
    prices.overwrite(
        get_latest_prices(*read_price_inputs(spark, data_dir), *scenario.RELOAD_RANGE)
    )
    return prices.read().select(*PRICES.names)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather lake after all runs, with each city-day entirely from its latest reply."""
    lake = Lake.temporary(spark)
    ingest.load_weather(read_input(spark, data_dir, "weather_responses"), lake)
    return lake.weather.read().select(*WEATHER.names)


def load_new_weather_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-day statistics for a lake of raw weather after each of three hourly loads."""
    lake, stats_per_load = Lake.temporary(spark), []
    lake.weather.overwrite(
        weather.replace_nan_with_null(read_input(spark, data_dir, "raw_weather"))
    )
    responses = read_input(spark, data_dir, "weather_responses")
    stats = None
    for load_no, window in enumerate(
        pairwise([None, *scenario.POLL_BOUNDARIES, None]), start=1
    ):
        rewritten_days = []
        with suppress(EmptyFeedError):
            rewritten_days = ingest.load_weather_polls(responses, lake, *window).days
        stats = _compute_weather_stats(lake, stats, rewritten_days)
        stats_per_load.append(stats.select(lit(load_no).alias("load_no"), "*"))
    return union_by_name(stats_per_load)


def _compute_weather_stats(
    lake: Lake, previous: DataFrame | None, rewritten_days: list[date]
) -> DataFrame:
    """Compute statistics for all city-days. Given ``previous``, read only ``rewritten_days``."""
    if previous is None:
        return materialize(_compute_city_day_stats(lake.weather.read()))
    if not rewritten_days:
        return previous
    unchanged = previous.filter(
        isnull("obs_date") | ~col("obs_date").isin(rewritten_days)
    )
    return materialize(
        unchanged.unionByName(
            _compute_city_day_stats(lake.weather.read(rewritten_days))
        )
    )


def _compute_city_day_stats(observations: DataFrame) -> DataFrame:
    return observations.groupBy(observation_day().alias("obs_date"), "city").agg(
        count("*").alias("row_count"),
        F.max("observed_at").alias("latest_observation"),
        avg("temperature_c").alias("avg_temperature_c"),
    )


def merge_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lake of staged weather after upserting the fetched hourly observations."""
    lake = Lake.temporary(spark)
    lake.weather.overwrite(models.stage_weather(spark, data_dir))
    ingest.merge_weather(read_input(spark, data_dir, "weather_responses"), lake)
    return lake.weather.read().select(*WEATHER.names)


def load_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot built from each indicator's latest reply in a successful run."""
    lake = Lake.temporary(spark)
    refresh.ingest_feed("indicators", data_dir, lake)
    return lake.indicators.read().select(*INDICATORS.names)


def snapshot_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a raw indicator snapshot after a load has overwritten all of its existing rows."""
    lake = Lake.temporary(spark)
    lake.indicators.overwrite(read_input(spark, data_dir, "raw_indicators"))
    refresh.ingest_feed("indicators", data_dir, lake)
    return lake.indicators.read()


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three raw tables to a lake and return statistics for each partition."""
    lake = Lake.temporary(spark)
    raw = FlatLake(spark, data_dir)
    run_concurrently(
        spark, lambda feed: lake.table(feed).overwrite(raw.read(feed)), FEEDS
    )
    return lake.inventory()


def failed_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed weather and indicator run with its failure reason and alert message."""
    return alerts.build_failed_run_alerts(
        {
            "weather": weather.run_report(read_weather_replies(spark, data_dir)),
            "indicators": indicators.summarize_runs(
                read_indicator_replies(spark, data_dir)
            ),
        }
    )


def table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the weather mart in a warehouse and read it back independently of the lake."""
    warehouse = Warehouse.temporary(spark)
    raw = read_input(spark, data_dir, "raw_weather")
    build.publish_unchecked("weather", raw, warehouse, CURRENT_BUILD)
    return warehouse.read("weather_summary")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each of the five tables in two consecutive nightly builds."""
    return build.read_table_history(_run_two_builds(spark, data_dir))


def serve_published_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four endpoints' responses from the data published by two nightly builds."""
    requests = read_input(spark, data_dir, "api_requests")
    return build_api_responses(_run_two_builds(spark, data_dir), requests)


def profile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of every column in the five stored tables."""
    return profile.profile_warehouse(_build_unchecked_warehouse(spark, data_dir))


def ticker_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored SCD Type 2 ticker dimension: company and sector with validity periods."""
    return write_ticker_dimension(
        models.stage_prices(spark, data_dir), Warehouse.temporary(spark)
    )


def _run_two_builds(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    for as_of in (PREVIOUS_BUILD, CURRENT_BUILD):
        build.build_warehouse(FlatLake(spark, data_dir), warehouse, as_of)
    return warehouse


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two nightly builds and return the market mart from the last to pass the quality gate."""
    warehouse = Warehouse.temporary(spark)
    for as_of in (PREVIOUS_BUILD, CURRENT_BUILD):
        build.build_feed("prices", FlatLake(spark, data_dir), warehouse, as_of)
    release = warehouse.release("prices")
    as_of = (
        timestamp_ntz_lit(release.as_of) if release else lit(None).cast("timestamp_ntz")
    )
    return warehouse.read_or_empty("market_summary").withColumn(
        "published_as_of", as_of
    )


def quarantine_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market mart built after quarantining invalid raw prices."""
    warehouse = Warehouse.temporary(spark)
    raw = read_input(spark, data_dir, "raw_prices")
    quarantine.quarantine_and_build(raw, warehouse, CURRENT_BUILD)
    return warehouse.read("market_summary")


def incremental_market_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market mart rows changed by prices that landed since the previous build."""
    return _changes_since_previous_build(spark, data_dir, "prices")


def incremental_weather_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather mart rows changed by observations that landed since the previous build."""
    return _changes_since_previous_build(spark, data_dir, "weather")


def _changes_since_previous_build(
    spark: SparkSession, data_dir: str, feed: str
) -> DataFrame:
    raw = FlatLake(spark, data_dir).read(feed)
    warehouse = Warehouse.temporary(spark)
    in_previous_build = build.landed_by(PREVIOUS_BUILD)
    build.publish_unchecked(
        feed, raw.filter(in_previous_build), warehouse, PREVIOUS_BUILD
    )
    apply_fn = {
        "prices": incremental.apply_prices,
        "weather": incremental.apply_weather,
    }[feed]
    return apply_fn(raw.filter(~in_previous_build), warehouse, CURRENT_BUILD).changes()


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three dashboard JSON files without quality checks and read back every field."""
    return export.read_export(spark, _run_export(spark, data_dir))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export and read back its manifest: timestamp, source and row count per file."""
    return export.read_manifest(spark, _run_export(spark, data_dir))


def _run_export(spark: SparkSession, data_dir: str) -> str:
    export_dir = work_folder(spark, "export")
    export.export_dashboard(_build_unchecked_warehouse(spark, data_dir), export_dir)
    return export_dir


def _build_unchecked_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build all five tables in full without quality checks."""
    lake = FlatLake(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def publish(feed: str) -> None:
        build.publish_unchecked(feed, lake.read(feed), warehouse, CURRENT_BUILD)

    run_concurrently(spark, publish, FEEDS)
    return warehouse


def refresh_market_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh prices end to end and return the mart, which is empty if the quality gate fails."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_feed("prices", data_dir, Lake.temporary(spark), warehouse)
    return warehouse.read_or_empty("market_summary")


def refresh_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh weather end to end and return the mart, which is empty if the quality gate fails."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_feed("weather", data_dir, Lake.temporary(spark), warehouse)
    return warehouse.read_or_empty("weather_summary")


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's lake, staging, quality gate and export results from a scheduled run."""
    lake = Lake.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    refresh.scheduled_refresh(data_dir, lake, warehouse, work_folder(spark, "export"))
    return refresh.refresh_log(warehouse).read().drop("run_id", "recorded_at")
