"""Queries that replay an input table through each streaming job, restarting between batches."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedhouse.feeds.landed import read_price_inputs
from feedhouse.schemas import PRICES, WEATHER
from feedhouse.sources.inputs import read_input
from feedhouse.sources.lake import Lake
from feedhouse.sources.scratch import work_folder
from feedhouse.sources.warehouse import Warehouse
from feedhouse.streaming import jobs
from feedhouse.streaming.landing import replay

# Each task holds all of a micro-batch's keys that fall in its state partition.
ROWS_PER_STATE_PARTITION = 2_000_000


def stream_load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads in ID order (not chronological order) and return the lake's prices."""
    downloads, catalog = read_price_inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    replay(
        downloads, "download_id", partial(jobs.load_prices, catalog=catalog, lake=lake)
    )
    return lake.prices.read().select("download_id", *PRICES.names)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all runs and return the lake's hourly weather with its provider and fetch time."""
    responses = read_input(spark, data_dir, "weather_responses")
    lake = Lake.temporary(spark)
    replay(responses, "run_id", partial(jobs.load_weather, lake=lake))
    fetched_at = col("landed_at").alias("fetched_at")
    return lake.weather.read().select(*WEATHER.names, "source", fetched_at)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw weather in landing order and deduplicate it by city and observation time."""
    raw_df = read_input(spark, data_dir, "raw_weather")
    path = work_folder(spark, "hours")
    job = partial(jobs.deduplicate_weather, path=path)
    min_partitions = math.ceil(raw_df.count() / ROWS_PER_STATE_PARTITION)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    replay(
        raw_df, "landed_at", job, state_partitions=num_partitions, state_on_disk=True
    )
    return spark.read.schema(WEATHER).parquet(path).select(*WEATHER.names)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw weather in landing order and return the incrementally updated weather mart."""
    raw_df = read_input(spark, data_dir, "raw_weather")
    warehouse = Warehouse.temporary(spark)
    replay(
        raw_df, "landed_at", partial(jobs.maintain_weather_mart, warehouse=warehouse)
    )
    return warehouse.read_or_empty("weather_summary")


def stream_sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw prices, including late data, and return the incrementally updated market mart."""
    raw_df = read_input(spark, data_dir, "raw_prices")
    warehouse = Warehouse.temporary(spark)
    replay(raw_df, "landed_at", partial(jobs.maintain_market_mart, warehouse=warehouse))
    return warehouse.read_or_empty("market_summary")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw weather and return the data quality report for each arrival hour."""
    raw_df = read_input(spark, data_dir, "raw_weather")
    report = jobs.get_arrival_report_table(spark, work_folder(spark, "arrivals"))
    # The state has one row per hour, regardless of the number of cities.
    replay(
        raw_df,
        "landed_at",
        partial(jobs.monitor_weather, report=report),
        state_partitions=2,
    )
    return report.read()
