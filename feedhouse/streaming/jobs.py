"""Streaming jobs. Each takes a stream and returns a writer with no checkpoint or trigger set.

The upsert jobs delegate each micro-batch to the corresponding batch job. Those are idempotent, so
reprocessing a micro-batch after a restart neither loses nor duplicates data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, hour, isnull
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.functions.numeric import nan_to_null
from feedhouse.functions.temporal import as_event_time, to_epoch_hour, from_epoch_hour
from feedhouse.models.staging import drop_null_weather
from feedhouse.operators.combine import upsert_rows
from feedhouse.plans import incremental, ingest
from feedhouse.quality.checks import is_out_of_range
from feedhouse.quality.suite import HUMIDITY_RANGE, TEMPERATURE_RANGE
from feedhouse.schemas import (
    BOOLEAN,
    LOCAL_TIME,
    LONG,
    WEATHER,
    WEATHER_MEASURES,
    record,
)
from feedhouse.sources.lake import Lake
from feedhouse.sources.scratch import scratch_tables
from feedhouse.sources.tables import PartitionLayout, PartitionedTable
from feedhouse.sources.warehouse import Warehouse
from feedhouse.streaming.once import append_batches, deduplicate_stream

# A fetch covers the previous two days and all of today, so its oldest hour is just under this age.
LOOKBACK = timedelta(hours=72)

_HOUR = timedelta(hours=1)
# A much larger value would give the aggregation too many columns for Spark's code generation.
_HOURS_PER_STATE_ROW = 8

ARRIVAL_REPORT = record(
    window_start=LOCAL_TIME,
    row_count=LONG,
    missing_temperature=LONG,
    out_of_range=LONG,
    future_rows=LONG,
    late_rows=LONG,
    passed=BOOLEAN,
)


def _is_premature() -> Column:
    return col("observed_at") > col("landed_at")


def _is_late() -> Column:
    return col("landed_at") >= col("observed_at") + LOOKBACK


def filter_on_time_observations(raw_weather: DataFrame) -> DataFrame:
    """Keep rows that landed at or after their observation time and within ``LOOKBACK`` of it."""
    return raw_weather.filter(~_is_premature() & ~_is_late())


def load_prices(
    downloads: DataFrame, catalog: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Upsert the latest download per day and ticker into the lake, regardless of arrival order."""
    return downloads.writeStream.foreachBatch(
        lambda batch_df, _: ingest.merge_prices(batch_df, catalog, lake)
    )


def load_weather(responses: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert the latest response per city and hour into the lake, and report on each batch's runs.

    All responses for a run must land together, because they jointly determine its provider.
    """
    return responses.writeStream.foreachBatch(
        lambda batch_df, batch_id: ingest.merge_weather(
            batch_df, lake, f"stream-{batch_id:08d}"
        )
    )


def maintain_market_mart(
    raw_prices: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update staged prices and the market mart, with no cutoff for late data."""
    return raw_prices.writeStream.foreachBatch(
        lambda batch_df, _: incremental.apply_prices(batch_df, warehouse)
    )


def maintain_weather_mart(
    raw_weather: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update staged weather and the weather mart from on-time observations.

    Uses an upsert because a windowed aggregation cannot retract an hour that a later batch revises.
    """
    return filter_on_time_observations(raw_weather).writeStream.foreachBatch(
        lambda batch_df, _: incremental.apply_weather(batch_df, warehouse)
    )


def deduplicate_weather(raw_weather: DataFrame, path: str) -> DataStreamWriter:
    """Deduplicate by city and observation time, appending first arrivals to the table at ``path``.

    State is stored per city in blocks of hours, each evicted once its last hour is older than
    ``LOOKBACK``. As long as rows are processed in landing order, every on-time row is ahead of that
    watermark, so none is dropped as late. Timestamps not aligned to the hour form separate blocks.
    """
    watermark_delay = LOOKBACK + (_HOURS_PER_STATE_ROW - 1) * _HOUR
    offset = col("hour") * _HOUR
    watermarked_df = (
        drop_null_weather(filter_on_time_observations(raw_weather))
        .withColumn("hour", hour("observed_at") % _HOURS_PER_STATE_ROW)
        .withColumn("first_hour", col("observed_at") - offset)
        .drop("observed_at")
        .withColumn("event_time", as_event_time("first_hour"))
        .withWatermark("event_time", f"{watermark_delay.total_seconds():.0f} seconds")
    )
    state_keys = ["event_time", "first_hour", "city"]
    deduplicated_df = deduplicate_stream(
        watermarked_df, state_keys, "hour", _HOURS_PER_STATE_ROW
    )
    observations_df = deduplicated_df.withColumn(
        "observed_at", col("first_hour") + offset
    )
    return append_batches(observations_df.select(*WEATHER.names), path)


def compute_arrival_quality(raw_weather: DataFrame) -> DataFrame:
    """Count missing temperatures and out-of-range, future-dated and late rows per arrival hour."""
    invalid_temperature = is_out_of_range("temperature_c", *TEMPERATURE_RANGE)
    invalid_humidity = is_out_of_range("humidity_pct", *HUMIDITY_RANGE)
    return (
        raw_weather.withColumns({name: nan_to_null(name) for name in WEATHER_MEASURES})
        .groupBy(to_epoch_hour("landed_at").alias("hour"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("temperature_c")).alias("missing_temperature"),
            count_if(invalid_temperature | invalid_humidity).alias("out_of_range"),
            count_if(_is_premature()).alias("future_rows"),
            count_if(_is_late()).alias("late_rows"),
        )
        .withColumn("window_start", from_epoch_hour(col("hour")))
        .withColumn("passed", col("out_of_range") == 0)
        .select(*ARRIVAL_REPORT.names)
    )


def get_arrival_report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table that ``monitor_weather`` writes its hourly metrics to."""
    layout = PartitionLayout("month", time_column="window_start", entity="window_start")
    return PartitionedTable(spark, path, ARRIVAL_REPORT, layout)


def monitor_weather(
    raw_weather: DataFrame, report: PartitionedTable
) -> DataStreamWriter:
    """Run ``compute_arrival_quality`` on a stream and upsert the changed hours into ``report``.

    The state has only one row per hour, so no watermark is needed and late files always count.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_tables(report.spark) as materialize:
            report.merge(
                materialize(batch_df),
                lambda old, new: upsert_rows(old, new, ["window_start"]),
            )

    return (
        compute_arrival_quality(raw_weather)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
