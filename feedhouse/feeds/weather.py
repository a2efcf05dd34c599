"""Normalise responses from the two weather providers into hourly rows.

A run is one poll of several cities and uses a single provider. Where possible, provider selection
and deduplication operate on whole replies, before they are exploded into hourly rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    when,
)

from feedhouse.feeds.replies import with_parsed_fields
from feedhouse.feeds.weather_bodies import FALLBACK, FALLBACK_HOURS, PRIMARY, parse_body
from feedhouse.functions.numeric import nan_to_null
from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.models.weather import observation_day
from feedhouse.operators.dedup import deduplicate_by_priority
from feedhouse.schemas import WEATHER, WEATHER_MEASURES


def get_runs_fetched_between(
    responses: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the ``run_id`` of each run whose last fetch falls in ``[start, end)``.

    Pass None to leave either side unbounded. Response bodies are not read.
    """
    if start:
        responses = responses.filter(col("fetched_at") >= timestamp_ntz_lit(start))
    runs = responses.groupBy("run_id").agg(F.max("fetched_at").alias("last"))
    return (runs.filter(col("last") < timestamp_ntz_lit(end)) if end else runs).select(
        "run_id"
    )


def parse_replies(
    responses: DataFrame, fallback_hours: int = FALLBACK_HOURS
) -> DataFrame:
    """Deduplicate responses and parse each into one row with either a ``problem`` or ``hours``.

    Each reply is accepted or rejected as a whole. Both fields are null for unknown providers.
    """
    return with_parsed_fields(
        responses.dropDuplicates(["response_id"]), parse_body(fallback_hours)
    )


def explode_hours(replies: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid replies into one row per hour, with the provider as ``source``.

    Columns named in ``extra_columns`` are passed through.
    """
    entries = replies.select(
        "*", posexplode("hours.observed_at").alias("index", "observed_at")
    )
    return entries.filter(isnotnull("observed_at")).select(
        "run_id",
        col("provider").alias("source"),
        "response_id",
        "fetched_at",
        (col("index") + 1).alias("entry_no"),
        "observed_at",
        "city",
        *(get(f"hours.{name}", "index").alias(name) for name in WEATHER_MEASURES),
        *extra_columns,
    )


def drop_forecasts(df: DataFrame, as_of: Column) -> DataFrame:
    """Keep rows observed at or before ``as_of``, which may be a fixed or per-row timestamp."""
    return df.filter(col("observed_at") <= as_of)


def _observed_times() -> Column:
    return F.filter("hours.observed_at", lambda time: time <= col("fetched_at"))


def run_report(replies: DataFrame) -> DataFrame:
    """Return the selected provider, its load statistics and any failure reason for each run.

    ``source`` is the first provider (primary, then fallback) whose replies in the run are all
    valid, or null if neither qualifies. Replies are aggregated map-side, so no hourly data is shuffled.
    """
    row_count = array_size("observed")
    provider_stats = (
        replies.withColumn("observed", _observed_times())
        .groupBy("run_id", col("provider").alias("source"))
        .agg(
            count("problem").alias("bad_responses"),
            F.sum(row_count).alias("row_count"),
            count_distinct(when(row_count > 0, col("city"))).alias("cities"),
            F.max(array_max("observed")).alias("latest_observation"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    source = col("source")
    priority = when(source == PRIMARY, 1).when(source == FALLBACK, 2)
    rank = when(col("bad_responses") == 0, priority)
    provider_columns = ("source", "row_count", "cities", "latest_observation")
    runs = provider_stats.groupBy("run_id").agg(
        *(min_by(name, rank).alias(name) for name in provider_columns),
        F.sum("bad_responses").alias("bad_responses"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    failure = when(source.isNull(), "bad_response").when(
        col("row_count") == 0, "no_rows"
    )
    return runs.withColumn("failure", failure)


def select_provider_replies(replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the replies from each run's selected provider. ``runs`` is their ``run_report``."""
    selected_providers = runs.select("run_id", col("source").alias("provider"))
    return replies.join(selected_providers, ["run_id", "provider"])


def observed_rows(replies: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``explode_hours`` rows observed at or before their fetch time."""
    return drop_forecasts(explode_hours(replies, *extra_columns), col("fetched_at"))


def get_daily_candidates(replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Return key and version columns for each selected reply and ``day`` it has observations for."""
    day = explode(array_distinct(_observed_times().cast("array<date>")))
    candidates = select_provider_replies(replies.withColumn("day", day), runs)
    return candidates.select("day", "city", "fetched_at", "response_id")


def select_latest_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the latest ``get_daily_candidates`` row for each city and day."""
    return deduplicate_by_priority(
        candidates, ["day", "city"], ["fetched_at", "response_id"]
    )


def get_latest_per_day(replies: DataFrame, latest_candidates: DataFrame) -> DataFrame:
    """Return all observations per city and day from the reply ``select_latest_candidates`` chose."""
    # The collected list is bounded by the number of days in a single response body.
    days_by_response = latest_candidates.groupBy("response_id").agg(
        collect_list("day").alias("days_won")
    )
    rows = observed_rows(replies.join(days_by_response, "response_id"), "days_won")
    return rows.filter(array_contains("days_won", observation_day())).drop("days_won")


def get_latest_per_hour(replies: DataFrame) -> DataFrame:
    """Keep the latest observation with a temperature per city and time, by reply then entry order."""
    observations = (
        observed_rows(replies).filter(isnotnull("temperature_c")).drop("run_id")
    )
    order_columns = ["fetched_at", "response_id", "entry_no"]
    return deduplicate_by_priority(observations, ["observed_at", "city"], order_columns)


def replace_nan_with_null(raw_weather: DataFrame) -> DataFrame:
    """Replace NaN with null in the weather measure columns."""
    return raw_weather.withColumns(
        {name: nan_to_null(name) for name in WEATHER_MEASURES}
    )


def union_sources(raw_weather: DataFrame, replies: DataFrame) -> DataFrame:
    """Union stored rows with both providers' parsed rows, without deduplicating or filtering."""
    stored_rows = replace_nan_with_null(raw_weather).select(
        lit("lake").alias("origin"),
        col("landed_at").alias("received_at"),
        *WEATHER.names,
    )
    fetched_rows = explode_hours(replies).select(
        col("source").alias("origin"),
        col("fetched_at").alias("received_at"),
        *WEATHER.names,
    )
    return stored_rows.unionByName(fetched_rows)
