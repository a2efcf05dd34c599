"""Idempotent jobs that load landed downloads and API replies into the raw lake.

Each job caches its parsed input. This ensures that the input is parsed once, the report matches
the stored data exactly, and the lake is only modified once there are known to be rows to write.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from feedhouse.errors import EmptyFeedError
from feedhouse.feeds import indicators, prices, weather
from feedhouse.feeds.replies import log_invalid_replies
from feedhouse.functions.temporal import local_now
from feedhouse.models.weather import observation_day
from feedhouse.operators.combine import replace_groups, upsert_rows
from feedhouse.operators.prefilter import prefilter_by_keys, semi_join
from feedhouse.sources.lake import Lake
from feedhouse.sources.scratch import cached_tables, scratch_tables
from feedhouse.sources.tables import MergeFunction
from feedhouse.sources.tally import WriteMetrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayLoadResult:
    """Load statistics for one trading day. ``path`` is None if nothing was written."""

    day: date
    rows: int
    tickers: int
    path: str | None


@dataclass(frozen=True)
class BackfillResult:
    """Per-day and total statistics for a backfill."""

    days: list[DayLoadResult]
    rows: int
    trading_days: int


@dataclass(frozen=True)
class WeatherLoadResult:
    """The days rewritten by a load, and its stored report with one row per run."""

    days: list[date]
    runs: DataFrame


@dataclass(frozen=True)
class SnapshotLoadResult:
    """Statistics for the indicator snapshot after a load."""

    rows: int
    indicators: int
    latest_year: int
    path: str


def load_prices_day(
    downloads: DataFrame, catalog: DataFrame, day: date, lake: Lake
) -> DayLoadResult:
    """Overwrite one day of the price lake. On a non-trading day, succeed without writing."""
    loaded = _replace_price_days(downloads, catalog, day, day, lake)
    result = loaded[0] if loaded else DayLoadResult(day, rows=0, tickers=0, path=None)
    log.info("prices: %s", result)
    return result


def backfill_prices(
    downloads: DataFrame,
    catalog: DataFrame,
    start: date | None,
    end: date | None,
    lake: Lake,
) -> BackfillResult:
    """Load ``start`` to ``end`` inclusive, as the daily job would, but in a single write.

    A bound of None is open-ended. Raises ``EmptyFeedError`` if the range has no rows.
    """
    days = _replace_price_days(downloads, catalog, start, end, lake)
    if not days:
        raise EmptyFeedError(
            f"no prices from {start or 'the start'} to {end or 'the end'}"
        )
    result = BackfillResult(
        days, rows=sum(day.rows for day in days), trading_days=len(days)
    )
    log.info(
        "prices: backfilled %d rows on %d trading days",
        result.rows,
        result.trading_days,
    )
    return result


def _replace_price_days(
    downloads: DataFrame,
    catalog: DataFrame,
    start: date | None,
    end: date | None,
    lake: Lake,
) -> list[DayLoadResult]:
    with cached_tables() as cache:
        batch = cache(prices.get_latest_prices(downloads, catalog, start, end))
        days = summarize_days(batch, lake)
        if days:
            lake.prices.overwrite(batch)
    return days


def summarize_days(batch: DataFrame, lake: Lake) -> list[DayLoadResult]:
    """Return statistics for each trading day in a batch of normalized prices, oldest first."""
    stats = sorted(prices.day_stats(batch).collect())
    return [
        DayLoadResult(day, rows, tickers, lake.prices.folder(day))
        for day, rows, tickers in stats
    ]


def merge_prices(downloads: DataFrame, catalog: DataFrame, lake: Lake) -> list[date]:
    """Upsert downloads by day and ticker, regardless of arrival order, and return their days."""
    keys = [col("trade_date"), col("ticker")]
    merge_fn = partial(
        replace_groups, keys=keys, version=_delivery_version("download_id")
    )
    with cached_tables() as cache:
        return lake.prices.merge(
            cache(prices.get_latest_prices(downloads, catalog)), merge_fn
        )


def load_weather(
    responses: DataFrame, lake: Lake, load_id: str | None = None
) -> WeatherLoadResult:
    """Overwrite each city-day with the latest reply that has an observation for it.

    A partial fallback reply therefore deletes that day's earlier hours, which ``merge_weather``
    avoids. Raises ``EmptyFeedError`` without writing anything if no run has an observation.
    """
    return _load_city_days(
        responses, lake, load_id, lambda _: _replace_if_newer(observation_day())
    )


def load_weather_polls(
    responses: DataFrame, lake: Lake, start: datetime | None, end: datetime | None
) -> WeatherLoadResult:
    """Like ``load_weather``, but only for runs that ended in the window ``[start, end)``.

    This is the hourly job. Only the window's replies are parsed and only their days rewritten.
    Windows are loaded sequentially, so stored city-days are overwritten regardless of fetch time.
    """
    with polls_between(responses, start, end) as polls:
        return _load_city_days(polls, lake, None, _replace_unconditionally)


@contextmanager
def polls_between(
    responses: DataFrame, start: datetime | None, end: datetime | None
) -> Iterator[DataFrame]:
    """Yield all weather responses of runs that ended in a window. A bound of None is open-ended."""
    with scratch_tables(responses.sparkSession) as persist:
        runs = persist(weather.get_runs_fetched_between(responses, start, end))
        yield semi_join(
            prefilter_by_keys(responses, runs, ["run_id"]), runs, ["run_id"]
        )


def _load_city_days(
    responses: DataFrame,
    lake: Lake,
    load_id: str | None,
    make_merge_fn: Callable[[DataFrame], MergeFunction],
) -> WeatherLoadResult:
    """Merge each city-day's latest reply, using the function that ``make_merge_fn`` returns."""
    with _parsed_weather(responses) as (replies, runs), scratch_tables(
        runs.sparkSession
    ) as persist:
        latest = persist(
            weather.select_latest_candidates(
                weather.get_daily_candidates(replies, runs)
            )
        )
        days = sorted(day for (day,) in latest.select("day").distinct().collect())
        if not days:
            raise EmptyFeedError(
                "no weather run delivered an observation from before its fetch"
            )
        batch = _rename_to_landed_at(weather.get_latest_per_day(replies, latest))
        # A reply with a null ID adds no rows to the batch, so it must not delete existing ones.
        city_days = latest.filter(isnotnull("response_id")).select("day", "city")
        lake.weather.merge(batch, make_merge_fn(city_days), days)
        return _write_weather_report(days, runs, lake, load_id)


def merge_weather(
    responses: DataFrame, lake: Lake, load_id: str | None = None
) -> WeatherLoadResult:
    """Upsert observations by hour: fill gaps, apply revisions and leave other hours unchanged.

    Failed runs are reported but do not abort the load.
    """
    with _parsed_weather(responses) as (replies, runs), cached_tables() as cache:
        batch = cache(
            weather.get_latest_per_hour(weather.select_provider_replies(replies, runs))
        )
        days = lake.weather.merge(
            _rename_to_landed_at(batch), _replace_if_newer(col("observed_at"))
        )
        return _write_weather_report(days, runs, lake, load_id)


@contextmanager
def _parsed_weather(responses: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the parsed replies and their run report."""
    with cached_tables() as cache, scratch_tables(responses.sparkSession) as persist:
        replies = cache(weather.parse_replies(responses))
        runs = persist(weather.run_report(replies))
        yield replies, runs


def _rename_to_landed_at(batch: DataFrame) -> DataFrame:
    return batch.withColumnRenamed("fetched_at", "landed_at")


def _replace_unconditionally(city_days: DataFrame) -> MergeFunction:
    """Return a merge function that overwrites ``city_days`` even if the stored rows are newer."""

    def merge_fn(stored: DataFrame, batch: DataFrame) -> DataFrame:
        stored, batch = (
            df.withColumn("day", observation_day()) for df in (stored, batch)
        )
        return upsert_rows(stored, batch, ["day", "city"], city_days.hint("merge"))

    return merge_fn


def _replace_if_newer(time_key: Column) -> MergeFunction:
    """Return a merge function that overwrites older rows with the same city and ``time_key``."""
    return partial(
        replace_groups,
        keys=[time_key, col("city")],
        version=_delivery_version("response_id"),
    )


def _delivery_version(id_column: str) -> Column:
    """Return a lake row's version as (landing time, delivery ID), or null if it has no such ID."""
    return when(isnotnull(id_column), struct("landed_at", id_column))


def _write_weather_report(
    days: list[date], runs: DataFrame, lake: Lake, load_id: str | None
) -> WeatherLoadResult:
    report = lake.report("weather_runs", load_id or _new_load_id(), runs.schema)
    metrics = WriteMetrics(count("*"), count("failure"))
    report.overwrite(runs, metrics)
    total, failed = metrics.figures()
    if failed:
        log.warning("weather: %d of %d runs failed, see %s", failed, total, report.path)
    log.info("weather: rewrote %d days", len(days))
    return WeatherLoadResult(days, report.read())


def _new_load_id() -> str:
    return f"{local_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def load_indicators(
    responses: DataFrame, catalog: DataFrame, lake: Lake
) -> SnapshotLoadResult:
    """Overwrite the snapshot with each indicator's latest reply from a successful run.

    Raises ``EmptyFeedError`` and keeps the previous snapshot if no indicator has a row.
    """
    with cached_tables() as cache:
        replies = cache(
            indicators.with_years(indicators.parse_replies(responses), catalog)
        )
        log_invalid_replies(replies, "indicators")
        batch = cache(
            indicators.build_snapshot(replies, indicators.summarize_runs(replies))
        )
        totals = batch.agg(
            count("*"), count_distinct("indicator_code"), F.max("year")
        ).first()
        result = SnapshotLoadResult(*totals, path=lake.indicators.path)
        if not result.rows:
            raise EmptyFeedError("no indicator run delivered a yearly value")
        lake.indicators.overwrite(batch)
    log.info("indicators: %s", result)
    return result
