"""End-to-end feed refresh: ingest to the lake, build and validate the warehouse, then export.

Every step overwrites its previous output, so an interrupted run is recovered by rerunning it.
"""

import logging
import time
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from itertools import count
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedhouse.errors import EmptyFeedError, JobFailedError
from feedhouse.feeds.landed import read_indicator_inputs, read_price_inputs
from feedhouse.functions.temporal import local_now
from feedhouse.plans import ingest
from feedhouse.plans.alerts import Failure, failure_log, ingest_job_name
from feedhouse.plans.build import MODELS, FeedBuildResult, build_feed
from feedhouse.plans.export import export_dashboard
from feedhouse.schemas import BOOLEAN, LONG, TEXT, record
from feedhouse.serving.extracts import EXTRACTS
from feedhouse.session import run_concurrently
from feedhouse.sources.inputs import read_input
from feedhouse.sources.lake import FEEDS, Lake
from feedhouse.sources.logbook import AuditLog
from feedhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

INGEST_RETRIES = 2
RETRY_DELAY_SECONDS = 20.0

DELIVERY_TABLES = {
    "prices": "price_downloads",
    "weather": "weather_responses",
    "indicators": "indicator_responses",
}


@dataclass(frozen=True)
class FeedSummary:
    """Row counts and publish status for one feed in a scheduled run."""

    feed: str
    lake_rows: int
    staged_rows: int
    published: bool
    exported_rows: int


def ingest_feed(feed: str, data_dir: str, lake: Lake) -> None:
    """Load all of a feed's source data from the input tables into the lake."""
    spark = lake.spark
    match feed:
        case "prices":
            ingest.backfill_prices(
                *read_price_inputs(spark, data_dir), None, None, lake
            )
        case "weather":
            ingest.load_weather(read_input(spark, data_dir, "weather_responses"), lake)
        case "indicators":
            ingest.load_indicators(*read_indicator_inputs(spark, data_dir), lake)
        case _:
            raise ValueError(f"no such feed: {feed}")


def get_last_fetch_time(spark: SparkSession, feed: str, data_dir: str) -> datetime:
    """Return the feed's latest fetch time, or the current time if it was never fetched."""
    source_df = read_input(spark, data_dir, DELIVERY_TABLES[feed])
    return source_df.agg(F.max("fetched_at")).first()[0] or local_now()


def refresh_feed(
    feed: str,
    data_dir: str,
    lake: Lake,
    warehouse: Warehouse,
    as_of: datetime | None = None,
) -> FeedBuildResult:
    """Ingest one feed and rebuild it from the lake. ``as_of`` defaults to its last fetch time.

    If there is nothing to ingest, the quality gate decides whether the existing data is still valid.
    """
    try:
        ingest_feed(feed, data_dir, lake)
    except EmptyFeedError as error:
        log.warning("%s: %s", feed, error)
    return build_feed(
        feed, lake, warehouse, as_of or get_last_fetch_time(lake.spark, feed, data_dir)
    )


def refresh_log(warehouse: Warehouse) -> AuditLog:
    """Return the audit log in which scheduled runs record each ``FeedSummary``."""
    schema = record(
        run_id=TEXT,
        feed=TEXT,
        lake_rows=LONG,
        staged_rows=LONG,
        published=BOOLEAN,
        exported_rows=LONG,
    )
    return AuditLog(warehouse.spark, f"{warehouse.root}/logs/refreshes", schema)


def scheduled_refresh(
    data_dir: str,
    lake: Lake,
    warehouse: Warehouse,
    export_folder: str,
    as_of: datetime | None = None,
    notify: Callable[[Failure], None] | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> list[FeedSummary]:
    """Refresh all three feeds concurrently, then export the published tables.

    Failures are isolated per feed. Every failed attempt and quality gate failure is written to
    ``failure_log``, and ``notify`` is called when no retry follows. Only a failed export raises.
    """
    spark = lake.spark
    handler = _RunFailureHandler(failure_log(warehouse), notify, retry_delay)

    def transform(feed: str) -> tuple[int, bool]:
        build = build_feed(
            feed, lake, warehouse, as_of or get_last_fetch_time(spark, feed, data_dir)
        )
        if not build.published:
            handler.record(
                f"{feed}_transform", f"failed checks: {', '.join(build.failing_checks)}"
            )
        return build.tables[0].row_count, build.published

    def refresh(feed: str) -> tuple[int, int, bool]:
        with suppress(JobFailedError):
            ingest_task = partial(ingest_feed, feed, data_dir, lake)
            handler.job(ingest_job_name(feed), ingest_task, INGEST_RETRIES)
        lake_rows, staged_rows, published = 0, 0, False
        with suppress(JobFailedError):
            lake_rows = handler.job(
                f"{feed}_inventory", lambda: lake.read(feed).count()
            )
            staged_rows, published = handler.job(
                f"{feed}_transform", partial(transform, feed)
            )
        return lake_rows, staged_rows, published

    results = run_concurrently(spark, refresh, FEEDS)
    export_counts = handler.job(
        "dashboard_export", partial(export_dashboard, warehouse, export_folder)
    )

    summaries = []
    for feed, result in zip(FEEDS, results):
        exported_rows = sum(
            export_counts[e.file_name] for e in EXTRACTS if e.table in MODELS[feed]
        )
        summaries.append(FeedSummary(feed, *result, exported_rows=exported_rows))
        refresh_log(warehouse).add(run_id=handler.id, **asdict(summaries[-1]))
    return summaries


class _RunFailureHandler:
    """Retries, failure logging and alerting for one scheduled run."""

    def __init__(
        self,
        failures: AuditLog,
        notify: Callable[[Failure], None] | None,
        retry_delay: float,
    ):
        self.id = uuid.uuid4().hex
        self._failures = failures
        self._notify = notify
        self._retry_delay = retry_delay

    def job(
        self, name: str, task: Callable[[], Result], max_retries: int = 0
    ) -> Result:
        """Run ``task``, retrying up to ``max_retries`` times on any error but ``EmptyFeedError``."""
        for attempt in count(1):
            try:
                return task()
            except Exception as error:
                is_final = attempt > max_retries or isinstance(error, EmptyFeedError)
                failure = self.record(
                    name, f"{type(error).__name__}: {error}", attempt, is_final
                )
                if is_final:
                    raise JobFailedError(failure.message) from error
            time.sleep(self._retry_delay)

    def record(
        self, name: str, error: str, attempt: int = 1, is_final: bool = True
    ) -> Failure:
        """Log and persist a failure, and send an alert if this was the final attempt."""
        failure = Failure(name, self.id, attempt, error)
        log.error("%s", failure.message)
        self._failures.add(**asdict(failure))
        if is_final and self._notify:
            try:
                self._notify(failure)
            except Exception:
                log.exception("could not deliver the alert for %s", name)
        return failure
