"""The nightly build: stage, validate and aggregate each feed, and publish only those that pass.

If a feed fails, readers keep seeing its last published tables. Other feeds are unaffected.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, size, when
from pyspark.sql.types import ArrayType

from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.models import staging
from feedhouse.models.market import market_summary, month_closes
from feedhouse.models.weather import weather_summary
from feedhouse.quality.suite import table_checks
from feedhouse.schemas import BOOLEAN, LOCAL_TIME, LONG, TEXT, record
from feedhouse.session import run_concurrently
from feedhouse.sources.lake import FEEDS, RawFeeds
from feedhouse.sources.logbook import AuditLog
from feedhouse.sources.tally import WriteMetrics
from feedhouse.sources.versions import TableState
from feedhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each feed's tables in build order. The first reads raw rows; the rest read the preceding table.
MODELS: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "prices": {"stg_prices": staging.storable_prices, "market_summary": market_summary},
    "weather": {
        "stg_weather": partial(staging.stage_weather, by_date=True),
        "weather_summary": weather_summary,
    },
    "indicators": {"stg_indicators": staging.stage_indicators},
}

# Feeds that support incremental updates between full builds.
INCREMENTAL_FEEDS = ("prices", "weather")

_CHECK_RESULT_SCHEMA = record(check_name=TEXT, column_name=TEXT, failures=LONG)
_TABLE_BUILD_SCHEMA = record(
    table_name=TEXT,
    status=TEXT,
    row_count=LONG,
    path=TEXT,
    checks=ArrayType(_CHECK_RESULT_SCHEMA),
)
_FEED_BUILD_SCHEMA = record(
    feed=TEXT,
    as_of=LOCAL_TIME,
    published=BOOLEAN,
    tables=ArrayType(_TABLE_BUILD_SCHEMA),
)


@dataclass(frozen=True)
class CheckResult:
    """Failure count for one data quality check on a table. Zero means the check passed."""

    check_name: str
    column_name: str
    failures: int


@dataclass(frozen=True)
class TableBuildResult:
    """Build result for one table: ``passed``, ``failed``, or ``skipped`` after an upstream failure.

    A failed table's draft is kept at ``path`` so that its invalid rows can be inspected.
    """

    table_name: str
    status: str
    row_count: int | None = None
    path: str | None = None
    checks: list[CheckResult] = field(default_factory=list)


@dataclass(frozen=True)
class FeedBuildResult:
    """Results for one feed's tables, in build order, and whether they were published."""

    feed: str
    as_of: datetime
    published: bool
    tables: list[TableBuildResult]

    @property
    def failing_checks(self) -> list[str]:
        """The failed checks, each formatted as ``table.column check``."""
        return [
            f"{table.table_name}.{check.column_name} {check.check_name}"
            for table in self.tables
            for check in table.checks
            if check.failures
        ]


def landed_by(as_of: datetime) -> Column:
    """Return a predicate for raw rows landed by ``as_of``. A null ``landed_at`` always matches."""
    return isnull("landed_at") | (col("landed_at") <= timestamp_ntz_lit(as_of))


def build_warehouse(
    lake: RawFeeds, warehouse: Warehouse, as_of: datetime, feeds: Sequence[str] = FEEDS
) -> list[FeedBuildResult]:
    """Build the feeds concurrently, each with its own quality gate."""
    return run_concurrently(
        warehouse.spark, lambda f: build_feed(f, lake, warehouse, as_of), feeds
    )


def build_feed(
    feed: str, lake: RawFeeds, warehouse: Warehouse, as_of: datetime
) -> FeedBuildResult:
    """Build one feed from the raw rows landed by the local time ``as_of``.

    Each table is validated as it is written, before any downstream table is built. The tables are
    published together if every check passes, and the result is logged either way.
    """
    # Capture partition stamps before reading, so that a load in between is treated as pending.
    stamps = lake.stamps(feed) if feed in INCREMENTAL_FEEDS else {}
    df = lake.read(feed).filter(landed_by(as_of))
    drafts, table_results, all_passed = {}, [], True
    for name, model in MODELS[feed].items():
        if not all_passed:
            table_results.append(TableBuildResult(name, "skipped"))
            continue
        drafts[name], table_result = _write_and_check_draft(
            name, model(df), warehouse, as_of
        )
        table_results.append(table_result)
        df = drafts[name].read()
        all_passed = table_result.status == "passed"

    result = FeedBuildResult(feed, as_of, published=all_passed, tables=table_results)
    if result.published:
        sources = get_fully_landed_partitions(feed, lake, stamps, as_of)
        warehouse.publish(
            feed, _add_month_end_closes(drafts, warehouse), as_of, sources=sources
        )
        log.info("%s: published as of %s", feed, as_of)
    else:
        log.warning(
            "%s: held back as of %s by %s",
            feed,
            as_of,
            ", ".join(result.failing_checks),
        )
    _build_log(warehouse).add(**{**asdict(result), "as_of": as_of.isoformat()})
    return result


def get_fully_landed_partitions(
    feed: str, lake: RawFeeds, stamps: Mapping[str, int], as_of: datetime
) -> dict[str, int]:
    """Return the ``stamps`` of the partitions that have no rows landed after ``as_of``."""
    if not stamps:
        return {}
    pending_df = (
        lake.read(feed)
        .filter(~landed_by(as_of))
        .select(lake.partition(feed))
        .distinct()
    )
    pending_partitions = {name for (name,) in pending_df.collect()}
    return {
        name: stamp for name, stamp in stamps.items() if name not in pending_partitions
    }


def write_unchecked_drafts(
    feed: str, raw_df: DataFrame, warehouse: Warehouse
) -> dict[str, TableState]:
    """Write a feed's draft tables from ``raw_df`` without checks, and return them by name."""
    drafts, df = {}, raw_df
    for name, model in MODELS[feed].items():
        drafts[name] = warehouse.draft(name, model(df))
        df = drafts[name].read()
    return _add_month_end_closes(drafts, warehouse)


def publish_unchecked(
    feed: str, raw_df: DataFrame, warehouse: Warehouse, as_of: datetime
) -> None:
    """Build a feed's tables from ``raw_df`` and publish them together, without a quality gate."""
    warehouse.publish(feed, write_unchecked_drafts(feed, raw_df, warehouse), as_of)


def _add_month_end_closes(
    drafts: dict[str, TableState], warehouse: Warehouse
) -> dict[str, TableState]:
    """Add a draft of month-end closes, which lets incremental updates skip unchanged months."""
    if "stg_prices" not in drafts:
        return drafts
    closes = warehouse.draft("month_closes", month_closes(drafts["stg_prices"].read()))
    return {**drafts, "month_closes": closes}


def _write_and_check_draft(
    table_name: str, df: DataFrame, warehouse: Warehouse, as_of: datetime
) -> tuple[TableState, TableBuildResult]:
    checks = table_checks(table_name, as_of)
    metrics = WriteMetrics(F.count("*"), *(check.failures for check in checks))
    draft = warehouse.draft(table_name, df, metrics)
    row_count, *failure_counts = metrics.figures()
    check_results = [
        CheckResult(check.name, check.column, count)
        for check, count in zip(checks, failure_counts, strict=True)
    ]
    status = "failed" if any(failure_counts) else "passed"
    return draft, TableBuildResult(
        table_name, status, row_count, draft.last_write, check_results
    )


def _build_log(warehouse: Warehouse) -> AuditLog:
    return AuditLog(
        warehouse.spark, f"{warehouse.root}/logs/builds", _FEED_BUILD_SCHEMA
    )


def read_table_history(warehouse: Warehouse) -> DataFrame:
    """Return the status, row count and failed check count of each table in every logged build."""
    failed_count = size(F.filter("checks", lambda check: check["failures"] > 0)).cast(
        "long"
    )
    failed_checks = when(col("status") != "skipped", failed_count).alias(
        "failed_checks"
    )
    tables_df = _build_log(warehouse).read().select("as_of", inline("tables"))
    return tables_df.select("as_of", "table_name", "status", "row_count", failed_checks)


def read_check_history(warehouse: Warehouse) -> DataFrame:
    """Return the result of each check in every logged build."""
    tables_df = _build_log(warehouse).read().select("as_of", inline("tables"))
    checks_df = tables_df.select("as_of", "table_name", inline("checks"))
    return checks_df.withColumn("passed", col("failures") == 0)
