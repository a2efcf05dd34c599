"""Weather lake maintenance: compact small files, deduplicate rows and archive old partitions.

Every step leaves each reading in the lake or the archive, so an interrupted run is safe to retry.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from feedhouse.schemas import WEATHER
from feedhouse.session import clone_session, run_concurrently
from feedhouse.sources.files import FileStore
from feedhouse.sources.lake import Lake
from feedhouse.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20

# By default Spark adds a 4 MB open cost to every file and assigns files to tasks largest first.
# With many small files, the few holding most of the rows would go to the first tasks, causing skew.
_BALANCED_SCAN_CONFIG = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


@dataclass(frozen=True)
class PartitionStats:
    """Row count, file count and size of one daily partition."""

    rows: int = 0
    files: int = 0
    bytes: int = 0

    def files_wanted(self, distinct_count: int, target_file_bytes: int) -> int:
        """Estimate the number of files needed after deduplicating to ``distinct_count`` rows."""
        return math.ceil(self.bytes * distinct_count / self.rows / target_file_bytes)

    def has_small_files(self, target_file_bytes: int) -> bool:
        """Return whether the partition has multiple files averaging under half the target size."""
        return self.files > 1 and 2 * self.bytes < self.files * target_file_bytes


@dataclass(frozen=True)
class DayMaintenanceResult:
    """A daily partition's resulting storage tier, with row and file counts before and after."""

    day: date
    tier: str
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


def compact_and_archive(
    lake: Lake, archive: Lake, cutoff: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[DayMaintenanceResult]:
    """Archive weather partitions older than ``cutoff`` and compact both tiers where needed.

    Duplicate readings are reduced to the earliest arrival, so point-in-time builds are unaffected.
    Revised and out-of-range readings are kept. Partitions are moved by rename, so both roots must
    be on the same file system. Late-arriving rows for an archived day are merged into the archive.
    """
    lake.weather.finish_rewrite()
    archive.weather.finish_rewrite()
    stats_before = _collect_partition_stats(lake.weather, lake.weather.periods())
    days_to_archive = [day for day in stats_before if day < cutoff]
    pending = _PendingCompactions(archive)
    pending.add(days_to_archive)
    lake.weather.move_periods(days_to_archive, archive.weather)

    retained_stats = {
        day: stats for day, stats in stats_before.items() if day >= cutoff
    }
    archived_stats = _collect_partition_stats(archive.weather, pending.days())
    archive_stats_after, lake_stats_after = run_concurrently(
        lake.spark,
        lambda tier_args: _compact(*tier_args, target_file_bytes),
        [(archive.weather, archived_stats), (lake.weather, retained_stats)],
    )
    pending.clear()
    stats_after = archive_stats_after | lake_stats_after

    results = []
    for day, before in sorted(stats_before.items()):
        tier = "lake" if day in retained_stats else "archive"
        results.append(
            DayMaintenanceResult(
                day,
                tier,
                before.rows,
                before.files,
                stats_after[day].rows,
                stats_after[day].files,
            )
        )
        log.info("weather: %s", results[-1])
    return results


class _PendingCompactions:
    """Manifest of archived partitions that have not been compacted yet."""

    def __init__(self, archive: Lake):
        self._files = FileStore(archive.spark, archive.root)
        self._path = f"{archive.weather.path}/_uncompacted.json"

    def days(self) -> list[date]:
        manifest = (
            self._files.read_json(self._path) if self._files.exists(self._path) else {}
        )
        return list(map(date.fromisoformat, manifest.get("days", [])))

    def add(self, days: list[date]) -> None:
        pending_days = sorted(day.isoformat() for day in {*self.days(), *days})
        self._files.write_json(self._path, {"days": pending_days}, overwrite=True)

    def clear(self) -> None:
        self._files.write_json(self._path, {}, overwrite=True)


def _collect_partition_stats(
    table: PartitionedTable, days: list[date]
) -> dict[date, PartitionStats]:
    """Collect stats for the given daily partitions without reading any data columns."""
    if set(days).isdisjoint(table.periods()):
        return {}
    df = table.scan(days)
    file_stats = df.groupBy(
        "date", "_metadata.file_name", "_metadata.file_size"
    ).count()
    partition_stats = file_stats.groupBy("date").agg(
        F.sum("count"), count("*"), F.sum("file_size")
    )
    return {
        day: PartitionStats(*metrics) for day, *metrics in partition_stats.collect()
    }


def _compact(
    table: PartitionedTable, stats_by_day: dict[date, PartitionStats], target: int
) -> dict[date, PartitionStats]:
    """Rewrite partitions with duplicates or small files, and return updated stats for every day."""
    session = clone_session(table.spark, _BALANCED_SCAN_CONFIG)
    table = PartitionedTable(session, table.path, table.schema, table.layout)
    small_file_days = {
        day for day, stats in stats_by_day.items() if stats.has_small_files(target)
    }
    # Skip the distinct count when the small files fit in a single file regardless of duplicates.
    file_counts = {
        day: 1 for day in small_file_days if stats_by_day[day].bytes <= target
    }
    for day, distinct_count in _count_readings(
        table, sorted(stats_by_day.keys() - file_counts)
    ).items():
        if day in small_file_days or distinct_count < stats_by_day[day].rows:
            file_counts[day] = stats_by_day[day].files_wanted(distinct_count, target)
    if days := sorted(file_counts):
        table.rewrite(_first_arrivals(table.read(days)), days, file_counts)
    return stats_by_day | _collect_partition_stats(table, days)


def _count_readings(table: PartitionedTable, days: list[date]) -> dict[date, int]:
    if not days:
        return {}
    distinct_df = table.scan(days).select("date", *WEATHER.names).distinct()
    return dict(distinct_df.groupBy("date").count().collect())


def _first_arrivals(rows: DataFrame) -> DataFrame:
    arrival = struct("landed_at", *rows.drop("landed_at", *WEATHER.names).columns)
    # This aggregation sorts by its grouping keys. Put city first to match the files' sort order.
    group_keys = ["city", *(name for name in WEATHER.names if name != "city")]
    earliest_df = rows.groupBy(*group_keys).agg(F.min(arrival).alias("arrival"))
    return earliest_df.select(*WEATHER.names, "arrival.*")
