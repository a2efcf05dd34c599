"""Parquet tables, either partitioned by day or month or stored as a single snapshot.

Both are plain Parquet that any engine can read. Each table supports one writer at a time.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from feedhouse.errors import FeedhouseError
from feedhouse.schemas import DATE, record
from feedhouse.session import brief_settings, create_small_dataframe
from feedhouse.sources.files import FileStore
from feedhouse.sources.tally import WriteMetrics, observe_metrics

# Takes the existing rows of the affected partitions and a batch, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Without concurrent writers, Spark sorts each task's rows by the partition column even if they are
# already sorted. A rebalance only assigns multiple partitions to a task when they are small. Beyond
# this many open files, Spark falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling any missing from ``df`` with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def period_of_folder(folder: str) -> date | None:
    """Parse the date from a partition directory name. Return ``None`` for the null partition."""
    match = re.search(r"=(\d{4}-\d\d-\d\d)$", folder)
    return date.fromisoformat(match[1]) if match else None


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by ``time_column`` into ``<grain>=YYYY-MM-DD``, with files sorted by ``entity``.

    Sorting lets a lookup of one ticker or city skip row groups using Parquet statistics.
    """

    grain: Literal["date", "month"]
    time_column: str
    entity: str

    @property
    def period(self) -> Column:
        """The partition value of a row: the first day of its period."""
        day = col(self.time_column).cast("date")
        return day if self.grain == "date" else trunc(day, "month")

    def period_of(self, day: date) -> date:
        """Return the first day of the period containing ``day``."""
        return day if self.grain == "date" else day.replace(day=1)

    def periods_in(self, df: DataFrame) -> list[date]:
        """Collect the distinct periods in ``df``, oldest first (at most one per calendar day)."""
        periods = [period for (period,) in df.select(self.period).distinct().collect()]
        if None in periods:
            raise FeedhouseError(
                f"rows without {self.time_column} belong to no {self.grain}"
            )
        return sorted(periods)


class PartitionedTable:
    """A table partitioned by day or month, where each partition is overwritten as a whole."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout
        self._files = FileStore(spark, path)
        self._journal = f"{path}/_rewrite.json"

    def folder(self, period: date) -> str:
        """Return the partition directory for ``period``, whether or not it exists."""
        return f"{self.path}/{self.layout.grain}={period}"

    def periods(self) -> list[date]:
        """List the periods that have a partition directory, oldest first."""
        return sorted(filter(None, map(period_of_folder, self._files.names(self.path))))

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others."""
        pending_rewrite = self._open_rewrite()
        if pending_rewrite is None:
            return self.scan(periods).drop(self.layout.grain)
        # An interrupted rewrite may have deleted partitions, but its staged rows are complete.
        staged_df, staged_periods = pending_rewrite
        requested = (
            {*self.periods(), *staged_periods} if periods is None else set(periods)
        )
        unaffected_df = self.scan(requested.difference(staged_periods)).drop(
            self.layout.grain
        )
        return unaffected_df.unionByName(
            staged_df.filter(self.layout.period.isin(sorted(requested)))
        )

    def scan(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read partitions as stored, with the partition column, ignoring any pending rewrite."""
        schema = record(self.schema, **{self.layout.grain: DATE})
        if periods is None:
            paths = [self.path] if self._files.exists(self.path) else []
        else:
            paths = [
                self.folder(period) for period in sorted({*periods} & {*self.periods()})
            ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def create(self, df: DataFrame, metrics: WriteMetrics | None = None) -> list[str]:
        """Write the table to its path, which must not exist, and return its partition directories.

        If ``df`` has the partition column, it is written as is. It is assumed to be rebalanced by
        that column already, and sorted by that column and the entity.
        """
        grain = self.layout.grain
        if grain in df.columns:
            partitioned_df = conform_to_schema(df, record(self.schema, **{grain: DATE}))
            with brief_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
                observe_metrics(partitioned_df, metrics).write.partitionBy(
                    grain
                ).parquet(self.path)
        else:
            self._write(df, "errorifexists", metrics)
        return self._files.children(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self.finish_rewrite()
        self._write(df)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFunction,
        periods: Collection[date] | None = None,
    ) -> list[date]:
        """Upsert ``batch_df``, rewriting only the affected partitions, and return their periods.

        ``merge_fn(existing_df, batch_df)`` returns their new rows. If none of them exists yet, the
        batch is written as is. Pass the batch's ``periods``, if known, to avoid an extra scan.
        """
        self.finish_rewrite()
        batch_df = conform_to_schema(batch_df, self.schema)
        affected_periods = (
            self.layout.periods_in(batch_df) if periods is None else sorted(periods)
        )
        if not affected_periods:
            return affected_periods
        if set(affected_periods).isdisjoint(self.periods()):
            self._write(batch_df)
            return affected_periods
        self.rewrite(merge_fn(self.read(affected_periods), batch_df), affected_periods)
        return affected_periods

    def rewrite(
        self,
        df: DataFrame,
        periods: Collection[date],
        num_files: Mapping[date, int] | None = None,
    ) -> None:
        """Replace the partitions for ``periods`` with ``df``, which may be derived from them.

        ``num_files`` optionally sets the number of output files for each partition.

        Spark replaces a directory with a delete followed by a rename, so a crash in between would
        lose data permanently. The new rows are therefore staged and recorded in a journal first.
        Until the journal is cleared, readers use the staged rows, and the next writer completes
        the rewrite from them.
        """
        with self._files.temporary_folder(
            self.path, "_saved", keep_on_error=True
        ) as staging_dir:
            staged_path = f"{posixpath.basename(staging_dir)}/rows"
            conform_to_schema(df, self.schema).write.parquet(
                f"{self.path}/{staged_path}"
            )
            self.finish_rewrite()
            entry = {
                "saved": staged_path,
                "periods": [period.isoformat() for period in periods],
                "files": {
                    period.isoformat(): count
                    for period, count in (num_files or {}).items()
                },
            }
            self._files.write_json(self._journal, entry, overwrite=True)
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Commit the staged rows of an in-progress or interrupted rewrite, if there is one."""
        if pending_rewrite := self._open_rewrite():
            num_files = self._files.read_json(self._journal).get("files")
            self._write(pending_rewrite[0], "overwrite", None, num_files)
            self._files.write_json(self._journal, {}, overwrite=True)

    def move_periods(
        self, periods: Collection[date], target: "PartitionedTable"
    ) -> None:
        """Move partitions to a compatible table on the same file system, keeping its existing rows.

        Only renames are used, so each file is always in exactly one of the two tables.
        """
        self.finish_rewrite()
        target.finish_rewrite()
        self._files.make_folder(target.path)
        for period in periods:
            if not self._files.exists(target.folder(period)):
                self._files.move(self.folder(period), target.folder(period))
                continue
            for file in self._files.children(self.folder(period)):
                self._files.move(
                    file, f"{target.folder(period)}/part-{uuid.uuid4().hex}.parquet"
                )

    def _open_rewrite(self) -> tuple[DataFrame, list[date]] | None:
        entry = self._files.exists(self._journal) and self._files.read_json(
            self._journal
        )
        if not entry:
            return None
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{entry['saved']}"
        )
        return staged_df, [date.fromisoformat(period) for period in entry["periods"]]

    def _file_number(self, df: DataFrame, num_files: Mapping[str, int]) -> Column:
        """Hash each row to an output file index, numbered from 0 across all partitions."""

        def lookup_by_period(values: Iterable[int]) -> Column:
            periods = lit(list(num_files)).cast("array<date>")
            return map_from_arrays(periods, lit(list(values)))[col(self.layout.grain)]

        count = lookup_by_period(num_files.values())
        end = lookup_by_period(accumulate(num_files.values()))
        return (end - count + pmod(xxhash64(*df.columns), count)).cast("int")

    def _write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        metrics: WriteMetrics | None = None,
        num_files: Mapping[str, int] | None = None,
    ) -> None:
        layout = self.layout
        df = conform_to_schema(df, self.schema).withColumn(layout.grain, layout.period)
        if num_files:
            partitioned_df = df.repartitionById(
                sum(num_files.values()), self._file_number(df, num_files)
            )
        else:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            partitioned_df = df.hint("rebalance", layout.grain)
        (
            observe_metrics(partitioned_df, metrics)
            .sortWithinPartitions(layout.grain, layout.entity)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(layout.grain)
            .parquet(self.path)
        )


class SnapshotTable:
    """An unpartitioned table that is always overwritten in full."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileStore(spark, path)
        self._parent, name = posixpath.split(path)
        self._journal = f"{self._parent}/_{name.replace('=', '-')}.rewrite.json"

    def read(self) -> DataFrame:
        """Read all rows. Return an empty DataFrame if the table has never been written."""
        entry = self._files.exists(self._journal) and self._files.read_json(
            self._journal
        )
        read_path = f"{self._parent}/{entry['saved']}" if entry else self.path
        if not self._files.exists(read_path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(read_path)

    def overwrite(self, df: DataFrame, metrics: WriteMetrics | None = None) -> None:
        """Overwrite the table atomically. After a failure, readers see all old or all new rows.

        Spark clears the target directory before computing its output. The new rows are therefore
        staged in a sibling directory and recorded in a journal first, and readers use them until
        the target is fully rewritten.
        """
        df = observe_metrics(conform_to_schema(df, self.schema), metrics)
        if not (self._files.exists(self.path) or self._files.exists(self._journal)):
            df.write.parquet(self.path)
            return
        with self._files.temporary_folder(
            self._parent, "_saved", keep_on_error=True
        ) as staging_dir:
            staged_path = f"{posixpath.basename(staging_dir)}/rows"
            df.write.parquet(f"{self._parent}/{staged_path}")
            self._files.write_json(
                self._journal, {"saved": staged_path}, overwrite=True
            )
            self._refill()

    def _refill(self) -> None:
        self.read().write.mode("overwrite").parquet(self.path)
        self._files.write_json(self._journal, {}, overwrite=True)


Table = PartitionedTable | SnapshotTable
