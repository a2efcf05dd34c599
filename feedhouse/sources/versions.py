"""Versioned warehouse tables backed by immutable files.

Each write goes to a new directory, ``<table>/<version>``, and a table state is a list of
directories. An update writes only the changed rows, as a *patch* that is merged with the older rows
on read, so readers of an earlier state are unaffected.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    lit,
    max_by,
    split,
    struct,
)
from pyspark.sql.types import StructType

from feedhouse.schemas import record
from feedhouse.session import create_small_dataframe
from feedhouse.sources.tables import (
    PartitionLayout,
    PartitionedTable,
    SnapshotTable,
    period_of_folder,
)
from feedhouse.sources.tally import WriteMetrics

# A partition's patches are compacted into one at this threshold. A full build leaves no patches.
MAX_PATCHES = 16


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. ``bookkeeping`` columns are internal to the table's writers.

    A table with a layout has one row per entity and time, or one per entity and period if
    ``per_period`` is set.
    """

    feed: str
    schema: StructType
    layout: PartitionLayout | None = None
    bookkeeping: StructType = field(default_factory=StructType)
    per_period: bool = False

    @property
    def key(self) -> Column:
        """The primary key, as a struct so that its fields are compared null-safely."""
        time = self.layout.period if self.per_period else col(self.layout.time_column)
        return struct(time.alias("time"), col(self.layout.entity).alias("entity"))

    @property
    def stored_schema(self) -> StructType:
        """The schema of the data files, including bookkeeping columns."""
        return record(self.schema, self.bookkeeping)


@dataclass(frozen=True)
class TableState:
    """The ``folders`` and ``patches`` under ``path`` that make up a table at a point in time.

    A partitioned table has one base directory per non-empty partition, and an unpartitioned table
    has a single directory. Patches are additional directories for those partitions, oldest first,
    whose rows replace earlier rows with the same key. ``last_write`` is the output path of the
    write that produced this state.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    folders: tuple[str, ...] = ()
    patches: tuple[str, ...] = ()
    last_write: str | None = None

    def read(self, bookkeeping: bool = False) -> DataFrame:
        """Read this state with patches applied, without listing the table's other directories."""
        schema = self.spec.stored_schema if bookkeeping else self.spec.schema
        if not self.patches:
            return self._scan(self.folders, schema)
        patched = set(map(period_of_folder, self.patches))
        patch_df = self._newest_patch_rows(schema)
        base_df = self._scan(self.only(patched).folders, schema).withColumn(
            "_key", self.spec.key
        )
        merged_df = (
            base_df.join(patch_df, "_key", "left_anti")
            .unionByName(patch_df)
            .drop("_key")
        )
        unpatched = [
            folder for folder in self.folders if period_of_folder(folder) not in patched
        ]
        return self._scan(unpatched, schema).unionByName(merged_df)

    def periods(self) -> list[date]:
        """List the periods that have rows, oldest first."""
        return sorted(filter(None, map(period_of_folder, self.folders)))

    def folder(self, period: date) -> str:
        """Return the base directory of an existing partition, excluding its patches."""
        (name,) = self.only([period]).folders
        return f"{self.path}/{name}"

    def only(self, periods: Collection[date]) -> Self:
        """Return this state pruned to the given partitions."""
        requested = set(periods)
        folders, patches = (
            tuple(name for name in names if period_of_folder(name) in requested)
            for names in (self.folders, self.patches)
        )
        return replace(self, folders=folders, patches=patches)

    def without(self, periods: Collection[date]) -> Self:
        """Return this state excluding the given partitions."""
        return self.only(set(self.periods()).difference(periods))

    def newest(self, days: int) -> Self:
        """Prune to the partitions that may contain rows within ``days`` of the latest row."""
        periods = self.periods()
        if not periods:
            return self
        start_period = self.spec.layout.period_of(periods[-1] - timedelta(days=days))
        return self.only([period for period in periods if period >= start_period])

    def add(self, rows: DataFrame, metrics: WriteMetrics | None = None) -> Self:
        """Write rows for partitions not yet in this state and return a state that includes them."""
        version_path = f"{self.path}/{uuid.uuid4().hex}"
        if self.spec.layout is None:
            SnapshotTable(self.spark, version_path, self.spec.stored_schema).overwrite(
                rows, metrics
            )
            written_dirs = [version_path]
        else:
            table = PartitionedTable(
                self.spark, version_path, self.spec.stored_schema, self.spec.layout
            )
            written_dirs = table.create(rows, metrics)
        relative_dirs = tuple(
            folder.removeprefix(f"{self.path}/") for folder in written_dirs
        )
        return replace(
            self, folders=self.folders + relative_dirs, last_write=version_path
        )

    def blank(self) -> Self:
        """Return an empty state of the same table."""
        return replace(self, folders=(), patches=(), last_write=None)

    def patched(self, changes: Self) -> Self:
        """Return this state with ``changes`` upserted, compacting patches at ``MAX_PATCHES``.

        ``changes`` must have been built by adding rows to an empty state.
        """
        existing_periods = self.periods()
        state = replace(
            self,
            folders=self.folders + changes.without(existing_periods).folders,
            patches=self.patches + changes.only(existing_periods).folders,
            last_write=changes.last_write,
        )
        counts = Counter(map(period_of_folder, state.patches))
        to_compact = state.only(
            [period for period, count in counts.items() if count >= MAX_PATCHES]
        )
        if not to_compact.patches:
            return state
        compacted = self.blank().add(
            to_compact._newest_patch_rows(self.spec.stored_schema)
        )
        remaining_patches = tuple(
            name for name in state.patches if name not in to_compact.patches
        )
        return replace(state, patches=remaining_patches + compacted.folders)

    def _newest_patch_rows(self, schema: StructType) -> DataFrame:
        versions = list(dict.fromkeys(name.partition("/")[0] for name in self.patches))
        version = element_at(split("_metadata.file_path", "/"), -3)
        latest_row = max_by(
            struct(*schema.names), array_position(lit(versions), version)
        )
        return (
            self._scan(self.patches, schema)
            .groupBy(self.spec.key.alias("_key"))
            .agg(latest_row.alias("_row"))
            .select("_key", "_row.*")
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
