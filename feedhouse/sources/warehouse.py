"""The warehouse: staging tables and marts that can be read independently of the lake.

Jobs write drafts to new directories under ``<root>/tables``, which readers never list directly.
Readers resolve tables through the feed's latest release, a manifest under ``<root>/releases`` that
lists each table's directories. Writing the manifest is the only step that changes what readers see,
so a feed's tables are published atomically and a failed or interrupted job has no visible effect.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.errors import (
    InvalidRequestError,
    NotFoundError,
    ReleaseConflictError,
    WarehouseNotBuiltError,
)
from feedhouse.sources.files import FileStore
from feedhouse.sources.scratch import work_folder
from feedhouse.sources.tables import PartitionLayout
from feedhouse.sources.tally import WriteMetrics
from feedhouse.sources.versions import TableSpec, TableState

# A month of daily prices, like a day of hourly weather, is about two dozen rows per entity.
PRICE_LAYOUT = PartitionLayout("month", "trade_date", "ticker")
WEATHER_LAYOUT = PartitionLayout("date", "observed_at", "city")

# Public tables exposed to readers.
TABLES = {
    "stg_prices": TableSpec(
        "prices",
        schemas.STG_PRICES,
        PRICE_LAYOUT,
        bookkeeping=schemas.record(reported_volume=schemas.DOUBLE),
    ),
    "market_summary": TableSpec(
        "prices",
        schemas.MARKET_SUMMARY,
        PartitionLayout("month", "trade_date", "sector"),
    ),
    "stg_weather": TableSpec("weather", schemas.STG_WEATHER, WEATHER_LAYOUT),
    "weather_summary": TableSpec(
        "weather", schemas.WEATHER_SUMMARY, PartitionLayout("date", "obs_date", "city")
    ),
    "stg_indicators": TableSpec("indicators", schemas.STG_INDICATORS),
}

# Adds the internal tables used by incremental updates and the quarantine job.
_ALL_TABLES = {
    **TABLES,
    "month_closes": TableSpec("prices", schemas.CLOSES, PRICE_LAYOUT, per_period=True),
    "quarantined_prices": TableSpec("prices", schemas.QUARANTINED_PRICES),
}


@dataclass(frozen=True)
class Release:
    """A feed's tables that were published together, with the as-of time of their build.

    ``sources`` maps each fully processed lake partition to its version stamp.
    """

    number: int
    as_of: datetime
    tables: Mapping[str, TableState]
    sources: Mapping[str, int] = field(default_factory=dict)


class Warehouse:
    """Manages the drafts, releases and published tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileStore(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory, scoped to the application."""
        return cls(spark, work_folder(spark, "warehouse"))

    def blank(self, name: str) -> TableState:
        """Return an empty state of the named table."""
        return self._state(name, (), ())

    def draft(
        self, name: str, df: DataFrame, metrics: WriteMetrics | None = None
    ) -> TableState:
        """Write a complete new version of a table, invisible to readers until it is published."""
        return self.blank(name).add(df, metrics)

    def publish(
        self,
        feed: str,
        tables: Mapping[str, TableState],
        as_of: datetime,
        based_on: int | None = None,
        sources: Mapping[str, int] | None = None,
    ) -> Release:
        """Atomically replace all of the feed's published tables with ``tables``.

        For optimistic concurrency control, set ``based_on`` to the number of the release they were
        derived from, or 0 if there was none. ``ReleaseConflictError`` is then raised if another
        job has published in the meantime.
        """
        number = 1 + (
            max(self.release_numbers(feed), default=0) if based_on is None else based_on
        )
        manifest = {
            "as_of": as_of.isoformat(),
            "tables": {name: table.folders for name, table in tables.items()},
            "patches": {
                name: table.patches for name, table in tables.items() if table.patches
            },
            "sources": dict(sources or {}),
        }
        try:
            self._files.write_json(self._release_file(feed, number), manifest)
        except FileExistsError as error:
            raise ReleaseConflictError(
                f"another job published {feed} release {number}"
            ) from error
        return Release(number, as_of, tables, manifest["sources"])

    def restore(self, feed: str, number: int) -> Release:
        """Republish the tables of an earlier release without copying any data."""
        if number not in self.release_numbers(feed):
            raise NotFoundError(f"{feed} has no release {number}")
        release = self._read_release(feed, number)
        if not all(map(self._files.exists, _list_release_dirs(release))):
            raise NotFoundError(f"folders of {feed} release {number} have been removed")
        return self.publish(
            feed, release.tables, release.as_of, sources=release.sources
        )

    def release_numbers(self, feed: str) -> list[int]:
        """List the feed's release numbers, oldest first."""
        names = self._files.names(f"{self.root}/releases/{feed}")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def release(self, feed: str) -> Release | None:
        """Return the feed's latest release, or ``None`` if it has no releases."""
        numbers = self.release_numbers(feed)
        return self._read_release(feed, numbers[-1]) if numbers else None

    def published(self, feed: str) -> Mapping[str, TableState]:
        """Return the tables of the feed's latest release, keyed by name."""
        release = self.release(feed)
        return release.tables if release else {}

    def table(self, name: str) -> TableState:
        """Return a table's published state, or raise ``WarehouseNotBuiltError`` if unpublished."""
        tables = self.published(TABLES[name].feed)
        if name not in tables:
            raise WarehouseNotBuiltError(
                f"no build has published {name} in {self.root} yet"
            )
        return tables[name]

    def table_or_blank(self, name: str) -> TableState:
        """Return a table's published state, or an empty state if it is unpublished."""
        return self.published(TABLES[name].feed).get(name, self.blank(name))

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.table(name).read()

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it is unpublished."""
        return self.table_or_blank(name).read()

    def read_available(self) -> dict[str, DataFrame]:
        """Read every published public table. Each feed's tables come from the same release."""
        return {
            name: table.read()
            for feed in _list_feeds()
            for name, table in self.published(feed).items()
            if name in TABLES
        }

    def unused_folders(self, keep_releases: int) -> Iterator[str]:
        """Yield table directories not referenced by any feed's last ``keep_releases`` releases.

        Nothing is deleted. The result includes the drafts of running jobs, so only act on it while
        no job is writing.
        """
        if keep_releases < 1:
            raise InvalidRequestError("the newest release has to be kept")
        used_dirs = {
            folder
            for feed in _list_feeds()
            for number in self.release_numbers(feed)[-keep_releases:]
            for folder in _list_release_dirs(self._read_release(feed, number))
        }
        used_parents = {folder.rpartition("/")[0] for folder in used_dirs}
        for name in _ALL_TABLES:
            for version in self._files.children(self.blank(name).path):
                candidates = (
                    self._files.children(version)
                    if version in used_parents
                    else [version]
                )
                yield from (folder for folder in candidates if folder not in used_dirs)

    def _release_file(self, feed: str, number: int) -> str:
        return f"{self.root}/releases/{feed}/{number:08d}.json"

    def _read_release(self, feed: str, number: int) -> Release:
        manifest = self._files.read_json(self._release_file(feed, number))
        tables = {
            name: self._state(name, folders, manifest.get("patches", {}).get(name, ()))
            for name, folders in manifest["tables"].items()
        }
        as_of = datetime.fromisoformat(manifest["as_of"])
        return Release(number, as_of, tables, manifest.get("sources", {}))

    def _state(
        self, name: str, folders: Collection[str], patches: Collection[str]
    ) -> TableState:
        path = f"{self.root}/tables/{name}"
        return TableState(
            self.spark, path, _ALL_TABLES[name], tuple(folders), tuple(patches)
        )


def _list_feeds() -> list[str]:
    return sorted({spec.feed for spec in TABLES.values()})


def _list_release_dirs(release: Release) -> list[str]:
    tables = release.tables.values()
    return [
        f"{table.path}/{name}"
        for table in tables
        for name in table.folders + table.patches
    ]
