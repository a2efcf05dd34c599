"""The raw lake: ``<root>/raw/<dataset>/<partition>``, on any file system Spark can write to."""

from collections.abc import Collection
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    lit,
    split,
)
from pyspark.sql.types import StructType

from feedhouse import schemas
from feedhouse.errors import FeedhouseError
from feedhouse.functions.numeric import is_not_null_or_nan
from feedhouse.operators.combine import union_by_name
from feedhouse.sources.scratch import work_folder
from feedhouse.sources.stamps import compute_file_fingerprints
from feedhouse.sources.tables import (
    PartitionLayout,
    PartitionedTable,
    SnapshotTable,
    Table,
    period_of_folder,
)

FEEDS = ("prices", "weather", "indicators")


class RawFeeds(Protocol):
    """Raw data source for a build: a ``Lake``, or a ``FlatLake`` of input tables."""

    def read(self, feed: str) -> DataFrame:
        """Read all raw rows for one of the ``FEEDS``."""

    def stamps(self, feed: str) -> dict[str, int]:
        """Return a fingerprint per prices or weather partition that changes on every write."""

    def partition(self, feed: str) -> Column:
        """Return each row's partition name, matching the keys of ``stamps``."""

    def read_partitions(self, feed: str, partition_names: Collection[str]) -> DataFrame:
        """Read the raw rows in the given partitions."""


class Lake:
    """Stores prices and weather partitioned by date, and indicators as a single snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        raw = f"{self.root}/raw"
        self.prices = PartitionedTable(
            spark,
            f"{raw}/prices",
            schemas.LAKE_PRICES,
            PartitionLayout("date", "trade_date", "ticker"),
        )
        self.weather = PartitionedTable(
            spark,
            f"{raw}/weather",
            schemas.LAKE_WEATHER,
            PartitionLayout("date", "observed_at", "city"),
        )
        self.indicators = SnapshotTable(
            spark, f"{raw}/indicators/snapshot", schemas.RAW_INDICATORS
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared scratch directory, deleted on application exit."""
        return cls(spark, work_folder(spark, "lake"))

    def table(self, feed: str) -> Table:
        """Return the table for one of the ``FEEDS``."""
        return {
            "prices": self.prices,
            "weather": self.weather,
            "indicators": self.indicators,
        }[feed]

    def read(self, feed: str) -> DataFrame:
        """Read all raw rows for a feed. The result is empty if the feed was never loaded."""
        return self.table(feed).read()

    def stamps(self, feed: str) -> dict[str, int]:
        """Return a fingerprint per prices or weather date partition that changes on every write."""
        partition_dir = element_at(split("path", "/"), -2)
        return compute_file_fingerprints(
            self.spark, self.table(feed).path, partition_dir
        )

    def partition(self, feed: str) -> Column:
        """Return the directory name of each row's date partition."""
        return concat(lit("date="), self.table(feed).layout.period.cast("string"))

    def read_partitions(self, feed: str, partition_names: Collection[str]) -> DataFrame:
        """Read the given date partitions. Requesting the null-date partition raises an error."""
        dates = set(map(period_of_folder, partition_names))
        if None in dates:
            raise FeedhouseError(
                f"{self.table(feed).path} has rows that belong to no day"
            )
        return self.table(feed).read(dates)

    def report(self, name: str, load_id: str, schema: StructType) -> SnapshotTable:
        """Return the report table for one load. Read ``reports/<name>`` to cover all loads."""
        return SnapshotTable(
            self.spark, f"{self.root}/reports/{name}/load={load_id}", schema
        )

    def inventory(self) -> DataFrame:
        """Return row, distinct entity and measurement counts and last ingest time per partition."""
        date_partition = concat(lit("date="), col("date").cast("string"))
        datasets = [
            ("prices", self.prices.scan(), date_partition, "ticker", "close"),
            ("weather", self.weather.scan(), date_partition, "city", "temperature_c"),
            (
                "indicators",
                self.indicators.read(),
                lit("snapshot"),
                "indicator_code",
                "value",
            ),
        ]
        return union_by_name(
            df.groupBy(
                lit(name).alias("dataset"), partition.alias("partition_name")
            ).agg(
                count("*").alias("row_count"),
                count_distinct(entity_col).alias("entities"),
                count_if(is_not_null_or_nan(measure_col)).alias("measured_rows"),
                F.max("landed_at").alias("last_landed_at"),
            )
            for name, df, partition, entity_col, measure_col in datasets
        )
