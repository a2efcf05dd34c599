"""SparkSession creation and utilities.

These settings do not affect results, so the library also works in an externally created session,
regardless of its time zone.
"""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("feedhouse")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def start_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, tuned so that small inputs still use every core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.ui.showConsoleProgress": "false",
    }
    return start_session({**local_settings, **(settings or {})})


@contextmanager
def brief_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings that Spark reads when setting up a cache, write or stream.

    Other threads share the session, so use this only for settings that do not affect results.
    """
    with _SETTINGS_LOCK:
        original_values = {key: spark.conf.get(key) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_values.items():
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, for settings that are read throughout execution."""
    session, conf = spark.newSession(), spark.conf
    inherited = {
        key: value for key, value in conf.getAll.items() if conf.isModifiable(key)
    }
    for key, value in {**inherited, **values}.items():
        session.conf.set(key, value)
    return session


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items concurrently, so their jobs share the cluster.

    Results follow the order of ``items``. Errors are raised only after every item has finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
