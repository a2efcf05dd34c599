"""Helpers for running vectorized Python in Spark tasks over size-limited Arrow batches."""

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Keep batches small: intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 3 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPED = WeakSet()
_SHIP_LOCK = threading.Lock()


def map_column(
    column: Column,
    work: Callable[[pa.Array], Sequence],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``work`` to batches of ``column`` as an Arrow UDF, producing one result per row."""
    _configure_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(batches, batch_bytes):
            yield pa.array(work(batch), arrow_type)

    return process_batches(column)


def map_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``work`` to each record batch. It must return columns matching ``schema``."""
    return map_tasks(rows, lambda batches: map(work, batches), schema)


def map_tasks(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but pass ``work`` each task's batch iterator so it can keep state."""
    _configure_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(_split_batches(batches, BATCH_BYTES)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group as a single batch. The caller must bound the group size."""
    _configure_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.table(list(work(batch)), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return rows.schema[column].dataType.simpleString()


def _split_batches(batches: Iterable[Rows], max_bytes: int) -> Iterator[Rows]:
    """Halve batches until each fits in ``max_bytes`` or has one row. Skip empty batches."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            half = len(batch) // 2
            yield from _split_batches(
                [batch.slice(0, half), batch.slice(half)], max_bytes
            )
        elif len(batch):
            yield batch


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and lower the Arrow batch size, unless the caller has already set it.

    The setting does not affect results. At its default, the JVM and Python sides of each task hold
    several 64 MB copies off-heap. It must remain set because Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, BATCH_BYTES * 2 // 3)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so executors don't need it installed."""
    sc = spark.sparkContext
    package = Path(__file__).parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it is in an archive that spark-submit already shipped.
        if sc in _SHIPPED or not package.is_dir():
            return
        archive = Path(SparkFiles.getRootDirectory(), "outgoing", f"{package.name}.zip")
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        sc.addPyFile(str(archive))
        _SHIPPED.add(sc)
