"""Materialization and caching of reused intermediate results.

A result that outlives its job or feeds the next loop iteration is written as Parquet to the shared
directory set in ``spark.checkpoint.dir``. This truncates its lineage and gives readers column
pruning and accurate size statistics for join planning. Within a single job, caching is cheaper.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedhouse.errors import FeedhouseError
from feedhouse.session import brief_settings
from feedhouse.sources.files import FileStore


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise FeedhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="feedhouse-"))
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    root = get_checkpoint_dir(spark)
    return FileStore(spark, root).session_folder(root, f"feedhouse-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back. Files last until application exit."""
    spark = rows.sparkSession
    return _write_and_read(spark, work_folder(spark, "table"), rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    root = get_checkpoint_dir(spark)
    with FileStore(spark, root).temporary_folder(root, "feedhouse-scratch") as temp_dir:
        yield partial(_write_and_read, spark, temp_dir)


@contextmanager
def cached_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches a DataFrame until the context exits.

    Caching preserves lineage, so partitions held by a lost executor are recomputed.
    """
    with ExitStack() as cleanup:

        def cache(rows: DataFrame) -> DataFrame:
            cleanup.callback(rows.unpersist)
            # Let AQE coalesce, or the cache keeps every shuffle partition regardless of row count.
            coalesce_conf = {
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
            }
            with brief_settings(rows.sparkSession, coalesce_conf):
                return rows.persist()

        yield cache


def _write_and_read(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
