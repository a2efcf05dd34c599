"""Shared helpers for corpus operators: text sanitization, document keys and scratch tables.

A documents DataFrame has ``doc_id`` and ``text`` columns. Both may contain duplicates and nulls.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from feedhouse.sources.scratch import scratch_tables

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def document_key() -> Column:
    """Build a key that distinguishes documents with null or reused ids. Duplicate rows share one."""
    # Keep the hash nullable to match its stored type. A cast would add a shuffle to joins.
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct("doc_id", text_hash.alias("text_hash")).alias("key")


def select_documents_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is in ``keys``, deduplicated by key, with all columns."""
    deduped = documents.select(document_key(), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return deduped.join(keys.select("key"), "key", "left_semi").select("row.*")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared scratch storage until the block exits.

    Materialized data is never recomputed, so within the block Spark is set to delete each query's
    shuffle files when it finishes. Peak disk usage is then that of the largest step rather than
    the sum of all steps.

    Materialize aggregates before joining them back to their source rows. Spark then knows their
    size and can split skewed join partitions, which it cannot do next to an aggregation.
    """
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) != "true"
    if cleanup_was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_tables(spark) as store:
            yield store
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
