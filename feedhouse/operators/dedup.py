"""Deduplication by key.

These operators drop superseded rows map-side, before any shuffle, so a skewed key with millions of
duplicates costs little more downstream than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, struct


def deduplicate_by_priority(
    df: DataFrame, keys: Sequence[str], priority: Sequence[str] = ()
) -> DataFrame:
    """Keep the top row per key by ``priority``, then the other columns (descending, nulls last).

    All columns are compared, so the result is independent of input order. List the time key first:
    feeds land in time order, which makes the sort within each task cheap.
    """
    max_df = df.groupBy(*keys).agg(
        F.max(_build_sort_key(df, keys, priority)).alias("_best")
    )
    return max_df.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def get_rows_to_upsert(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    priority: Sequence[str] = (),
) -> DataFrame:
    """Return the top batch row for each key that is new or whose stored row it outranks.

    Rows are ranked as in ``deduplicate_by_priority``. The struct ``old`` holds the non-key columns
    of the replaced row, and is null for a new key. Deduplication and comparison share one shuffle.
    """
    sort_key = _build_sort_key(batch_df, keys, priority)
    combined_df = stored_df.select(
        *keys, sort_key.alias("new"), sort_key.alias("old")
    ).unionByName(batch_df.select(*keys, sort_key.alias("new"), lit(None).alias("old")))
    max_df = combined_df.groupBy(*keys).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    return max_df.filter(~col("new").eqNullSafe(col("old"))).select(
        *keys, "new.*", "old"
    )


def keep_latest_version(
    df: DataFrame, keys: Sequence[Column | str], version: Sequence[str]
) -> DataFrame:
    """Keep all rows with the latest ``version`` per key, including duplicates in that version."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, version))
    return df.withColumn("_rank", rank().over(window)).filter("_rank = 1").drop("_rank")


def _build_sort_key(
    df: DataFrame, keys: Sequence[str], priority: Sequence[str]
) -> Column:
    return struct(
        *priority, *(name for name in df.columns if name not in (*keys, *priority))
    )
