"""Union, upsert and diff operators for two or more DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def upsert_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, replacing the stored rows with matching ``keys``.

    Pass ``batch_keys``, if already available, to avoid an extra scan of the batch.
    """
    keys_df = batch if batch_keys is None else batch_keys
    return stored.join(keys_df, list(keys), "left_anti").unionByName(batch)


def replace_groups(
    stored: DataFrame, batch: DataFrame, keys: Sequence[Column], version: Column
) -> DataFrame:
    """Upsert each group in ``batch``, replacing all stored rows with the same ``keys``.

    A group is skipped only if one of its stored rows has a higher ``version``, so the operation is
    idempotent and batches can arrive out of order.

    Versioned rows were written by this rule, which keeps their groups small enough for a window.
    Unversioned rows come from an archive, where a key may have any number of duplicates. Any batch
    supersedes them, so they go through an anti join, in which Spark can split a skewed key.
    """
    columns = stored.columns
    key_cols = {f"_key{index}": key for index, key in enumerate(keys)}
    stored = stored.withColumns({**key_cols, "_is_new": lit(False)})
    batch = batch.withColumns({**key_cols, "_is_new": lit(True)})

    latest_version = F.max(struct(version, "_is_new")).over(
        Window.partitionBy(*key_cols)
    )
    versioned_df = (
        stored.filter(version.isNotNull())
        .unionByName(batch)
        .withColumn("_winner", latest_version)
        .filter(col("_is_new") == col("_winner._is_new"))
    )
    archived_df = stored.filter(version.isNull()).join(
        batch.hint("merge"), list(key_cols), "left_anti"
    )
    return versioned_df.select(*columns).unionByName(archived_df.select(*columns))


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two tables. Keys must be unique in each table.

    The non-key columns are returned in the structs ``old`` and ``new``, which are null if the key
    is missing on that side. Both keys and values are compared with null-safe equality.
    """
    values = struct(*(column for column in new_df.columns if column not in keys))

    def to_key_value(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*keys).alias("_key"), values.alias(alias))

    return (
        to_key_value(old_df, "old")
        .join(to_key_value(new_df, "new"), "_key", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("_key.*", "old", "new")
    )


def change_type(inserted: str, deleted: str, updated: str) -> Column:
    """Return the given label for the change type of each ``diff_tables`` row."""
    return when(isnull("old"), inserted).when(isnull("new"), deleted).otherwise(updated)
