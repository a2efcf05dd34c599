"""Key-based filters that prune a large table before it is shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

# Maximum number of keys to broadcast, as 8-byte hashes.
MAX_BROADCAST_KEYS = 1_000_000


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` occur in ``keys_df``, allowing rare false positives.

    A key keeps all of its rows or none, so this can precede an expensive step whose result is
    filtered exactly afterwards. The distinct keys are counted first. If there are too many to
    broadcast, ``df`` is returned unfiltered.
    """
    hashes_df = keys_df.select(xxhash64(*keys).alias("_hash")).distinct()
    if hashes_df.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(broadcast(hashes_df), xxhash64(*keys) == col("_hash"), "left_semi")


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose ``keys`` occur in ``keys_df``, using null-safe equality."""
    return _null_safe_join(df, keys_df, keys, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose ``keys`` are not in ``keys_df``, using null-safe equality."""
    return _null_safe_join(df, keys_df, keys, "left_anti")


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys_df = keys_df.select(struct(*keys).alias("_listed")).distinct()
    return df.join(distinct_keys_df, struct(*keys) == col("_listed"), how)
