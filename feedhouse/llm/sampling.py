"""Hash-based sampling of a bounded number of training examples from a table of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod


def sample_rows(
    df: DataFrame, row_count: int, limit: int, sample_hash: Column
) -> DataFrame:
    """Sample up to ``limit`` distinct rows out of ``row_count``, selected by ``sample_hash``.

    Simply taking the smallest hashes would make every task send ``limit`` rows to one partition, so
    the table is first downsampled to a small multiple of the limit.
    """
    downsampled = df.filter(pmod(sample_hash, max(row_count // (2 * limit), 1)) == 0)
    return downsampled.distinct().orderBy(sample_hash).limit(limit)
