"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from feedhouse.schemas import LONG, record
from feedhouse.session import create_small_dataframe
from feedhouse.sources.scratch import materialize


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a ``row_no``. Each task emits only its own top rows."""
    row_no = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Number rows from 1 at any scale, by range partitioning them and counting each partition."""
    sorted_df = df.orderBy(*order_by).withColumn(
        "_range", spark_partition_id().cast("long")
    )
    return number_rows_by_block(sorted_df, "_range", output_col)


def number_rows_by_block(df: DataFrame, block_col: str, output_col: str) -> DataFrame:
    """Number rows from 1. Each block must be contiguous and sorted within a single partition.

    Positions are materialised once, so a task retry cannot change them. Only one summary row per
    block is collected, and there is one block per task or file split.
    """
    indexed_df = materialize(df.withColumn("_position", monotonically_increasing_id()))
    block_stats = sorted(
        indexed_df.groupBy(block_col).agg(F.min("_position"), count("*")).collect()
    )
    first_row_numbers = accumulate((size for _, _, size in block_stats), initial=1)
    offsets_df = create_small_dataframe(
        df.sparkSession,
        [
            (key, row_no - start)
            for (key, start, _), row_no in zip(block_stats, first_row_numbers)
        ],
        record(**{block_col: LONG, "_shift": LONG}),
    )
    return indexed_df.join(broadcast(offsets_df), block_col).select(
        (col("_position") + col("_shift")).alias(output_col),
        *df.drop(block_col).columns
    )
