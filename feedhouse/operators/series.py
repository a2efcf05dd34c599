"""Operators for time series in long format."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    col,
    collect_list,
    collect_set,
    date_sub,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_element_at,
)


def filter_trailing_days(df: DataFrame, time_col: str, days: int) -> DataFrame:
    """Keep rows dated within ``days`` of the latest date in ``time_col``, inclusive.

    The window is anchored to the data, not the current time. ``df`` is scanned twice, so pass a
    stored table rather than an expensive computation.
    """
    start = date_sub(F.max(time_col).cast("date"), days).cast(
        df.schema[time_col].dataType
    )
    return df.filter(col(time_col) >= df.select(start).scalar())


def align_on_days(
    df: DataFrame, entity_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Densify the series so every entity has a row for each date in ``df``, with null for gaps.

    ``df`` must be unique by entity and date. ``point_no`` numbers the dates, oldest first. Dates
    are collected into one array and each entity's values into one map, both bounded by the number
    of distinct dates.
    """
    all_dates = df.select(sort_array(collect_set(date_col))).scalar()
    values_by_date = map_from_entries(collect_list(struct(date_col, value_col)))
    return (
        df.groupBy(entity_col)
        .agg(values_by_date.alias("_by_day"))
        .withColumn("_days", all_dates)
        .select(entity_col, "_by_day", posexplode("_days").alias("_index", date_col))
        .select(
            entity_col,
            date_col,
            (col("_index") + 1).alias("point_no"),
            try_element_at("_by_day", date_col).alias(value_col),
        )
    )


def find_gaps(df: DataFrame, entity_col: str, position: Column) -> DataFrame:
    """Find the maximal ranges of missing integer positions between each entity's first and last.

    Returns the entity, ``first_missing`` and ``last_missing``. Positions are aggregated into 64-bit
    masks before the shuffle, which removes duplicates and shrinks a dense series by a factor of 64.
    Only the boundaries of each run of consecutive positions are expanded back into rows.
    """
    bitmasks_df = (
        df.select(entity_col, position.cast("long").alias("position"))
        .groupBy(entity_col, shiftright("position", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(position & 63)))").alias("present"))
    )
    interior_mask = shiftleft("present", 1).bitwiseAND(shiftrightunsigned("present", 1))
    boundaries_df = (
        bitmasks_df.withColumn(
            "edges", col("present").bitwiseAND(bitwise_not(interior_mask))
        )
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("edges", "bit") == 1)
        .select(
            entity_col,
            (col("word") * 64 + col("bit")).alias("position"),
            (bit_get(shiftleft("present", 1), "bit") == 0).alias("starts_run"),
        )
    )
    prev_boundary = lag("position").over(
        Window.partitionBy(entity_col).orderBy("position")
    )
    return (
        boundaries_df.withColumn("first_missing", prev_boundary + 1)
        .withColumn("last_missing", col("position") - 1)
        .filter(col("starts_run") & (col("first_missing") <= col("last_missing")))
        .select(entity_col, "first_missing", "last_missing")
    )
