"""Choosing among repeats of hourly readings without sorting them.

Each input task folds an entity's day into one row of 24 packed numbers, the best reading so far for
each hour. That is a hash aggregation, and the shuffle moves one row per day in place of one per
hour. A day's hours also come out side by side, so a daily summary of them shuffles little too.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
)

from feedhouse.functions.packing import pack, unpack
from feedhouse.operators.dedup import deduplicate_by_priority

_HOUR = timedelta(hours=1)
_HOURLY_MAX_SQL = ", ".join(
    f"max(code) FILTER (WHERE hour = {hour})" for hour in range(24)
)


def deduplicate_hourly(
    rows: DataFrame,
    time: str,
    entity: str,
    measures: Sequence[str],
    by_date: bool = False,
) -> DataFrame:
    """One row per entity and local ``time``: the greatest by up to three ``measures``, null least.

    The result is that of ``keep_greatest`` for any input. Times off the hour form days of their
    own. Readings that cannot be packed go through ``keep_greatest`` itself, and its winners then
    meet the packed ones.

    With ``by_date`` the rows also have their ``date``, and come laid out for daily folders:
    rebalanced by date, and sorted by date and entity. That is done while a day is still one row.
    """
    hour = coalesce(F.hour(time), lit(0))
    first_hour = col(time) - hour * _HOUR
    readings = rows.select(
        struct(col(entity).alias("entity"), first_hour.alias("first_hour")).alias(
            "day"
        ),
        hour.alias("hour"),
        pack(*measures).alias("code"),
        struct(*measures).alias("reading"),
    )
    packed = readings.groupBy("day").agg(
        expr(f"array({_HOURLY_MAX_SQL})").alias("codes")
    )
    loose = (
        deduplicate_by_priority(
            readings.filter(isnull("code")).drop("code"), ["day", "hour"]
        )
        .groupBy("day")
        .agg(map_from_entries(collect_list(struct("hour", "reading"))).alias("loose"))
    )

    days = packed.join(loose, "day", "left")
    folder = ["date"] if by_date else []
    if by_date:
        days = (
            days.withColumn("date", col("day.first_hour").cast("date"))
            .hint("rebalance", "date")
            .sortWithinPartitions("date", "day.entity")
        )

    loose_reading = try_element_at("loose", "hour")
    best = greatest(unpack("code", *measures), loose_reading)
    return (
        days.select("day", "loose", *folder, posexplode("codes").alias("hour", "code"))
        .filter(isnotnull("code") | loose_reading.isNotNull())
        .select(
            (col("day.first_hour") + col("hour") * _HOUR).alias(time),
            col("day.entity").alias(entity),
            # Behind a generator, the unpacking is not copied into every later test of a measure.
            inline(array(best)),
            *folder,
        )
    )
