"""Market analytics computed from staged prices and their daily changes.

Staging keeps one row per ticker and day, so the date range bounds per-ticker windows and arrays.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    product,
    sort_array,
    struct,
    trunc,
    when,
)

from feedhouse.functions.arrays import let, running

INDEX_BASE = 100.0
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def monthly_rollup(changes: DataFrame) -> DataFrame:
    """Aggregate volume, breadth and mean change by month and sector, by month, and overall."""
    change = col("change_pct")
    # Already partitioned by ticker, so pre-aggregating shrinks the rollup input without a shuffle.
    ticker_months = changes.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start"), "sector"
    ).agg(
        F.sum("volume").alias("volume"),
        count_if(change > 0).alias("advances"),
        count_if(change < 0).alias("declines"),
        F.sum(change).alias("change_sum"),
        count(change).alias("changes"),
    )
    level = grouping_id()
    totals = ticker_months.rollup("month_start", "sector").agg(
        when(level == 0, "sector")
        .when(level == 1, "month")
        .otherwise("total")
        .alias("scope"),
        count_distinct("ticker").alias("tickers"),
        F.sum("volume").alias("total_volume"),
        F.sum("advances").alias("advances"),
        F.sum("declines").alias("declines"),
        (F.sum("change_sum") / F.sum("changes")).alias("avg_change_pct"),
    )
    return totals.select("scope", *totals.drop("scope").columns)


def change_quantiles(changes: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate change quantiles per sector, with relative rank error at most ``1 / accuracy``."""
    sketch = percentile_approx("change_pct", list(QUANTILES.values()), accuracy)
    sectors = changes.groupBy("sector").agg(
        count("*").alias("changes"), sketch.alias("points")
    )
    quantile_cols = [
        col("points")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return sectors.select("sector", "changes", *quantile_cols)


def sector_index(changes: DataFrame) -> DataFrame:
    """Compound each sector's mean daily change into an equal-weight index with a running peak."""
    cumulative_window = (
        Window.partitionBy("sector")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        changes.filter(isnotnull("sector") & (col("close_price") > 0))
        .groupBy("sector", "trade_date")
        .agg((1 + avg("change_pct") / 100).alias("growth"))
        .withColumn(
            "index_level", INDEX_BASE * product("growth").over(cumulative_window)
        )
        .withColumn(
            "peak_level",
            greatest(F.max("index_level").over(cumulative_window), lit(INDEX_BASE)),
        )
        .drop("growth")
    )


def smoothed_closes(prices: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute an exponential moving average over each ticker's full history of positive closes.

    The average is seeded with the first close and updated per row with smoothing factor ``alpha``.
    """

    def update_ema(previous_ema: Column, close: Column) -> Column:
        return coalesce(alpha * close + (1 - alpha) * previous_ema, close)

    histories = (
        prices.filter(col("close_price") > 0)
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("trade_date", "close_price"))).alias("day"))
        .withColumn(
            "smoothed_close",
            let(col("day.close_price"), partial(running, step=update_ema)),
        )
    )
    exploded = histories.select("ticker", inline(arrays_zip("day", "smoothed_close")))
    return exploded.select("ticker", "day.*", "smoothed_close")
