"""Per-ticker anomaly detection for prices that pass the rule-based quality checks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    percentile,
    struct,
    when,
)

ANOMALY_THRESHOLD = 8.0

# Prior standard deviations of log returns and log volume, and the prior's weight in days of
# observed data. The priors dominate when a ticker has little history.
PRIOR_MOVE_SPREAD = 0.02
PRIOR_VOLUME_SPREAD = 0.7
PRIOR_DAYS = 10

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def anomaly_scores(
    prices: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each valid staged price in units of its ticker's robust standard deviation.

    - ``spike_score``: distance of the close outside the range of its two neighbouring closes. A
      sustained level shift is a real move and scores zero, as does the reversion after a spike.
    - ``range_score``: distance of the close outside the day's low-high range.
    - ``volume_score``: distance of a non-zero volume from the ticker's median.

    ``anomaly_score`` is the maximum of the three, and ``reason`` names that score for rows at or
    above ``threshold``. Standard deviations use the IQR so outliers cannot mask themselves.
    """
    ticker_window = Window.partitionBy("ticker")
    ordered_window = ticker_window.orderBy("trade_date")
    log_close = col("level")
    log_volume = col("size")

    valid_prices = prices.filter(
        (col("close_price") > 0)
        & isnotnull("sector")
        & (isnull("volume") | (col("volume") >= 0))
    )
    # For a ticker's first and last rows, use the two nearest rows on one side as the neighbours.
    neighbours = array(
        coalesce(
            lag(log_close).over(ordered_window), lead(log_close, 2).over(ordered_window)
        ),
        coalesce(
            lead(log_close).over(ordered_window), lag(log_close, 2).over(ordered_window)
        ),
    )
    with_stats = (
        valid_prices.withColumns({"level": log("close_price"), "size": log("volume")})
        .withColumns(
            {
                "neighbours": neighbours,
                "move": log_close - lag(log_close).over(ordered_window),
            }
        )
        .withColumn("move", when(col("move") != 0, col("move")))
        .withColumns(
            {
                f"{name}s": _quartile_stats(name, ticker_window)
                for name in ("move", "size")
            }
        )
        .withColumn("usual_move", _robust_stddev(col("moves"), PRIOR_MOVE_SPREAD))
    )

    spike_distance = _distance_outside_range(
        log_close, array_min("neighbours"), array_max("neighbours")
    )
    range_distance = _distance_outside_range(
        log_close, log("low_price"), log("high_price")
    )
    volume_distance = coalesce(F.abs(log_volume - col("sizes.quartiles")[1]), lit(0.0))
    scores = {
        "spike": spike_distance / col("usual_move"),
        "range": range_distance / col("usual_move"),
        "volume": volume_distance / _robust_stddev(col("sizes"), PRIOR_VOLUME_SPREAD),
    }
    max_score = col("anomaly_score")
    reason = coalesce(
        *(when(col(f"{name}_score") == max_score, name) for name in scores)
    )
    return (
        with_stats.select(
            "trade_date",
            "ticker",
            "close_price",
            "volume",
            (col("usual_move") * 100).alias("usual_move_pct"),
            exp(col("sizes.quartiles")[1]).alias("usual_volume"),
            *(score.alias(f"{name}_score") for name, score in scores.items()),
        )
        .withColumn("anomaly_score", greatest(*(f"{name}_score" for name in scores)))
        .withColumn("is_anomaly", max_score >= threshold)
        .withColumn("reason", when(col("is_anomaly"), reason))
    )


def _quartile_stats(column: str, window: WindowSpec) -> Column:
    return struct(
        percentile(column, [0.25, 0.5, 0.75]).over(window).alias("quartiles"),
        count(column).over(window).alias("days"),
    )


def _robust_stddev(stats: Column, prior: float) -> Column:
    stddev = coalesce(
        (stats["quartiles"][2] - stats["quartiles"][0]) / _NORMAL_IQR, lit(0.0)
    )
    return (stddev * stats["days"] + prior * PRIOR_DAYS) / (stats["days"] + PRIOR_DAYS)


def _distance_outside_range(value: Column, low: Column, high: Column) -> Column:
    return greatest(low - value, value - high, lit(0.0))
