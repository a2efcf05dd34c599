"""Market mart: sector performance by trading day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, trunc, try_divide

from feedhouse.functions.numeric import round_half_away, stable_mean
from feedhouse.functions.ranking import first_name_by

MARKET_SUMMARY_KEY = ("trade_date", "sector")


def with_previous_close(prices: DataFrame) -> DataFrame:
    """Add each ticker's previous available trade date and close, regardless of gaps.

    Staging keeps one row per ticker per day, so the number of days bounds each window partition.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return prices.withColumns(
        {
            "prev_trade_date": lag("trade_date").over(ticker_window),
            "prev_close": lag("close_price").over(ticker_window),
        }
    )


def month_closes(prices: DataFrame) -> DataFrame:
    """Return each ticker's last staged close per month, the only data later months depend on."""
    return (
        prices.groupBy(trunc("trade_date", "month").alias("month"), "ticker")
        .agg(
            F.max("trade_date").alias("trade_date"),
            max_by("close_price", "trade_date").alias("close_price"),
        )
        .drop("month")
    )


def compute_daily_changes(prices: DataFrame) -> DataFrame:
    """Compute the percent change for each staged price whose previous close is positive."""
    close = col("close_price")
    prev_close = col("prev_close")
    return (
        with_previous_close(prices)
        .filter(prev_close > 0)
        .select(
            "trade_date", "ticker", "company", "sector", close, prev_close, "volume"
        )
        .withColumn("change_pct", try_divide(close - prev_close, prev_close) * 100)
    )


def top_mover_aggregates() -> list[Column]:
    """Return top gainer and loser aggregate expressions for ``compute_daily_changes`` output.

    Rows with a null company count toward the min and max change but never supply a name. Ties go to
    the name that sorts first.
    """
    change = col("change_pct")
    return [
        first_name_by("company", -change).alias("top_gainer"),
        round_half_away(F.max(change), 2).alias("top_gainer_change_pct"),
        first_name_by("company", change).alias("top_loser"),
        round_half_away(F.min(change), 2).alias("top_loser_change_pct"),
    ]


def summarize_sectors(changes: DataFrame) -> DataFrame:
    """Aggregate ``compute_daily_changes`` output to one mart row per trading day and sector."""
    return changes.groupBy(*MARKET_SUMMARY_KEY).agg(
        # Staged tickers are unique per day, so a distinct count and its shuffle are unnecessary.
        count("ticker").alias("tickers"),
        F.sum("volume").alias("total_volume"),
        round_half_away(stable_mean("change_pct"), 2).alias("avg_change_pct"),
        *top_mover_aggregates(),
    )


def market_summary(prices: DataFrame) -> DataFrame:
    """Build the market mart: ticker count, volume, mean change and movers per day and sector."""
    return summarize_sectors(compute_daily_changes(prices))


def get_market_movers(prices: DataFrame) -> DataFrame:
    """Return the market-wide top gainer and loser for each trading day."""
    return (
        compute_daily_changes(prices).groupBy("trade_date").agg(*top_mover_aggregates())
    )
