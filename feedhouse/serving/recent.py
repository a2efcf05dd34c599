"""Compute a mart's most recent rows from raw data without processing its full history.

Each function returns a materialized table of exact mart rows covering at least the requested range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.models import staging
from feedhouse.models.market import market_summary
from feedhouse.models.weather import weather_summary
from feedhouse.operators.series import filter_trailing_days
from feedhouse.sources.scratch import materialize
from feedhouse.sources.tally import WriteMetrics


def get_recent_weather_summary(raw_df: DataFrame, days: int) -> DataFrame:
    """Return weather mart rows within ``days`` of its latest date. Each day is independent."""
    recent_df = filter_trailing_days(
        staging.drop_null_weather(raw_df), "observed_at", days
    )
    return materialize(weather_summary(staging.stage_weather(recent_df)))


def get_recent_market_summary(raw_df: DataFrame, days: int) -> DataFrame:
    """Return market mart rows within ``days`` of its latest date."""
    (latest_date,) = staging.drop_null_prices(raw_df).agg(F.max("trade_date")).first()
    if latest_date:
        prices_df = staging.stage_prices_since(
            raw_df, latest_date - timedelta(days=days)
        )
        metrics = WriteMetrics(F.max("trade_date") == latest_date)
        summary_df = materialize(metrics.watch(market_summary(prices_df)))
        if metrics.figures() == [True]:
            return summary_df
    # Fall back to full history: the latest prices yield no mart row without a positive prior close.
    return materialize(market_summary(staging.stage_prices(raw_df)))
