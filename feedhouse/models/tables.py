"""All five warehouse tables as DataFrames, for querying raw data without running a build."""

from pyspark.sql import DataFrame

from feedhouse.models import staging
from feedhouse.models.market import market_summary
from feedhouse.models.weather import weather_summary
from feedhouse.sources.lake import RawFeeds


def build_table_dataframes(lake: RawFeeds) -> dict[str, DataFrame]:
    """Return each table by name, without quality checks. Marts reuse the staging shuffles."""
    prices_df = staging.stage_prices(lake.read("prices"))
    weather_df = staging.stage_weather(lake.read("weather"))
    return {
        "stg_prices": prices_df,
        "stg_weather": weather_df,
        "stg_indicators": staging.stage_indicators(lake.read("indicators")),
        "market_summary": market_summary(prices_df),
        "weather_summary": weather_summary(weather_df),
    }
