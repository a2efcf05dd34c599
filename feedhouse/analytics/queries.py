"""Analytics and statistical model queries that run directly on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from feedhouse.analytics import (
    anomalies,
    climate,
    forecast,
    market,
    overview,
    regression,
)
from feedhouse.feeds.landed import read_weather_replies
from feedhouse.models import queries as models
from feedhouse.models.staging import stage_prices, stage_weather
from feedhouse.scenario import HOLDOUT_START
from feedhouse.sources.inputs import read_input

log = logging.getLogger(__name__)


def sector_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, breadth and mean change by month and sector, with monthly and grand totals."""
    return market.monthly_rollup(models.daily_change(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each sector's daily changes."""
    return market.change_quantiles(models.daily_change(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-weight index (base 100) per sector, with its running peak."""
    return market.sector_index(models.daily_change(spark, data_dir))


def smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving average of each ticker's closing prices."""
    raw = read_input(spark, data_dir, "raw_prices")
    return market.smoothed_closes(stage_prices(raw))


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each price that passes the rule-based checks against its ticker's history."""
    raw = read_input(spark, data_dir, "raw_prices")
    return anomalies.anomaly_scores(stage_prices(raw))


def daily_feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily market and weather summaries on date."""
    return overview.daily_overview(
        models.sector_daily_summary(spark, data_dir),
        models.weather_daily_summary(spark, data_dir),
    )


def approx_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and observations in the raw weather data, per day and overall."""
    return climate.approximate_coverage(read_input(spark, data_dir, "raw_weather"))


def heat_wave_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hot city-days into heat waves that are contiguous in space and time."""
    daily_max = climate.daily_max_temperatures(
        read_input(spark, data_dir, "raw_weather")
    )
    return climate.detect_heat_waves(
        daily_max, read_input(spark, data_dir, "city_catalog")
    )


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by temperature, humidity and wind."""
    return climate.cluster_cities_by_climate(models.stage_weather(spark, data_dir))


def forecast_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts and actuals for a holdout day, and log model and baseline MAE."""
    # Split before staging so the date filter is pushed down to each split's scan.
    splits = forecast.split_at(
        read_input(spark, data_dir, "raw_weather"), HOLDOUT_START
    )
    training, holdout = map(stage_weather, splits)
    predictions, errors = forecast.fit(training, HOLDOUT_START).evaluate(holdout)
    log.info("forecast: %s", errors)
    return predictions


def calibrate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear corrections that calibrate the fallback provider against the primary."""
    return regression.fallback_calibration(read_weather_replies(spark, data_dir))


def indicator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each indicator's linear trend since 2000 and project it to the next unpublished year."""
    return regression.indicator_trends(models.stage_indicators(spark, data_dir))
