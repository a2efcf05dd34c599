"""Least-squares linear regression using single-pass Spark aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedhouse.feeds.weather import observed_rows
from feedhouse.feeds.weather_bodies import FALLBACK, PRIMARY
from feedhouse.schemas import WEATHER_MEASURES
from feedhouse.serving.extracts import FIRST_INDICATOR_YEAR

MIN_TREND_YEARS = 3


def indicator_trends(
    indicators: DataFrame, start_year: int = FIRST_INDICATOR_YEAR
) -> DataFrame:
    """Fit a linear trend to each staged indicator and project it one year ahead."""
    slope = regr_slope("value", "year")
    next_year = F.max("year") + 1
    # Extrapolate from the means to avoid floating-point cancellation with a year-zero intercept.
    projected = avg("value") + slope * (next_year - avg("year"))
    return (
        indicators.filter(col("year") >= start_year)
        .groupBy("indicator_code")
        .agg(
            count("*").alias("years"),
            slope.alias("slope"),
            next_year.alias("next_year"),
            projected.alias("projected_value"),
        )
        .filter(col("years") >= MIN_TREND_YEARS)
    )


def fallback_calibration(responses: DataFrame) -> DataFrame:
    """Regress the primary provider's readings on the fallback provider's for each measure.

    The fit uses each provider's latest reading for the city-hours that both observed. Fallback
    wind speeds of zero are excluded because zero can also indicate a missing value.
    """

    def get_latest_reading(provider: str) -> Column:
        reading = struct("fetched_at", "response_id", "entry_no", *WEATHER_MEASURES)
        return F.max(when(col("source") == provider, reading)).alias(provider)

    def fit_measure(measure: str) -> Column:
        x = col(FALLBACK)[measure]
        y = col(PRIMARY)[measure]
        is_valid = (
            y.isNotNull() & (x != 0) if measure == "wind_speed_kmh" else y.isNotNull()
        )
        return struct(
            lit(measure).alias("measure"), *_regression_aggregates(y, when(is_valid, x))
        )

    by_city_hour = observed_rows(responses).groupBy("observed_at", "city")
    paired = by_city_hour.agg(
        get_latest_reading(PRIMARY), get_latest_reading(FALLBACK)
    ).dropna()
    fits = paired.agg(array(*map(fit_measure, WEATHER_MEASURES)).alias("lines"))
    return fits.select(inline("lines"))


def _regression_aggregates(y: Column, x: Column) -> list[Column]:
    pair_count = regr_count(y, x)
    slope = regr_slope(y, x)
    residual_sum_squares = greatest(regr_syy(y, x) - slope * regr_sxy(y, x), lit(0.0))
    stats = {
        "slope": slope,
        "intercept": regr_intercept(y, x),
        "rmse": sqrt(try_divide(residual_sum_squares, pair_count)),
    }
    has_variance = F.min(x) < F.max(x)
    return [
        pair_count.alias("pairs"),
        *(when(has_variance, v).alias(name) for name, v in stats.items()),
    ]
