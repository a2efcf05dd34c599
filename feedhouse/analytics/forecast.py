"""Day-ahead forecasting of hourly temperature.

The forecast is a city's mean daily cycle plus a fraction of its previous day's anomaly. That
fraction, the persistence coefficient, is fitted on recent days across all cities. The model is a
DataFrame with one row per city, so both training and prediction stay distributed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    hour,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from feedhouse.functions.temporal import timestamp_ntz_lit
from feedhouse.models.weather import observation_day
from feedhouse.quality.suite import TEMPERATURE_RANGE
from feedhouse.sources.scratch import materialize
from feedhouse.sources.tally import WriteMetrics

MIN_TRAINING_HOURS = 48
RECENT_DAYS = 5


@dataclass(frozen=True)
class HoldoutErrors:
    """Mean absolute errors of the model and the city-mean baseline, in degrees Celsius."""

    rows: int
    predicted: float | None
    baseline: float | None


@dataclass(frozen=True)
class TemperatureModel:
    """Per-city mean temperature, hour-of-day means and anomaly for the day before ``origin``."""

    cities: DataFrame
    persistence: float
    origin: datetime

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``baseline_c`` and ``predicted_c`` to ``df``, dropping cities not in the model."""
        hourly_mean = coalesce(
            try_element_at("cycle", hour("observed_at")), "baseline_c"
        )
        days_ahead = datediff(observation_day(), lit(self.origin.date())) + 1
        decay = F.pow(self.persistence, greatest(days_ahead, lit(1)))
        predicted = hourly_mean + col("anomaly") * decay
        joined = df.join(self.cities, "city")
        return joined.select(*df.columns, "baseline_c", predicted.alias("predicted_c"))

    def evaluate(self, holdout: DataFrame) -> tuple[DataFrame, HoldoutErrors]:
        """Return predictions and model and baseline MAE for valid staged rows in ``holdout``."""
        actual = col("temperature_c").alias("actual_c")
        observations = _filter_valid_temperatures(holdout).select(
            "city", "observed_at", actual
        )
        errors = [
            F.abs(col(name) - col("actual_c")) for name in ("predicted_c", "baseline_c")
        ]
        metrics = WriteMetrics(count("*"), *map(avg, errors))
        predictions = materialize(metrics.watch(self.predict(observations)))
        return predictions, HoldoutErrors(*metrics.figures())


def fit(weather: DataFrame, origin: datetime) -> TemperatureModel:
    """Fit the model using only valid staged observations before ``origin``."""
    temperature = col("temperature_c")
    training, _ = split_at(_filter_valid_temperatures(weather), origin)
    with_age = training.withColumn(
        "days_back", datediff(lit(origin.date()), observation_day())
    )
    days_back = col("days_back")
    anomaly_lags = {f"anomaly_{lag}": lag for lag in range(1, RECENT_DAYS + 1)}

    hourly_stats = with_age.groupBy("city", hour("observed_at").alias("hour")).agg(
        count("*").alias("rows"),
        F.sum(temperature).alias("total"),
        *(
            (avg(when(days_back == lag, temperature)) - avg(temperature)).alias(name)
            for name, lag in anomaly_lags.items()
        ),
    )
    cycle = map_from_entries(collect_list(struct("hour", col("total") / col("rows"))))
    city_stats = materialize(
        hourly_stats.groupBy("city")
        .agg(
            F.sum("rows").alias("training_hours"),
            (F.sum("total") / F.sum("rows")).alias("baseline_c"),
            cycle.alias("cycle"),
            *(avg(name).alias(name) for name in anomaly_lags),
        )
        .filter(col("training_hours") >= MIN_TRAINING_HOURS)
    )

    anomaly = coalesce("anomaly_1", lit(0.0)).alias("anomaly")
    city_params = city_stats.select("city", "baseline_c", "cycle", anomaly)
    return TemperatureModel(
        city_params, _estimate_persistence(city_stats, list(anomaly_lags)), origin
    )


def _estimate_persistence(city_stats: DataFrame, anomaly_cols: Sequence[str]) -> float:
    """Estimate the AR(1) coefficient, clipped to [0, 1], from ``anomaly_cols`` (newest first)."""
    lag_pairs = [
        struct(col(current_col).alias("later"), col(previous_col).alias("earlier"))
        for current_col, previous_col in pairwise(anomaly_cols)
    ]
    earlier, later = col("earlier"), col("later")
    pairs = city_stats.select(inline(array(*lag_pairs))).dropna()
    (slope,) = pairs.agg(
        try_divide(F.sum(earlier * later), F.sum(earlier * earlier))
    ).first()
    return min(max(slope or 0.0, 0.0), 1.0)


def split_at(weather: DataFrame, origin: datetime) -> tuple[DataFrame, DataFrame]:
    """Split observations into those before ``origin`` and those at or after it."""
    is_before_origin = col("observed_at") < timestamp_ntz_lit(origin)
    return weather.filter(is_before_origin), weather.filter(~is_before_origin)


def backtest(weather: DataFrame, origin: datetime) -> tuple[DataFrame, HoldoutErrors]:
    """Fit on staged weather before ``origin`` and evaluate the model and baseline on the rest."""
    training, holdout = split_at(weather, origin)
    return fit(training, origin).evaluate(holdout)


def _filter_valid_temperatures(weather: DataFrame) -> DataFrame:
    return weather.filter(col("temperature_c").between(*TEMPERATURE_RANGE))
