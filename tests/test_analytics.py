"""Test approximations and ML models against error bounds and synthetic ground truth."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import to_date, when

from feedhouse.analytics import anomalies, climate, forecast, market, queries
from feedhouse.models import queries_sql as sql
from feedhouse.models.queries import stage_weather
from feedhouse.models.staging import stage_prices
from feedhouse.models.weather import weather_summary
from feedhouse.scenario import HOLDOUT_START
from feedhouse.sources.inputs import read_input
from tests.rows import (
    INF,
    NAN,
    timestamp_at,
    day,
    create_input_dir,
    price,
    make_weather_row,
    table,
)
from tests.support import assert_same_rows, run_sql, sample_dir

SAMPLES = ["sf0.001", "sf0.01"]


def test_change_quantiles_are_observed_values_within_rank_tolerance(spark):
    data_dir = sample_dir("sf0.1")
    changes = defaultdict(list)
    _, reference_rows = run_sql(
        f"SELECT sector, change_pct FROM ({sql.DAILY_CHANGE})", data_dir
    )
    for sector, change in reference_rows:
        changes[sector].append(change)

    estimates = queries.approx_change_quantiles(spark, data_dir).collect()
    assert {row.sector: row.changes for row in estimates} == {
        k: len(v) for k, v in changes.items()
    }
    for row in estimates:
        values = sorted(changes[row.sector])
        tolerance = 0.005 * len(values) + 1
        for name, quantile in market.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_quantiles_are_exact_on_small_input_and_include_null_sector(spark, tmp_path):
    raw = [price(1, f"T{n}", 128.0) for n in range(10)]
    raw += [price(2, f"T{n}", 128.0 + 32 * n) for n in range(9)] * 2
    raw += [price(2, "T9", 64.0, sector=None), price(3, "T9", NAN)]
    assert_same_rows(
        queries.approx_change_quantiles(
            spark, create_input_dir(tmp_path, raw_prices=raw)
        ),
        [("Fuels", 9, 0.0, 50.0, 100.0, 150.0, 200.0), (None, 1, *[-50.0] * 5)],
    )


def test_coverage_is_exact_on_small_input_and_skips_missing_measurements(
    spark, tmp_path
):
    raw = [
        make_weather_row(timestamp_at(1), city) for city in ("aden", "aden", "Aden", "")
    ]
    raw += [
        make_weather_row(timestamp_at(1, 0.5)),
        make_weather_row(timestamp_at(2)),
        make_weather_row(timestamp_at(3), temperature=NAN),
    ]
    assert_same_rows(
        queries.approx_weather_coverage(
            spark, create_input_dir(tmp_path / "few", raw_weather=raw)
        ),
        [("2026-07-01", 5, 3, 4), ("2026-07-02", 1, 1, 1), ("all", 6, 3, 5)],
    )
    empty_coverage_df = queries.approx_weather_coverage(
        spark, create_input_dir(tmp_path / "none")
    )
    assert_same_rows(empty_coverage_df, [("all", 0, 0, 0)])


def test_coverage_is_within_tolerance_and_invariant_to_duplicates_and_order(spark):
    data_dir = sample_dir("sf0.1")
    exact_sql = f"""
    SELECT coalesce(day, 'all'), count(*), count(DISTINCT city), count(DISTINCT (city, observed_at))
    FROM (SELECT *, observed_at::DATE::VARCHAR AS day FROM ({sql.NON_NULL_WEATHER}))
    GROUP BY ROLLUP (day)
    """
    estimates = sorted(queries.approx_weather_coverage(spark, data_dir).collect())
    for estimate, expected in zip(
        estimates, sorted(run_sql(exact_sql, data_dir)[1]), strict=True
    ):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.05
        )

    raw = read_input(spark, data_dir, "raw_weather")
    duplicated_coverage_df = climate.approximate_coverage(
        raw.unionByName(raw).repartition(5)
    )
    assert_same_rows(
        duplicated_coverage_df.drop("row_count"),
        [(row[0], *row[2:]) for row in estimates],
    )


def test_exponential_smoothing_matches_recurrence_exactly_on_long_series(spark):
    rng = random.Random(7)
    closes = [round(rng.uniform(-1, 50), 2) for _ in range(9000)]
    expected = []
    for close in filter(lambda close: close > 0, closes):
        expected.append(0.1 * close + 0.9 * expected[-1] if expected else close)
    raw = [price(day_number, close=close) for day_number, close in enumerate(closes)]
    staged_df = stage_prices(table(spark, "raw_prices", raw))
    smoothed = market.smoothed_closes(staged_df).orderBy("trade_date").collect()
    assert [row.smoothed_close for row in smoothed] == expected


def test_heat_wave_links_neighbouring_cities_and_days_transitively(spark):
    chain = [(f"c{n:02}", -2.0 + n / 2, 40.0 - n / 2) for n in range(30)]
    extra_cities = [("twin", -2.0, 40.0), ("lone", -2.01, 41.0)]
    hot_rows = [
        make_weather_row(timestamp_at(n), city, 45.0)
        for n, (city, _, _) in enumerate(chain)
    ]
    hot_rows += [
        make_weather_row(timestamp_at(0), city, 60.0)
        for city in ("twin", "lone", "unlisted")
    ]
    hot_rows += [
        make_weather_row(timestamp_at(1), "lone", 60.1),
        make_weather_row(timestamp_at(2), "lone", 50.0),
    ]
    waves = climate.detect_heat_waves(
        weather_summary(table(spark, "raw_weather", hot_rows)),
        table(spark, "city_catalog", chain + extra_cities),
    )
    assert_same_rows(
        waves.drop("city", "obs_date"),
        [(day(0), day(29), "c00", 31)] * 31
        + [(day(0), day(0), "lone", 1), (day(2), day(2), "lone", 1)],
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_climate_cluster_inertia_does_not_exceed_temperature_quartile_baseline(
    spark, sample
):
    data_dir = sample_dir(sample)
    means_sql = f"""
    SELECT city, avg(temperature_c), avg(humidity_pct), avg(wind_speed_kmh)
    FROM ({sql.STAGE_WEATHER})
    WHERE temperature_c BETWEEN -15 AND 60 AND humidity_pct BETWEEN 0 AND 100
      AND isfinite(wind_speed_kmh)
    GROUP BY city HAVING count(*) >= 24
    """
    cities = (
        queries.city_climate_clusters(spark, data_dir)
        .orderBy("mean_temperature_c")
        .collect()
    )
    assert_same_rows([city[:4] for city in cities], run_sql(means_sql, data_dir)[1])

    points = np.array([city[1:4] for city in cities])
    points /= points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )

    cluster_ids = np.array([city.cluster_id for city in cities])
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert compute_inertia(cluster_ids) <= compute_inertia(
        4 * np.arange(len(cities)) // len(cities)
    )


def test_clustering_recovers_synthetic_climates_for_cities_with_enough_valid_hours(
    spark, tmp_path
):
    climates = {
        "a": (20.0, 10.0),
        "b": (21.0, 90.0),
        "c": (40.0, 10.0),
        "d": (41.0, 90.0),
    }
    raw = [
        make_weather_row(
            timestamp_at(1, hour),
            f"{name}{city_index}",
            temperature + city_index / 10,
            humidity,
        )
        for name, (temperature, humidity) in climates.items()
        for city_index in (1, 2)
        for hour in range(24)
    ]
    raw += [make_weather_row(timestamp_at(1, hour), "short") for hour in range(23)] * 2
    for city in ("a1", "short"):
        raw += [
            make_weather_row(timestamp_at(2), city, 99.0),
            make_weather_row(timestamp_at(3), city, humidity=None),
        ]
        raw += [make_weather_row(timestamp_at(4), city, wind=INF)]

    cities = queries.city_climate_clusters(
        spark, create_input_dir(tmp_path, raw_weather=raw)
    ).collect()
    clusters = [
        sorted(row.city for row in cities if row.cluster_id == n) for n in range(4)
    ]
    assert sorted(clusters) == [[f"{name}1", f"{name}2"] for name in climates]
    assert min(cities)[1:4] == pytest.approx((20.1, 10.0, 5.0))


def test_forecasts_daily_cycle_exactly_for_cities_with_two_days_of_history(
    spark, tmp_path
):
    raw = [
        make_weather_row(timestamp_at(n, hour), temperature=20.0 + hour)
        for n in (-1, 0, 1)
        for hour in range(20)
    ]
    raw += [
        make_weather_row(timestamp_at(-2, 5), temperature=99.0),
        make_weather_row(timestamp_at(1, 5), temperature=NAN),
    ]
    raw += [make_weather_row(timestamp_at(0, hour), "new") for hour in range(1, 50)]
    raw += [
        make_weather_row(timestamp_at(2, 5), temperature=26.0),
        make_weather_row(timestamp_at(2, 22)),
        make_weather_row(timestamp_at(3), "aden", 61.0),
    ]
    assert_same_rows(
        queries.forecast_hourly_temperature(
            spark, create_input_dir(tmp_path, raw_weather=raw)
        ),
        [
            ("aden", timestamp_at(2, 5), 26.0, 29.5, 25.0),
            ("aden", timestamp_at(2, 22), 30.0, 29.5, 29.5),
        ],
    )


@pytest.mark.parametrize("sample", SAMPLES)
def test_forecast_beats_city_mean_baseline_on_holdout(spark, sample):
    data_dir = sample_dir(sample)
    holdout_sql = f"""
    WITH plausible AS (FROM ({sql.STAGE_WEATHER}) WHERE temperature_c BETWEEN -15 AND 60)
    SELECT city, observed_at, temperature_c, baseline FROM plausible JOIN (
        SELECT city, avg(temperature_c) AS baseline FROM plausible
        WHERE observed_at < '{HOLDOUT_START}' GROUP BY city HAVING count(*) >= 48
    ) USING (city) WHERE observed_at >= '{HOLDOUT_START}'
    """
    predictions, errors = forecast.backtest(
        stage_weather(spark, data_dir), HOLDOUT_START
    )
    assert_same_rows(predictions.drop("predicted_c"), run_sql(holdout_sql, data_dir)[1])
    absolute_errors = [
        abs(row.predicted_c - row.actual_c) for row in predictions.collect()
    ]
    assert errors.predicted == pytest.approx(np.mean(absolute_errors))
    assert errors.predicted <= 0.4 * errors.baseline


def test_holdout_data_does_not_leak_into_forecast(spark):
    weather_df = stage_weather(spark, sample_dir("sf0.001"))
    is_holdout = to_date("observed_at") >= HOLDOUT_START.date()
    masked_temperature = when(is_holdout, 0.0).otherwise(weather_df.temperature_c)
    masked_df = weather_df.withColumn("temperature_c", masked_temperature)
    original_forecast, masked_forecast = (
        forecast.backtest(df, HOLDOUT_START)[0] for df in (weather_df, masked_df)
    )
    assert_same_rows(
        original_forecast.drop("actual_c"), masked_forecast.drop("actual_c")
    )


def test_flags_injected_anomalies_but_not_normal_volatility_or_level_shifts(spark):
    rng = random.Random(8)
    prices = {}
    for ticker, volatility in (("CALM", 0.004), ("WILD", 0.08)):
        level = 50.0
        for day_number in range(300):
            level *= math.exp(rng.gauss(0, volatility)) * (
                1.5 if day_number == 150 else 1
            )
            prices[ticker, day_number] = dict(
                close=level, volume=1e5 * math.exp(rng.gauss(0, 0.4))
            )
    # Inject anomalies: the same spike in both tickers, an invalid range and a volume outlier.
    for key in (("CALM", 50), ("WILD", 50), ("CALM", 299)):
        prices[key]["close"] *= 1.2
    prices["CALM", 80] |= dict(low=1.0, high=2.0)
    prices["CALM", 200]["volume"] *= 1000
    prices |= {("NEW", 1): dict(volume=0.0), ("BROKEN", 1): dict(close=-1.0)}

    raw = [
        price(day_number, ticker, **values)
        for (ticker, day_number), values in prices.items()
    ]
    scores = anomalies.anomaly_scores(
        stage_prices(table(spark, "raw_prices", raw))
    ).collect()
    assert len(scores) == 601 and all(
        math.isfinite(row.anomaly_score) for row in scores
    )
    assert {
        (row.ticker, row.trade_date, row.reason) for row in scores if row.is_anomaly
    } == {
        ("CALM", day(50), "spike"),
        ("CALM", day(80), "range"),
        ("CALM", day(200), "volume"),
        ("CALM", day(299), "spike"),
    }
