"""Tests for jobs that read only from the published warehouse."""

from datetime import date, datetime, time

import pytest

from feedhouse.plans import export, queries
from feedhouse.plans.build import publish_unchecked
from feedhouse.quality.profile import profile_warehouse
from feedhouse.quality.queries_sql import TABLE_ROWS
from feedhouse.serving.published import build_api_responses
from tests.rows import (
    timestamp_at,
    day,
    make_indicator_row,
    create_input_dir,
    price,
    make_weather_row,
    table,
)
from tests.support import assert_same_rows, get_parquet_mtimes, run_sql, sample_dir

REQUESTS = [
    (1, timestamp_at(2), "prices", "a.sr", 1),
    (2, timestamp_at(2), "prices", "nothing", None),
    (3, timestamp_at(2), "weather", "ADEN", -1),
    (4, timestamp_at(2), "other", "aden", 1),
]


def collect_non_null_values(df):
    return [tuple(value for value in row if value is not None) for row in df.collect()]


def test_each_feed_serves_last_successful_build_or_reports_unavailable(spark, tmp_path):
    data_dir = create_input_dir(
        tmp_path,
        api_requests=REQUESTS,
        raw_prices=[price(0, close=8.0), price(1), price(2, close=-1.0)],
        raw_weather=[make_weather_row(timestamp_at(-9))],
        raw_indicators=[
            make_indicator_row(2020, 1.0),
            make_indicator_row(2021, 2.0),
            make_indicator_row(1990, 3.0, "A.B"),
        ],
    )
    first_build_at = timestamp_at(1, 16)
    second_build_at = timestamp_at(2, 16)
    assert set(
        collect_non_null_values(queries.serve_published_warehouse(spark, data_dir))
    ) == {
        (
            "prices",
            1,
            1,
            "ok",
            first_build_at,
            day(1),
            "A.SR",
            "A",
            "Fuels",
            10.0,
            10.0,
            10.0,
            10.0,
            10,
        ),
        ("prices", 2, 0, "not_found", first_build_at),
        ("weather", 3, 0, "unavailable"),
        (
            "market",
            1,
            "ok",
            first_build_at,
            day(1),
            "Fuels",
            1,
            10,
            25.0,
            "A",
            25.0,
            "A",
            25.0,
        ),
        ("indicators", 1, "ok", second_build_at, "A.B", "Rate", 1990, 3.0),
        ("indicators", 2, "ok", second_build_at, "X.RATE", "Rate", 2021, 2.0),
    }


def test_empty_warehouse_returns_unavailable_for_all_requests(spark, warehouse):
    responses = build_api_responses(warehouse, table(spark, "api_requests", REQUESTS))
    request_keys = [
        ("indicators",),
        ("market",),
        ("prices", 1),
        ("prices", 2),
        ("weather", 3),
    ]
    assert sorted(collect_non_null_values(responses)) == [
        (*key, 0, "unavailable") for key in request_keys
    ]


def test_profiling_is_repeatable_and_does_not_modify_tables(spark, warehouse):
    raw_df = table(
        spark,
        "raw_weather",
        [
            make_weather_row(timestamp_at(1), "", wind=None),
            make_weather_row(timestamp_at(2), "", -1.0),
        ],
    )
    publish_unchecked("weather", raw_df, warehouse, timestamp_at(2))
    mtimes_before = get_parquet_mtimes(f"{warehouse.root}/tables")
    profile_warehouse(warehouse)
    profile = {row[:2]: row[3:] for row in profile_warehouse(warehouse).collect()}

    assert (
        len(profile) == 35
        and get_parquet_mtimes(f"{warehouse.root}/tables") == mtimes_before
    )
    assert profile["stg_weather", "city"] == (2, 0, 1, None, None, None, None)
    assert profile["stg_weather", "wind_speed_kmh"] == (2, 1, 1, 5.0, 5.0, None, None)
    assert profile["weather_summary", "obs_date"] == (
        2,
        0,
        2,
        None,
        None,
        timestamp_at(1),
        timestamp_at(2),
    )
    assert profile["stg_prices", "volume"] == (0, 0, 0, None, None, None, None)


def test_sample_profile_is_exact_except_for_approximate_distinct_counts(spark):
    data_dir = sample_dir("sf0.01")
    profile = {
        row[:2]: row for row in queries.profile_warehouse(spark, data_dir).collect()
    }
    for name, statement in TABLE_ROWS.items():
        columns, rows = run_sql(statement, data_dir)
        for (column, data_type), values in zip(columns, zip(*rows)):
            stats, distinct_values = profile[name, column], set(values) - {None}
            assert (stats.row_count, stats.null_count) == (
                len(values),
                values.count(None),
            )
            assert stats.distinct_values == pytest.approx(
                len(distinct_values), rel=0.03
            )
            bounds = (
                []
                if data_type == "string"
                else [min(distinct_values), max(distinct_values)]
            )
            bounds = [
                datetime.combine(bound, time()) if type(bound) is date else bound
                for bound in bounds
            ]
            assert [value for value in stats[-4:] if value is not None] == bounds


def test_export_query_publishes_complete_tables(spark, monkeypatch):
    data_dir = sample_dir("sf0.001")
    warehouses = []
    original_export = export.export_dashboard

    def spy_export(warehouse, folder):
        warehouses.append(warehouse)
        return original_export(warehouse, folder)

    monkeypatch.setattr(export, "export_dashboard", spy_export)
    queries.json_export(spark, data_dir)
    for name, statement in TABLE_ROWS.items():
        assert_same_rows(warehouses[0].read(name), run_sql(statement, data_dir)[1])
