import json
from dataclasses import astuple
from datetime import UTC, datetime

import pytest

from feedhouse.catalog import QUERIES
from feedhouse.errors import JobFailedError
from feedhouse.plans import ingest, queries, refresh
from feedhouse.plans.alerts import failure_log
from feedhouse.plans.queries_sql import FEED_EXTRACTS
from tests import rows
from tests.rows import (
    NAN,
    timestamp_at,
    make_indicator_row,
    create_input_dir,
    price,
    make_weather_row,
)
from tests.support import assert_same_rows, run_sql, sample_dir, settings, stop

SUCCESSFUL_REFRESH_ROWS = [
    ("prices", 2, 2, True, 1),
    ("weather", 2, 2, True, 1),
    ("indicators", 2, 2, True, 1),
]


@pytest.fixture
def run(data_dir, lake, warehouse, tmp_path):
    def run_refresh(notify=None):
        export_dir = str(tmp_path / "export")
        feed_results = refresh.scheduled_refresh(
            data_dir, lake, warehouse, export_dir, None, notify, 0
        )
        return list(map(astuple, feed_results))

    return run_refresh


def test_rerun_completes_refresh_interrupted_before_export(run, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        JobFailedError, match="dashboard_export"
    ):
        patch.setattr(refresh, "export_dashboard", stop)
        run()
    assert run() == SUCCESSFUL_REFRESH_ROWS

    export_paths = (tmp_path / "export").glob("*.json")
    exports = {path.name: json.loads(path.read_text()) for path in export_paths}
    manifest = exports.pop("meta.json")
    assert manifest["row_counts"] == {
        name: len(records) for name, records in exports.items()
    }
    assert exports["econ.json"] == [
        {
            "indicator_code": "X.RATE",
            "indicator_name": "Rate",
            "year": 2020,
            "value": 2.0,
        }
    ]


def test_ingest_makes_at_most_three_attempts_without_blocking_other_feeds(
    run, warehouse, monkeypatch
):
    attempts = iter([stop, stop, ingest.load_indicators])
    monkeypatch.setattr(ingest, "load_indicators", lambda *args: next(attempts)(*args))
    monkeypatch.setattr(ingest, "load_weather", stop)

    alerts = []
    assert run(alerts.append) == [
        SUCCESSFUL_REFRESH_ROWS[0],
        ("weather", 0, 0, False, 0),
        SUCCESSFUL_REFRESH_ROWS[2],
    ]
    assert [alert.job_name for alert in alerts] == [
        "weather_ingestion",
        "weather_transform",
    ]
    assert alerts[0].run_id in alerts[0].message and "Stopped" in alerts[0].message
    assert_same_rows(
        failure_log(warehouse).read().groupBy("job_name").max("attempt"),
        [
            ("weather_ingestion", 3),
            ("weather_transform", 1),
            ("indicator_ingestion", 2),
        ],
    )


def test_manifest_reports_row_count_per_extract(spark):
    data_dir = sample_dir("sf0.001")
    started_at = datetime.now(UTC)
    manifest = queries.export_manifest(spark, data_dir).collect()
    expected = {
        name: len(run_sql(sql, data_dir)[1]) for name, sql in FEED_EXTRACTS.values()
    }
    assert {row.file_name: row.row_count for row in manifest} == expected
    ((updated_at, source),) = {(row.updated_at, row.source) for row in manifest}
    assert source and started_at <= datetime.fromisoformat(updated_at) <= datetime.now(
        UTC
    )


def test_manifest_excludes_duplicates_and_reports_zero_for_empty_extract(
    spark, tmp_path
):
    weather_rows = [
        make_weather_row(timestamp_at(day_number)) for day_number in (0, 1, 1, 8)
    ] + [make_weather_row(timestamp_at(20), temperature=NAN)]
    indicator_rows = [
        make_indicator_row(1999, 1.0),
        make_indicator_row(2000, 0.0),
        make_indicator_row(2000, 2.0),
    ]
    data_dir = create_input_dir(
        tmp_path,
        raw_prices=[price(1)],
        raw_weather=weather_rows,
        raw_indicators=indicator_rows,
    )
    assert_same_rows(
        queries.export_manifest(spark, data_dir).select("file_name", "row_count"),
        [("market_summary.json", 0), ("weather_daily.json", 2), ("econ.json", 1)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflowing_year_fails_transform_but_is_counted_in_lake(spark, tmp_path, ansi):
    response = rows.indicator_reply(
        rows.make_indicator_body({2020: 1.0, 20200101000: 2.0})
    )
    input_dir = create_input_dir(
        tmp_path, indicator_catalog=rows.INDICATOR_NAMES, indicator_responses=[response]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        summary_df = queries.scheduled_refresh(spark, input_dir).filter(
            "feed = 'indicators'"
        )
        assert_same_rows(summary_df, [("indicators", 2, 0, False, 0)])


# Deliberately malformed: these suffixes would close a JSON wrapper added around the body.
@pytest.mark.parametrize("ending", ['],"x":[1', '],"closed":true} <html>'])
def test_body_with_trailing_text_is_flagged_and_triggers_fallback_or_alert(
    spark, tmp_path, ending
):
    primary_body = rows.make_primary_body({timestamp_at(1): 30.0})
    fallback_body = rows.make_fallback_body(
        rows.make_fallback_entry(timestamp_at(1), air_temperature=29.0)
    )
    input_dir = create_input_dir(
        tmp_path,
        indicator_catalog=rows.INDICATOR_NAMES,
        indicator_responses=[
            rows.indicator_reply(rows.make_indicator_body({2020: 1.0}) + ending)
        ],
        weather_responses=[
            rows.weather_reply(primary_body + ending),
            rows.weather_reply(fallback_body, provider="fallback"),
            rows.weather_reply(fallback_body + ending, run=2, provider="fallback"),
        ],
    )

    def run_query(name, *columns):
        return QUERIES[name](spark, input_dir).select(*columns)

    assert run_query("envelope_unwrap", "value").isEmpty()
    assert_same_rows(
        run_query("unusable_responses", "problem"), [("malformed_body",)] * 3
    )
    assert_same_rows(
        run_query("provider_fallback", "run_id", "source"), [(1, "fallback")]
    )
    assert_same_rows(
        run_query("failed_run_alerts", "job_name", "run_id"),
        [("weather_ingestion", 2), ("indicator_ingestion", 1)],
    )
