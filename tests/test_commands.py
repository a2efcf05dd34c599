"""End-to-end CLI tests, from ingestion to query results."""

import json

import pytest

from feedhouse import cli
from tests import rows
from tests.rows import timestamp_at, day, price, make_weather_row


@pytest.fixture
def run(spark, data_dir, lake, warehouse, tmp_path):
    """Return a CLI runner that adds the standard directory options each command accepts."""
    path_options = {
        "--input": data_dir,
        "--lake": lake.root,
        "--warehouse": warehouse.root,
        "--export": str(tmp_path / "export"),
    }

    def run_command(name, *arguments):
        supported_options = [
            option for option in path_options if option in cli.COMMANDS[name][1].split()
        ]
        return cli.main(
            [
                name,
                *arguments,
                *(f"{option}={path_options[option]}" for option in supported_options),
            ]
        )

    return run_command


def parse_stdout_records(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_commands_ingest_build_and_query_feed_end_to_end(run, capsys):
    query_args = [
        "SELECT top_gainer FROM market_summary WHERE sector = ?",
        "--values",
        '["Fuels"]',
    ]
    assert run("backfill", "--start", "2026-08-01") == 1
    assert run("backfill", "--end", "2026-07-01") == 0
    assert run("load-prices", "--day", "2026-07-02") == 0
    assert run("build", "--feeds", "prices", "--as-of", "2026-08-01T16:00") == 1
    assert run("sql", *query_args) == 1
    assert run("build", "--feeds", "prices", "--as-of", "2026-07-03T16:00") == 0
    assert run("sql", *query_args) == 0
    assert "Alder" in capsys.readouterr().out

    assert run("status") == 1
    assert capsys.readouterr().out.splitlines()[:2] == [
        "prices\trelease 1 as of 2026-07-03 16:00:00",
        "weather\tnot published",
    ]


def test_missing_input_fails_command_and_logs_file_name(spark, lake, tmp_path, caplog):
    assert (
        cli.main(["load-weather", "--input", str(tmp_path), "--lake", lake.root]) == 1
    )
    assert "weather_responses.parquet" in caplog.text


def test_query_commands_print_json_after_refresh(run, capsys):
    assert run("refresh", "--as-of", "2026-07-03T00:00") == 0

    assert run("market") == run("prices", "a.sr", "--limit", "1") == 0
    summary, latest_price = parse_stdout_records(capsys)
    assert (summary["trade_date"], summary["avg_change_pct"]) == ("2026-07-02", 10.0)
    assert (latest_price["ticker"], latest_price["close_price"]) == ("A.SR", 11.0)

    assert run("weather", "ADEN") == 0
    timestamps = [record["observed_at"] for record in parse_stdout_records(capsys)]
    assert timestamps == ["2026-07-02 23:00:00", "2026-07-02 22:00:00"]

    assert run("indicators") == 0 and run("weather", "nowhere") == 1
    assert parse_stdout_records(capsys) == [
        {
            "indicator_code": "X.RATE",
            "indicator_name": "Rate",
            "year": 2020,
            "value": 2.0,
        }
    ]


def test_multipart_export_matches_single_file_export(run, tmp_path):
    assert run("load-indicators") == 0
    assert run("build", "--feeds", "indicators", "--as-of", "2026-07-03T16:00") == 0
    assert run("export") == run("export", "--in-parts") == 0

    export_dir = tmp_path / "export"
    counts = json.loads((export_dir / "meta.json").read_text())["row_counts"]
    assert list(counts.values()) == [0, 0, 1]
    parts = [
        part for name in counts for part in sorted((export_dir / name).glob("part-*"))
    ]
    records = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert records and records == json.loads((export_dir / "econ.json").read_text())


def test_incremental_update_can_be_rolled_back(spark, run, lake, warehouse, capsys):
    assert run("load-weather") == 0
    assert run("catch-up", "weather", "--as-of", "2026-07-01T00:00") == 0
    assert capsys.readouterr().out == "inserted\t1\n"
    assert run("catch-up", "weather") == 0
    assert capsys.readouterr().out == ""

    lake.weather.overwrite(
        rows.table(spark, "raw_weather", [make_weather_row(timestamp_at(2, 5))])
    )
    assert run("catch-up", "weather") == 0
    assert capsys.readouterr().out == "updated\t1\n"
    tables = warehouse.published("weather").values()
    rolled_back_paths = {
        f"{table.path}/{patch}" for table in tables for patch in table.patches
    }
    assert len(rolled_back_paths) == 2
    assert run("unused", "--keep", "0") == 1
    assert (
        run("restore", "weather", "--release", "1") == run("unused", "--keep", "1") == 0
    )
    unused_dirs = capsys.readouterr().out.splitlines()
    assert {
        f"{directory}/date=2026-07-02" for directory in unused_dirs
    } == rolled_back_paths


def test_quarantine_publishes_valid_rows_when_imported_prices_fail_validation(
    run, warehouse, tmp_path
):
    legacy_lake = tmp_path / "old"
    prices = [price(1), price(2, close=0.0), price(3)]
    rows.write_table(legacy_lake / "part.parquet", "raw_prices", prices)
    assert run("adopt", "prices", "--source", str(legacy_lake)) == 0
    assert run("build", "--feeds", "prices", "--as-of", "2026-07-03T16:00") == 1
    assert run("quarantine", "--as-of", "2026-07-03T16:00") == 0
    assert [row.trade_date for row in warehouse.read("market_summary").collect()] == [
        day(3)
    ]


def test_loads_only_responses_within_fetch_window(run, lake):
    assert run("load-weather", "--fetched-before", "2026-07-03T00:00") == 1
    assert run("load-weather", "--merge", "--fetched-from", "2026-07-03T00:01") == 0
    assert lake.weather.periods() == []
    assert run("load-weather", "--fetched-from", "2026-07-03T00:00") == 0
    assert lake.weather.periods() == [day(2)]


def test_upkeep_profile_dimension_and_answer_commands_succeed_after_refresh(
    spark, run, tmp_path, capsys
):
    assert run("refresh", "--as-of", "2026-07-03T00:00") == 0
    assert run("upkeep", f"--archive={tmp_path}/archive", "--cutoff", "2026-07-03") == 0
    assert capsys.readouterr().out == "2026-07-02\tarchive\t2\t1\t2\t1\n"
    assert (
        run("profile")
        == run("dimension")
        == run("answer", f"--output={tmp_path}/answers")
        == 0
    )
    output_dirs = ("warehouse/profile", "warehouse/dimensions/tickers", "answers")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in output_dirs
    ] == [35, 1, 2]


def test_resuming_completed_backfill_is_noop(run, capsys):
    for days_written in (2, 0):
        assert run("backfill", "--resume", "history") == 0
        assert len(capsys.readouterr().out.splitlines()) == days_written


def test_stream_uses_configured_state_partition_count(run, tmp_path):
    rows.write_table(
        tmp_path / "landing" / "first.parquet",
        "raw_weather",
        [make_weather_row(timestamp_at(1))],
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("landing", "checkpoint", "target")
    ]
    assert run("stream", "dedup", *path_args, "--state-partitions", "2") == 0
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 2


def test_stream_processes_available_files_in_landing_directory(
    run, warehouse, tmp_path
):
    rows.write_table(
        tmp_path / "landing" / "first.parquet",
        "raw_weather",
        [make_weather_row(timestamp_at(1))],
    )
    path_args = [f"--{name}={tmp_path / name}" for name in ("landing", "checkpoint")]
    assert run("stream", "prices", *path_args, "--target", warehouse.root) == 1
    assert run("stream", "weather-mart", *path_args, "--target", warehouse.root) == 0
    assert warehouse.read("weather_summary").count() == 1
