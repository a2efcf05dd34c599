from dataclasses import astuple
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from feedhouse.plans import upkeep
from feedhouse.schemas import RAW_WEATHER
from feedhouse.sources.files import FileStore
from feedhouse.sources.lake import Lake
from feedhouse.sources.tables import PartitionedTable
from tests.rows import timestamp_at, day, make_weather_row, write_table
from tests.support import (
    Stopped,
    assert_same_rows,
    get_parquet_mtimes,
    stages_run,
    stop,
)

OLD_ROWS = [
    make_weather_row(timestamp_at(1), temperature=None, landed_at=timestamp_at(2)),
    make_weather_row(timestamp_at(1), temperature=99.0),
]
CURRENT_ROWS = [
    make_weather_row(timestamp_at(2)),
    make_weather_row(timestamp_at(2, 1)),
    make_weather_row(timestamp_at(3)),
]

_file_ids = count()


def write_raw_weather(lake, *readings):
    for row in readings:
        partition_dir = Path(lake.weather.folder(row[0].date()))
        write_table(partition_dir / f"{next(_file_ids)}.parquet", "raw_weather", [row])


def read_raw_weather(lake):
    return lake.weather.read().select(*RAW_WEATHER.names)


@pytest.fixture
def archive(spark, lake, tmp_path):
    write_raw_weather(
        lake,
        *OLD_ROWS,
        *CURRENT_ROWS,
        make_weather_row(timestamp_at(1), temperature=None, landed_at=timestamp_at(9)),
    )
    return Lake(spark, str(tmp_path / "archive"))


def test_partitions_are_compacted_or_archived_idempotently(lake, archive, tmp_path):
    single_file_mtimes = get_parquet_mtimes(lake.weather.folder(day(3)))
    assert list(map(astuple, upkeep.compact_and_archive(lake, archive, day(2)))) == [
        (day(1), "archive", 3, 3, 2, 1),
        (day(2), "lake", 2, 2, 2, 1),
        (day(3), "lake", 1, 1, 1, 1),
    ]
    assert_same_rows(read_raw_weather(archive), OLD_ROWS)
    assert_same_rows(read_raw_weather(lake), CURRENT_ROWS)
    assert get_parquet_mtimes(lake.weather.folder(day(3))) == single_file_mtimes

    mtimes_before_rerun = get_parquet_mtimes(tmp_path)
    upkeep.compact_and_archive(lake, archive, day(2))
    assert get_parquet_mtimes(tmp_path) == mtimes_before_rerun

    write_raw_weather(lake, OLD_ROWS[1], make_weather_row(timestamp_at(1), "late"))
    upkeep.compact_and_archive(lake, archive, day(2))
    assert_same_rows(
        read_raw_weather(archive),
        [*OLD_ROWS, make_weather_row(timestamp_at(1), "late")],
    )
    assert_same_rows(read_raw_weather(lake), CURRENT_ROWS)


@pytest.mark.parametrize(
    ("owner", "step"),
    [(FileStore, "move"), (upkeep, "_compact"), (PartitionedTable, "_write")],
)
def test_rerun_completes_interrupted_maintenance(
    lake, archive, monkeypatch, owner, step
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, stop)
        upkeep.compact_and_archive(lake, archive, day(2))
    upkeep.compact_and_archive(lake, archive, day(2))
    assert_same_rows(read_raw_weather(archive), OLD_ROWS)
    assert_same_rows(read_raw_weather(lake), CURRENT_ROWS)


def test_partition_above_target_size_is_split_into_multiple_files(
    spark, lake, tmp_path
):
    readings = [make_weather_row(timestamp_at(5), str(city)) for city in range(40)]
    write_raw_weather(lake, *readings)
    stored_bytes = sum(
        Path(file).stat().st_size for file in get_parquet_mtimes(lake.root)
    )
    archive = Lake(spark, str(tmp_path / "archive"))
    (report,) = upkeep.compact_and_archive(lake, archive, day(2), stored_bytes // 3 + 1)
    assert (report.files_before, report.files_after) == (40, 3)
    assert_same_rows(read_raw_weather(lake), readings)


def test_compaction_shuffles_only_to_deduplicate_and_merge_small_files(
    spark, lake, tmp_path
):
    readings_by_date = {
        day(n): [make_weather_row(timestamp_at(n), str(city)) for city in range(500)]
        for n in (1, 2)
    }
    for partition_date, readings in readings_by_date.items():
        for file_id, file_rows in enumerate((readings[:300], readings[299:])):
            write_table(
                Path(lake.weather.folder(partition_date), f"{file_id}.parquet"),
                "raw_weather",
                file_rows,
            )
    with stages_run(spark) as stages:
        report = upkeep.compact_and_archive(
            lake, Lake(spark, str(tmp_path / "archive")), day(2)
        )
    assert [astuple(entry)[2:] for entry in report] == [(501, 2, 500, 1)] * 2
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2100


def test_compaction_deduplicates_single_file_partition(spark, lake, tmp_path):
    duplicates = [
        make_weather_row(timestamp_at(5)),
        make_weather_row(timestamp_at(5), landed_at=timestamp_at(6)),
    ]
    write_table(
        Path(lake.weather.folder(day(5)), "0.parquet"), "raw_weather", duplicates
    )
    upkeep.compact_and_archive(lake, Lake(spark, str(tmp_path / "archive")), day(2))
    assert_same_rows(read_raw_weather(lake), duplicates[:1])


def test_large_files_mixed_with_small_files_are_spread_across_tasks(
    lake, tmp_path, monkeypatch
):
    for n in range(3, 7):
        readings = [
            make_weather_row(timestamp_at(n), str(city), float(city))
            for city in range(20_000)
        ]
        write_table(
            Path(lake.weather.folder(day(n)), "large.parquet"), "raw_weather", readings
        )
        write_raw_weather(lake, *readings[:9])
    partition_sizes = []
    original_deduplicate = upkeep._first_arrivals

    def record_partition_sizes(df):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_deduplicate(df)

    monkeypatch.setattr(upkeep, "_first_arrivals", record_partition_sizes)
    upkeep.compact_and_archive(
        lake, Lake(lake.spark, str(tmp_path / "archive")), day(2)
    )
    assert sum(partition_sizes) == 80_036 and max(partition_sizes) < 41_000
