from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from feedhouse.plans import ingest
from feedhouse.sources.files import FileStore
from feedhouse.sources.inputs import INPUT_SCHEMAS
from feedhouse.streaming import jobs, landing, queries
from feedhouse.streaming.landing import read_landing_stream, replay, resume
from feedhouse.streaming.queries_sql import DEDUP_CANDIDATES
from tests import rows
from tests.rows import (
    timestamp_at,
    day,
    price,
    make_primary_body,
    make_weather_row,
    table,
    weather_reply,
)
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    run_sql,
    sample_dir,
    stages_run,
    stop,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands input rows as a new file and resumes a job from its checkpoint."""
    file_ids = count()

    def land_and_resume(job, table_name, *new_rows):
        if new_rows:
            rows.write_table(
                tmp_path / "landing" / f"{next(file_ids)}.parquet", table_name, new_rows
            )
        stream = read_landing_stream(
            spark, str(tmp_path / "landing"), INPUT_SCHEMAS[table_name]
        )
        resume(job(stream), str(tmp_path / "checkpoint"))

    return land_and_resume


def test_late_arriving_download_does_not_overwrite_newer_rows(spark, lake, deliver):
    def job(stream):
        return jobs.load_prices(
            stream, table(spark, "ticker_catalog", rows.TICKERS), lake
        )

    newer = rows.make_wide_download(
        [("Close", "A.SR")],
        [(day(1), [2.0])] * 2,
        download_id=1,
        fetched_at=timestamp_at(3),
    )
    older = rows.make_download(2, timestamp_at(2), {1: {"A.SR": 1.0, "B.SR": 1.0}})
    deliver(job, "price_downloads", newer)
    deliver(
        job, "price_downloads", older, rows.make_wide_download([], [], download_id=3)
    )
    stored_df = lake.prices.read().select("download_id", "ticker", "close")
    assert_same_rows(stored_df, [(1, "A.SR", 2.0), (1, "A.SR", 2.0), (2, "B.SR", 1.0)])


def test_retry_of_written_but_uncommitted_batch_is_idempotent(
    spark, lake, deliver, monkeypatch
):
    def job(stream):
        return jobs.load_weather(stream, lake)

    deliver(
        job,
        "weather_responses",
        weather_reply(
            make_primary_body({timestamp_at(1): 1.0, timestamp_at(1, 1): 1.0})
        ),
    )
    revision = weather_reply(
        make_primary_body({timestamp_at(1, 1): 2.0}), run=2, fetched_at=timestamp_at(4)
    )
    original_merge = ingest.merge_weather
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ingest, "merge_weather", lambda *args: stop(original_merge(*args))
        )
        deliver(job, "weather_responses", revision, weather_reply(None, run=3))

    deliver(job, "weather_responses")
    stored_df = lake.weather.read().select("observed_at", "temperature_c")
    assert_same_rows(stored_df, [(timestamp_at(1), 1.0), (timestamp_at(1, 1), 2.0)])
    runs_df = spark.read.parquet(f"{lake.root}/reports/weather_runs").select(
        "run_id", "failure"
    )
    assert_same_rows(runs_df, [(1, None), (2, None), (3, "bad_response")])


def test_dedup_emits_once_within_lookback_and_evicts_expired_state(
    spark, deliver, tmp_path
):
    def job(stream):
        return jobs.deduplicate_weather(stream, str(tmp_path / "hours"))

    deliver(
        job,
        "raw_weather",
        make_weather_row(timestamp_at(1)),
        make_weather_row(timestamp_at(1)),
        make_weather_row(timestamp_at(3, 23)),
    )
    boundary_rows = [
        make_weather_row(timestamp_at(1), city, 99.0, landed_at=timestamp_at(3, 23.99))
        for city in ("aden", "brae")
    ]
    deliver(
        job,
        "raw_weather",
        *boundary_rows,
        make_weather_row(timestamp_at(1), "cove", landed_at=timestamp_at(4)),
    )
    deliver(
        job,
        "raw_weather",
        make_weather_row(timestamp_at(20)),
        make_weather_row(timestamp_at(30), landed_at=timestamp_at(20)),
    )

    stored_df = spark.read.parquet(str(tmp_path / "hours"))
    emitted_df = stored_df.select("observed_at", "city", "temperature_c")
    assert_same_rows(
        emitted_df,
        [
            (timestamp_at(1), "brae", 99.0),
            *(
                (observed_at, "aden", 30.0)
                for observed_at in (
                    timestamp_at(1),
                    timestamp_at(3, 23),
                    timestamp_at(20),
                )
            ),
        ],
    )
    assert (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count() == 1
    )


def test_dedup_does_not_rewrite_stored_batch_on_retry(
    spark, deliver, tmp_path, monkeypatch
):
    def job(stream):
        return jobs.deduplicate_weather(stream, str(tmp_path / "hours"))

    def fail_after_batch_move(file_store, source, target, original_move=FileStore.move):
        original_move(file_store, source, target)
        if "batch=" in target:
            stop()

    duplicates = [
        make_weather_row(timestamp_at(1), humidity=None),
        make_weather_row(timestamp_at(1), temperature=31.0, wind=None),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileStore, "move", fail_after_batch_move)
        deliver(job, "raw_weather", *duplicates)
    mtimes_before = get_parquet_mtimes(tmp_path / "hours")

    deliver(job, "raw_weather", *duplicates, make_weather_row(timestamp_at(2)))
    assert (
        mtimes_before
        and mtimes_before.items() <= get_parquet_mtimes(tmp_path / "hours").items()
    )
    first, second = sorted(
        spark.read.parquet(str(tmp_path / "hours")).drop("batch").collect()
    )
    assert first in [
        row[:-1] for row in duplicates
    ] and second.observed_at == timestamp_at(2)


def test_dedup_rejects_table_written_with_different_checkpoint(
    spark, deliver, tmp_path
):
    def job(stream):
        return jobs.deduplicate_weather(stream, str(tmp_path / "hours"))

    deliver(job, "raw_weather", make_weather_row(timestamp_at(1)))
    stream = read_landing_stream(
        spark, str(tmp_path / "landing"), INPUT_SCHEMAS["raw_weather"]
    )
    with pytest.raises(StreamingQueryException, match="ForeignStreamError"):
        resume(job(stream), str(tmp_path / "new checkpoint"))


def test_dedup_emits_one_candidate_row_per_key_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    candidates = set(run_sql(DEDUP_CANDIDATES, data_dir)[1])
    emitted_rows = list(map(tuple, queries.stream_dedup(spark, data_dir).collect()))
    assert sorted(row[:2] for row in emitted_rows) == sorted(
        {row[:2] for row in candidates}
    )
    assert candidates.issuperset(emitted_rows)


def test_price_correction_updates_sector_in_market_summary(warehouse, deliver):
    def job(stream):
        return jobs.maintain_market_mart(stream, warehouse)

    deliver(job, "raw_prices", price(1), price(2))
    assert_same_rows(warehouse.read("market_summary").select("sector"), [("Fuels",)])
    deliver(job, "raw_prices", price(2, volume=11.0, sector="Lending"))
    assert_same_rows(warehouse.read("market_summary").select("sector"), [("Lending",)])


def test_monitor_aggregates_late_file_into_its_landing_hour(spark, deliver, tmp_path):
    report = jobs.get_arrival_report_table(spark, str(tmp_path / "report"))

    def job(stream):
        return jobs.monitor_weather(stream, report)

    deliver(
        job,
        "raw_weather",
        make_weather_row(timestamp_at(5), temperature=None),
        make_weather_row(timestamp_at(40)),
    )
    late_rows = [
        make_weather_row(observed_at, humidity=101.0, landed_at=timestamp_at(5))
        for observed_at in (timestamp_at(2), timestamp_at(6))
    ]
    deliver(job, "raw_weather", *late_rows)
    assert_same_rows(
        report.read(),
        [
            (timestamp_at(5), 3, 1, 2, 1, 1, False),
            (timestamp_at(40), 1, 0, 0, 0, 0, True),
        ],
    )


def test_replay_writes_batches_in_one_pass_and_streams_them_in_order(
    spark, monkeypatch
):
    writes = []
    batches = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )

    def job(stream):
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )

    replay(spark.range(9), "id", job)
    assert len(writes) == 1
    assert [sorted(row.id for row in batch) for batch in batches] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
    ]


def test_replay_writes_without_buffering_rows_in_memory(spark):
    with stages_run(spark) as stages:
        replay(
            spark.range(9000, numPartitions=1),
            "id",
            lambda s: s.writeStream.format("noop"),
        )
    (write_stage,) = [stage for stage in stages if stage.outputRecords() == 9000]
    assert write_stage.peakExecutionMemory() == 0


def test_replay_reads_large_batch_in_small_partitions_with_caller_conf(
    spark, monkeypatch
):
    monkeypatch.setattr(landing, "PIECE_BYTES", 64 << 10)
    partition_sizes = []
    time_zones = set()
    time_zone_key = "spark.sql.session.timeZone"

    def record_batch_stats(batch_df, _):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )
        time_zones.add(batch_df.sparkSession.conf.get(time_zone_key))

    conf_before = spark.conf.getAll
    replay(
        spark.range(300_000, numPartitions=1),
        "id",
        lambda s: s.writeStream.foreachBatch(record_batch_stats),
    )
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 30_000
    assert (
        time_zones == {conf_before[time_zone_key]}
        and conf_before.items() <= spark.conf.getAll.items()
    )


def test_dedup_scales_on_disk_state_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "ROWS_PER_STATE_PARTITION", 2)
    monkeypatch.setattr(landing, "work_folder", lambda *_: str(tmp_path / "replay"))
    readings = [make_weather_row(timestamp_at(1), str(city)) for city in range(21)]
    rows.write_table(tmp_path / "raw_weather.parquet", "raw_weather", readings)
    assert_same_rows(
        queries.stream_dedup(spark, str(tmp_path)), [row[:-1] for row in readings]
    )
    # Only the disk-backed RocksDB state store saves its versions as zip files.
    assert len(list(tmp_path.glob("replay/checkpoint/state/0/*/1.zip"))) == 11


def test_dedup_shares_state_across_hours_and_emits_each_reading_once(
    spark, deliver, tmp_path
):
    def job(stream):
        return jobs.deduplicate_weather(stream, str(tmp_path / "hours"))

    on_time_rows = [
        *(make_weather_row(timestamp_at(1, hour)) for hour in (0, 1, 1.5, 6)),
        make_weather_row(timestamp_at(4, 6.5)),
    ]
    late_rows = [
        make_weather_row(
            timestamp_at(1, hour), humidity=None, landed_at=timestamp_at(4, 6.9)
        )
        for hour in (7, 7.5)
    ]
    deliver(job, "raw_weather", *on_time_rows)
    deliver(job, "raw_weather", *late_rows)
    deliver(job, "raw_weather", *late_rows)
    stored_df = spark.read.parquet(str(tmp_path / "hours")).drop("batch")
    assert_same_rows(stored_df, [row[:-1] for row in on_time_rows + late_rows])
    assert (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count() == 3
    )
