import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc, lit, raise_error, spark_partition_id

from feedhouse.operators.combine import upsert_rows
from feedhouse.schemas import DATE, DOUBLE, TEXT, record
from feedhouse.session import create_small_dataframe
from feedhouse.sources import json_array
from feedhouse.sources.drift import read_parquet_with_schema_drift
from feedhouse.sources.scratch import cached_tables, scratch_tables, get_checkpoint_dir
from feedhouse.sources.tables import PartitionLayout, PartitionedTable, SnapshotTable
from tests.rows import timestamp_at, day
from tests.support import Stopped, assert_same_rows, get_parquet_mtimes, settings

NOTES = record(day=DATE, key=TEXT, value=DOUBLE)


@pytest.fixture
def notes(spark, tmp_path):
    """Return a date-partitioned table with one row each for days 1 and 2."""
    table = PartitionedTable(
        spark, str(tmp_path / "notes"), NOTES, PartitionLayout("date", "day", "key")
    )
    table.overwrite(
        create_small_dataframe(spark, [(day(1), "a", 1.0), (day(2), "a", 2.0)], NOTES)
    )
    return table


def upsert(table, *rows):
    batch_df = create_small_dataframe(table.spark, rows, NOTES)
    return table.merge(
        batch_df,
        lambda existing_df, updates_df: upsert_rows(
            existing_df, updates_df, ["day", "key"]
        ),
    )


def test_overwrite_replaces_only_affected_partitions(spark, notes):
    mtimes_before = get_parquet_mtimes(notes.folder(day(1)))
    notes.overwrite(create_small_dataframe(spark, [(day(2), "b", 3.0)], NOTES))
    notes.overwrite(create_small_dataframe(spark, [], NOTES))
    assert_same_rows(notes.read(), [(day(1), "a", 1.0), (day(2), "b", 3.0)])
    assert (
        mtimes_before
        and get_parquet_mtimes(f"{notes.path}/date=2026-07-01") == mtimes_before
    )


def test_overwrite_casts_rows_to_declared_schema(spark, notes):
    notes.overwrite(
        spark.range(1).select(lit(day(3)).alias("day"), lit(7).alias("value"))
    )
    assert_same_rows(notes.read([day(3), day(4)]), [(day(3), None, 7.0)])


def test_merge_rewrites_only_affected_partitions(notes):
    mtimes_before = get_parquet_mtimes(notes.folder(day(1)))
    assert upsert(notes, (day(2), "b", 3.0), (day(3), "b", 4.0)) == [day(2), day(3)]
    assert notes.read().count() == 4
    assert get_parquet_mtimes(notes.folder(day(1))) == mtimes_before
    assert len(get_parquet_mtimes(notes.path)) == 3


def test_merge_interrupted_after_partition_delete_loses_no_data(notes, monkeypatch):
    def fail_during_commit(*_):
        shutil.rmtree(notes.folder(day(2)))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "_write", fail_during_commit)
        upsert(notes, (day(2), "b", 3.0))

    expected = [(day(1), "a", 1.0), (day(2), "a", 2.0), (day(2), "b", 3.0)]
    assert_same_rows(notes.read(), expected)
    assert_same_rows(notes.read([day(1)]), expected[:1])
    upsert(notes, (day(2), "b", 3.0))
    assert_same_rows(notes.scan().drop("date"), expected)


def test_lake_is_empty_before_first_load(lake):
    assert lake.read("prices").isEmpty() and lake.read("indicators").isEmpty()
    assert lake.inventory().isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch_tables(spark) as materialize:
        (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_small_cache_is_coalesced_and_unpersisted_without_changing_session_conf(spark):
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(conf_key)
    with cached_tables() as cache:
        cached_df = cache(spark.range(99).groupBy(col("id") % 50).count())
        assert spark.conf.get(conf_key) == original_value
        assert cached_df.select(spark_partition_id()).distinct().count() == 1
    assert not cached_df.storageLevel.useMemory


def test_schema_drift_reader_unifies_column_types(spark, tmp_path):
    root = tmp_path / "a lake"
    values_by_file = {
        "1/a": [2**40],
        "1/b": [3],
        "2/a": [0.5],
        "3/a": [4],
        "3/b": [1.5],
        "4/a": [None],
    }
    for name, values in values_by_file.items():
        path = root / f"date=2026-07-0{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"key": [name], "value": values}), path)

    expected = [
        (None, name, value and float(value))
        for name, (value,) in values_by_file.items()
    ]
    assert_same_rows(read_parquet_with_schema_drift(spark, str(root), NOTES), expected)


def test_schema_drift_reader_uses_hadoop_conf_without_changing_session_conf(
    spark, tmp_path
):
    timestamps_ns = pa.array([timestamp_at(1, 5)], pa.timestamp("ns"))
    pq.write_table(
        pa.table({"day": timestamps_ns, "value": [1]}), tmp_path / "part.parquet"
    )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.drifting.link./lake", tmp_path.as_uri())

    conf_before = spark.conf.getAll
    result_df = read_parquet_with_schema_drift(spark, "viewfs://drifting/lake", NOTES)
    assert_same_rows(result_df, [(day(1), None, 1.0)])
    assert spark.conf.getAll == conf_before


def test_snapshot_overwrite_is_atomic_on_query_or_writer_failure(
    spark, tmp_path, monkeypatch
):
    snapshot = SnapshotTable(spark, str(tmp_path / "snapshot"), record(value=DOUBLE))
    snapshot.overwrite(spark.range(3).toDF("value"))
    with pytest.raises(SparkRuntimeException, match="made up"):
        snapshot.overwrite(spark.range(5).select(raise_error("made up").alias("value")))
    assert snapshot.read().count() == spark.read.parquet(snapshot.path).count() == 3

    def fail_during_rewrite(_):
        shutil.rmtree(snapshot.path)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotTable, "_refill", fail_during_rewrite)
        snapshot.overwrite(spark.range(5).toDF("value"))
    assert snapshot.read().count() == 5
    snapshot.overwrite(spark.range(7).toDF("value"))
    assert snapshot.read().count() == spark.read.parquet(snapshot.path).count() == 7


@pytest.fixture(params=["copying", "relinking"])
def any_file_system(spark, request):
    """Run on the default file system (no concat) and RawLocalFileSystem (concat, like HDFS)."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key, value in raw_fs_conf.items() if request.param == "relinking" else ():
        hadoop_conf.set(key, value)
    yield
    for key in raw_fs_conf:
        hadoop_conf.unset(key)


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_json_array_written_by_multiple_tasks_is_ordered_and_complete(
    spark, tmp_path, any_file_system, size
):
    path = tmp_path / "out" / "numbers.json"
    multi_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with settings(spark, multi_task_conf):
        assert (
            json_array.write_json_array(spark.range(size), [desc("id")], str(path))
            == size
        )
        fields_df = json_array.explode_json_fields(
            json_array.read_json_array(spark, str(path))
        )
    assert json.loads(path.read_text()) == [
        {"id": row_id} for row_id in reversed(range(size))
    ]
    expected = [(size - row_id, "id", None, float(row_id)) for row_id in range(size)]
    assert_same_rows(fields_df, expected)
    assert [child.name for child in path.parent.glob("[!.]*")] == ["numbers.json"]


def test_json_preserves_nulls_and_leaves_unicode_unescaped(spark, tmp_path):
    path = tmp_path / "notes.json"
    text = 'مدينة "é" \\ \n 🙂'
    json_array.write_json_array(spark.range(5), ["id"], str(path))
    df = create_small_dataframe(
        spark, [(day(1), text, None), (day(2), "12", 0.1)], NOTES
    )
    json_array.write_json_array(df, ["day"], str(path))

    json_text = path.read_text(encoding="utf-8")
    assert "مدينة" in json_text and "🙂" in json_text
    assert json.loads(json_text)[0] == {"day": "2026-07-01", "key": text, "value": None}
    fields_df = json_array.explode_json_fields(
        json_array.read_json_array(spark, str(path))
    )
    assert_same_rows(
        fields_df.filter("field_name <> 'day'"),
        [(1, "key", text, None), (1, "value", None, None)]
        + [(2, "key", "12", None), (2, "value", None, 0.1)],
    )
