import shutil

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_if

from feedhouse.errors import NotFoundError, WarehouseNotBuiltError
from feedhouse.sources.tally import WriteMetrics
from tests.rows import (
    timestamp_at,
    day,
    make_indicator_row,
    price,
    make_weather_row,
    table,
)
from tests.support import assert_same_rows, get_parquet_mtimes


def make_weather_df(spark, temperature, *days):
    return table(
        spark,
        "raw_weather",
        [make_weather_row(timestamp_at(n), temperature=temperature) for n in days],
    )


def read_temperatures(snapshot):
    return snapshot.read().select("observed_at", "temperature_c")


@pytest.fixture
def states(spark, warehouse):
    """Publish and return two stg_weather snapshots. The second updates day 2 and drops day 3."""
    first = warehouse.draft("stg_weather", make_weather_df(spark, 1.0, 1, 2, 3))
    second = first.without([day(2), day(3), day(9)]).add(make_weather_df(spark, 2.0, 2))
    for day_number, snapshot in enumerate([first, second], start=1):
        warehouse.publish(
            "weather", {"stg_weather": snapshot}, timestamp_at(day_number)
        )
    return first, second


def test_draft_is_visible_to_readers_only_after_publish(spark, warehouse):
    def create_draft(value):
        df = table(spark, "raw_indicators", [make_indicator_row(2020, value)])
        return warehouse.draft("stg_indicators", df)

    first_draft = create_draft(1.0)
    with pytest.raises(WarehouseNotBuiltError):
        warehouse.read("stg_indicators")
    warehouse.publish("indicators", {"stg_indicators": first_draft}, timestamp_at(1))
    first_release_df = warehouse.read("stg_indicators")
    second_draft = create_draft(2.0)
    assert warehouse.read("stg_indicators").first().value == 1.0

    warehouse.publish("indicators", {"stg_indicators": second_draft}, timestamp_at(2))
    assert warehouse.read("stg_indicators").first().value == 2.0
    assert warehouse.release("indicators").as_of == timestamp_at(2)
    assert first_release_df.first().value == 1.0


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, warehouse):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made up for this test")
            yield batch

    years_df = spark.range(60_000, numPartitions=2).toDF("year")
    metrics = WriteMetrics(count("*"), count_if(col("year") < 1960))
    draft = warehouse.draft(
        "stg_indicators",
        years_df.mapInArrow(fail_first_attempt, years_df.schema),
        metrics,
    )
    assert metrics.figures() == [60_000, 1960] and draft.read().count() == 60_000


def test_update_reuses_unchanged_partitions_and_preserves_previous_snapshot(
    warehouse, states
):
    first_snapshot, _ = states
    current_snapshot = warehouse.table("stg_weather")
    assert_same_rows(
        read_temperatures(current_snapshot),
        [(timestamp_at(1), 1.0), (timestamp_at(2), 2.0)],
    )
    assert_same_rows(
        read_temperatures(first_snapshot),
        [(timestamp_at(day_number), 1.0) for day_number in (1, 2, 3)],
    )
    assert current_snapshot.folder(day(1)) == first_snapshot.folder(day(1))
    assert len(get_parquet_mtimes(warehouse.root)) == 4


def test_earlier_release_is_restored_without_copying_files(warehouse, states):
    mtimes_before = get_parquet_mtimes(warehouse.root)
    restored_release = warehouse.restore("weather", 1)
    assert (restored_release.number, restored_release.as_of) == (3, timestamp_at(1))
    assert warehouse.table("stg_weather").folders == states[0].folders
    assert get_parquet_mtimes(warehouse.root) == mtimes_before
    with pytest.raises(NotFoundError):
        warehouse.restore("weather", 9)


def test_deleting_unused_dirs_preserves_retained_releases(spark, warehouse, states):
    first_snapshot, _ = states
    orphaned_dir = warehouse.draft(
        "stg_weather", make_weather_df(spark, 9.0, 1)
    ).last_write
    assert list(warehouse.unused_folders(keep_releases=2)) == [orphaned_dir]

    unused_dirs = set(warehouse.unused_folders(keep_releases=1))
    assert unused_dirs == {
        orphaned_dir,
        first_snapshot.folder(day(2)),
        first_snapshot.folder(day(3)),
    }
    for path in unused_dirs:
        shutil.rmtree(path)
    assert warehouse.read("stg_weather").count() == 2
    with pytest.raises(NotFoundError, match="removed"):
        warehouse.restore("weather", 1)


def test_lookback_can_include_previous_month_partition(spark, warehouse):
    snapshot = warehouse.draft(
        "stg_prices", table(spark, "raw_prices", map(price, (-40, -5, 3)))
    )
    assert snapshot.newest(0).periods() == [day(1)]
    assert snapshot.newest(14).periods() == [day(-29), day(1)]
    assert warehouse.blank("stg_prices").newest(14).periods() == []
