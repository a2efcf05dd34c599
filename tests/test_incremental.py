import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedhouse.errors import QualityGateError, ReleaseConflictError
from feedhouse.models import staging
from feedhouse.models.market import market_summary
from feedhouse.models.weather import weather_summary
from feedhouse.plans import build, incremental, quarantine
from feedhouse.sources import versions
from feedhouse.sources.tables import PartitionedTable
from feedhouse.sources.versions import TableState
from tests.rows import NAN, timestamp_at, day, price, make_weather_row, table
from tests.support import (
    Stopped,
    assert_same_rows,
    get_parquet_mtimes,
    stages_run,
    stop,
)


def get_price_changes(spark, warehouse, *prices):
    update = incremental.apply_prices(table(spark, "raw_prices", prices), warehouse)
    return update.changes().select("trade_date", "sector", "change_type")


def test_late_price_revises_only_its_date_and_next_trade_date_months_later(
    spark, warehouse
):
    history = [price(-200), price(-199), price(1), price(-100, "B"), price(-99, "B")]
    build.publish_unchecked(
        "prices", table(spark, "raw_prices", history), warehouse, timestamp_at(2)
    )
    unaffected_partition = warehouse.published("prices")["market_summary"].folder(
        day(-99).replace(day=1)
    )
    mtimes_before = get_parquet_mtimes(unaffected_partition)

    late_price = price(-199, close=0.0, volume=10.2, sector="Lending")
    assert_same_rows(
        get_price_changes(spark, warehouse, late_price),
        [
            (day(-199), "Fuels", "deleted"),
            (day(-199), "Lending", "inserted"),
            (day(1), "Fuels", "deleted"),
        ],
    )
    assert warehouse.read("market_summary").count() == 2
    assert mtimes_before and get_parquet_mtimes(unaffected_partition) == mtimes_before
    assert (
        warehouse.table("market_summary").folder(day(-99).replace(day=1))
        == unaffected_partition
    )
    assert get_price_changes(
        spark, warehouse, late_price, price(-199, volume=10.1)
    ).isEmpty()


def test_incremental_price_batches_match_full_build(spark, warehouse):
    rng = random.Random(6)
    prices = [
        price(
            rng.randrange(-400, 0, 9),
            rng.choice("ABCD"),
            rng.choice([0.0, 9.0, 10.0, 11.5, NAN]),
            rng.choice([10.2, 10.4, None]),
            sector=rng.choice(["Fuels", None]),
        )
        for _ in range(90)
    ]
    for batch in (prices[:80], prices[80:83], prices[83:], prices[:2]):
        incremental.apply_prices(table(spark, "raw_prices", batch), warehouse)
    staged_df = staging.stage_prices(table(spark, "raw_prices", prices))
    assert_same_rows(warehouse.read("stg_prices"), staged_df)
    assert_same_rows(warehouse.read("market_summary"), market_summary(staged_df))


def test_weather_update_interrupted_before_mart_write_recovers_on_retry(
    spark, warehouse, monkeypatch
):
    old_rows = [
        make_weather_row(timestamp_at(1)),
        make_weather_row(timestamp_at(1, 1)),
        make_weather_row(timestamp_at(1), "brae"),
        make_weather_row(timestamp_at(2)),
    ]
    new_rows = [
        make_weather_row(timestamp_at(1), temperature=40.0),
        make_weather_row(timestamp_at(1, 1), temperature=1.0),
        make_weather_row(timestamp_at(3)),
    ]
    incremental.apply_weather(table(spark, "raw_weather", old_rows), warehouse)

    original_write = PartitionedTable._write

    def fail_on_mart_write(target, *args):
        return stop() if "summary" in target.path else original_write(target, *args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PartitionedTable, "_write", fail_on_mart_write)
        incremental.apply_weather(table(spark, "raw_weather", new_rows), warehouse)
    assert_same_rows(warehouse.read("stg_weather"), [row[:-1] for row in old_rows])

    incremental.apply_weather(table(spark, "raw_weather", new_rows), warehouse)
    expected = weather_summary(
        staging.stage_weather(table(spark, "raw_weather", old_rows + new_rows))
    )
    assert_same_rows(warehouse.read("weather_summary"), expected)


def test_daily_update_does_not_read_earlier_price_partitions(
    spark, warehouse, monkeypatch
):
    get_price_changes(spark, warehouse, price(-70), price(-40, "B", close=20.0))
    get_price_changes(spark, warehouse, price(1))

    original_read = TableState.read
    months_read = set()

    def spy_read(state, **options):
        if state.path.endswith("stg_prices"):
            months_read.update(state.periods())
        return original_read(state, **options)

    monkeypatch.setattr(TableState, "read", spy_read)
    update = incremental.apply_prices(
        table(spark, "raw_prices", [price(2, "B", 25.0)]), warehouse
    )
    assert_same_rows(
        update.changes().select("trade_date", "avg_change_pct"), [(day(2), 25.0)]
    )
    assert months_read == {day(1)}


def test_full_build_discards_closes_stored_by_incremental_updates(spark, warehouse):
    get_price_changes(spark, warehouse, price(-40, close=5.0))
    get_price_changes(spark, warehouse, price(1, "B"))
    raw_df = table(spark, "raw_prices", [price(-40, close=8.0)])
    build.publish_unchecked("prices", raw_df, warehouse, timestamp_at(2))

    get_price_changes(spark, warehouse, price(2))
    assert_same_rows(
        warehouse.read("market_summary").select("avg_change_pct"), [(25.0,)]
    )


def test_batch_without_valid_close_publishes_no_release(spark, warehouse):
    assert get_price_changes(spark, warehouse, price(1, close=NAN)).isEmpty()
    assert warehouse.release("prices") is None


def test_incremental_update_does_not_overwrite_concurrent_build(
    spark, warehouse, monkeypatch
):
    build_rows = [make_weather_row(timestamp_at(1), "brae")]

    def summarize_after_concurrent_build(staged_df):
        build.publish_unchecked(
            "weather",
            table(spark, "raw_weather", build_rows),
            warehouse,
            timestamp_at(2),
        )
        return weather_summary(staged_df)

    monkeypatch.setattr(
        incremental, "weather_summary", summarize_after_concurrent_build
    )
    with pytest.raises(ReleaseConflictError):
        incremental.apply_weather(
            table(spark, "raw_weather", [make_weather_row(timestamp_at(1))]), warehouse
        )
    assert_same_rows(warehouse.read("weather_summary").select("city"), [("brae",)])


def test_quality_gate_blocks_catch_up_until_invalid_row_is_corrected(
    spark, lake, warehouse
):
    def load_and_catch_up(*prices):
        lake.prices.overwrite(table(spark, "raw_prices", prices))
        incremental.catch_up(
            "prices", lake, warehouse, as_of=prices[-1][-1], gated=True
        )

    load_and_catch_up(price(1))
    with pytest.raises(QualityGateError, match="stg_prices fails sector not_null"):
        load_and_catch_up(price(2), price(3, sector=None))
    assert warehouse.release("prices").number == 1

    load_and_catch_up(price(3, landed_at=timestamp_at(4)))
    mart = warehouse.read("market_summary")
    assert_same_rows(mart.select("trade_date"), [(day(2),), (day(3),)])


def test_catch_up_includes_row_fetched_before_build_but_loaded_after(
    spark, lake, warehouse
):
    initial_row = make_weather_row(timestamp_at(2, 14))
    late_row = make_weather_row(timestamp_at(2, 15), landed_at=timestamp_at(2, 15.9))
    after_cutoff_row = make_weather_row(timestamp_at(1), landed_at=timestamp_at(2, 17))
    lake.weather.overwrite(table(spark, "raw_weather", [initial_row, after_cutoff_row]))
    assert build.build_feed("weather", lake, warehouse, timestamp_at(2, 16)).published

    lake.weather.overwrite(table(spark, "raw_weather", [initial_row, late_row]))
    changes = incremental.catch_up("weather", lake, warehouse).changes()
    assert_same_rows(
        changes.select("obs_date", "hours_reported", "change_type"),
        [(day(1), 1, "inserted"), (day(2), 2, "updated")],
    )


def test_catch_up_reads_only_newly_loaded_files(spark, lake, warehouse):
    def corrupt_lake_files():
        # Corrupt the files deliberately so that any query that reads them fails.
        for path in map(Path, get_parquet_mtimes(lake.root)):
            original_stat = path.stat()
            path.write_bytes(bytes(original_stat.st_size))
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    lake.prices.overwrite(table(spark, "raw_prices", [price(1), price(2)]))
    assert build.build_feed("prices", lake, warehouse, timestamp_at(2, 16)).published
    corrupt_lake_files()
    assert incremental.catch_up("prices", lake, warehouse).changes().isEmpty()

    lake.prices.overwrite(table(spark, "raw_prices", [price(3)]))
    assert incremental.catch_up("prices", lake, warehouse).changes().count() == 1
    corrupt_lake_files()
    assert incremental.catch_up("prices", lake, warehouse).changes().isEmpty()
    assert warehouse.release("prices").number == 2


def test_catch_up_does_not_reintroduce_quarantined_prices(spark, lake, warehouse):
    lake.prices.overwrite(table(spark, "raw_prices", [price(1), price(2, sector=None)]))
    quarantine.quarantine_and_build(lake.read("prices"), warehouse, timestamp_at(2, 16))
    lake.prices.overwrite(table(spark, "raw_prices", [price(3)]))
    incremental.catch_up("prices", lake, warehouse, gated=True)
    assert_same_rows(
        warehouse.read("stg_prices").select("trade_date"), [(day(1),), (day(3),)]
    )


def test_late_row_does_not_rewrite_other_entities(spark, warehouse):
    def count_rows_written(apply_update, table_name, late_row):
        mtimes_before = get_parquet_mtimes(warehouse.root)
        apply_update(table(spark, table_name, [late_row]), warehouse)
        return sum(
            pq.read_metadata(f).num_rows
            for f in get_parquet_mtimes(warehouse.root).keys() - mtimes_before
        )

    names = list(map(str, range(300)))
    prices = table(
        spark, "raw_prices", [price(n, name) for n in (-40, 1, 2) for name in names]
    )
    weather = table(
        spark,
        "raw_weather",
        [make_weather_row(timestamp_at(1), name) for name in names],
    )
    build.publish_unchecked("prices", prices, warehouse, timestamp_at(3))
    build.publish_unchecked("weather", weather, warehouse, timestamp_at(3))

    # Weather: 1 staged row + 1 daily city summary. Prices: 1 staged row + 1 monthly close + 2 daily sector summaries.
    assert (
        count_rows_written(
            incremental.apply_weather,
            "raw_weather",
            make_weather_row(timestamp_at(1, 1), "7"),
        )
        == 2
    )
    assert (
        count_rows_written(
            incremental.apply_prices, "raw_prices", price(-40, "7", 5.0, 11.0)
        )
        == 4
    )


def test_patches_are_compacted_and_result_matches_full_build(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PATCHES", 3)
    batches = [
        [
            make_weather_row(timestamp_at(1), city, float(n))
            for city in ("aden", None, str(n))
        ]
        + [make_weather_row(timestamp_at(2))]
        for n in range(5)
    ]
    for batch in batches:
        incremental.apply_weather(table(spark, "raw_weather", batch), warehouse)
    assert len(warehouse.table("stg_weather").patches) == 2
    staged_df = staging.stage_weather(table(spark, "raw_weather", sum(batches, [])))
    assert_same_rows(warehouse.read("stg_weather"), staged_df)
    assert_same_rows(warehouse.read("weather_summary"), weather_summary(staged_df))


def test_price_batch_shuffles_less_than_five_times_its_row_count(spark, warehouse):
    prices = [price(n, str(ticker)) for ticker in range(100) for n in range(1, 29)]
    with stages_run(spark) as stages:
        incremental.apply_prices(table(spark, "raw_prices", prices), warehouse)
    assert warehouse.read("market_summary").count() == 27
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5 * len(prices)
