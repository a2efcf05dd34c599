from pathlib import Path

import pytest

from feedhouse.errors import InvalidRequestError, NotFoundError, WarehouseNotBuiltError
from feedhouse.models.market import market_summary
from feedhouse.models.staging import stage_prices
from feedhouse.plans.build import publish_unchecked
from feedhouse.serving import recent
from feedhouse.serving.api import ReadApi
from feedhouse.serving.sql import run_query
from tests import rows
from tests.rows import NAN, timestamp_at, day, price, make_weather_row, table
from tests.support import assert_same_rows, get_parquet_mtimes


@pytest.fixture
def weather(spark):
    """Return 200 weather readings at two-hour intervals."""
    readings = [make_weather_row(timestamp_at(1, 2 * n)) for n in range(200)]
    return table(spark, "raw_weather", readings).drop("landed_at")


@pytest.fixture
def built(spark, warehouse):
    publish_unchecked(
        "prices",
        table(spark, "raw_prices", [price(1), price(2)]),
        warehouse,
        timestamp_at(2),
    )
    return warehouse


def test_api_reads_only_required_partitions(spark, warehouse):
    readings = [
        make_weather_row(timestamp_at(day_number)) for day_number in range(1, 9)
    ] + [make_weather_row(timestamp_at(1), "brae")]
    publish_unchecked(
        "weather", table(spark, "raw_weather", readings), warehouse, timestamp_at(9)
    )
    api = ReadApi(warehouse)

    def get_observation_times(city, hours):
        return [record["observed_at"] for record in api.city_history(city, hours)]

    assert get_observation_times("BRAE", None) == [timestamp_at(1)]
    assert get_observation_times("Aden", 6) == [
        timestamp_at(day_number) for day_number in range(8, 2, -1)
    ]

    # Corrupt the oldest partition so that any query that reads it fails.
    for path in get_parquet_mtimes(warehouse.table("stg_weather").folder(day(1))):
        Path(path).write_text("not Parquet")
    assert get_observation_times("aden", 2) == [timestamp_at(8), timestamp_at(7)]


def test_api_raises_for_missing_data_and_invalid_requests(built):
    api = ReadApi(built)
    assert api.market_summary(0) == []
    with pytest.raises(NotFoundError):
        api.ticker_history("A.SR ")
    with pytest.raises(NotFoundError):
        api.ticker_history("A.SR", 0)
    with pytest.raises(InvalidRequestError):
        api.market_summary(-1)
    with pytest.raises(WarehouseNotBuiltError):
        api.city_history("aden")


def test_recent_summary_deduplicates_previous_close_like_staging(spark):
    old_prices = [price(-300, close=1.0, volume=99.0), price(-200, close=NAN)]
    old_prices += [
        price(-250, close=close, volume=volume)
        for close, volume in [(8.0, 5.0), (9.0, NAN)]
    ]
    mart_df = recent.get_recent_market_summary(
        table(spark, "raw_prices", [*old_prices, price(1)]), 14
    )
    assert_same_rows(mart_df.select("trade_date", "avg_change_pct"), [(day(1), 25.0)])


def test_recent_summary_falls_back_to_full_mart_when_recent_data_is_insufficient(spark):
    raw_df = table(
        spark, "raw_prices", [price(-300), price(-299), price(-298), price(1, "NEW")]
    )
    expected = market_summary(stage_prices(raw_df)).collect()
    assert len(expected) == 2
    assert_same_rows(recent.get_recent_market_summary(raw_df, 14), expected)


def test_bound_parameters_prevent_sql_injection(built):
    sql = "SELECT count(*) FROM stg_prices WHERE sector = ? AND trade_date >= ?"
    assert run_query(built, sql, ["Fuels", day(2)]).first() == (1,)
    # Synthetic SQL injection payloads.
    for sector in ("x' or '1'='1", "x\\' or 1=1 --"):
        assert run_query(built, sql, [sector, day(1)]).first() == (0,)


def test_query_supports_ctes_braces_order_by_and_comments(spark, built):
    sql = """
    WITH days AS (FROM stg_prices) SELECT trade_date, '{x}' FROM days ORDER BY 1 DESC -- new
    """
    assert run_query(built, sql).collect() == [(day(2), "{x}"), (day(1), "{x}")]
    assert run_query(built, "SELECT * FROM stg_prices;").columns[-1] == "volume"
    assert not spark.catalog.tableExists("stg_prices")


def test_query_rejects_write_statements(built, tmp_path):
    mtimes_before = get_parquet_mtimes(built.root)
    for sql in (
        "DROP TABLE stg_prices",
        "INSERT OVERWRITE stg_prices SELECT * FROM stg_prices",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT 1",
        "SELECT 1); DROP TABLE stg_prices; SELECT (1",
    ):
        with pytest.raises(InvalidRequestError):
            run_query(built, sql)
    assert get_parquet_mtimes(str(tmp_path)) == mtimes_before


def test_query_raises_when_warehouse_is_not_built(warehouse):
    with pytest.raises(WarehouseNotBuiltError):
        run_query(warehouse, "SELECT 1")


def test_query_error_names_unbuilt_table(built):
    with pytest.raises(WarehouseNotBuiltError, match="stg_weather"):
        run_query(built, "SELECT * FROM stg_weather")
