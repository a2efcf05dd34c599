from datetime import timedelta

import pytest

from feedhouse.quality import audits, checks
from feedhouse.quality.suite import table_checks
from feedhouse.schemas import DOUBLE, LOCAL_TIME, record
from feedhouse.session import create_small_dataframe
from feedhouse.sources.warehouse import TABLES
from tests.rows import NAN, timestamp_at, day, price, make_weather_row, table
from tests.support import assert_same_rows


def failures(spark, check, values, data_type=DOUBLE):
    df = create_small_dataframe(
        spark, [(value,) for value in values], record(x=data_type)
    )
    (result,) = checks.run_checks(df, "numbers", [check]).collect()
    assert result.passed == (result.failures == 0)
    return result.failures


def test_range_check_is_inclusive_unless_strict_and_allows_nulls(spark):
    assert failures(spark, checks.between("x", -15, 60), [-15.0, 60.0, 60.1, None]) == 1
    assert (
        failures(spark, checks.between("x", 0, 1, strictly=True), [0.0, 0.5, 1.0]) == 2
    )
    assert failures(spark, checks.between("x", low=0), [NAN, 1e300]) == 1
    assert failures(spark, checks.not_null("x"), [None, None, NAN]) == 2


@pytest.mark.parametrize(
    ("hours", "expected"),
    [([10], 0), ([16], 0), ([9.99], 1), ([1, 17], 1), ([17], 1), ([], 0)],
)
def test_freshness_check_does_not_count_future_timestamps_as_fresh(
    spark, hours, expected
):
    check = checks.freshness_check("x", timedelta(hours=6), as_of=timestamp_at(1, 16))
    assert (
        failures(spark, check, [timestamp_at(1, hour) for hour in hours], LOCAL_TIME)
        == expected
    )


def test_empty_table_fails_only_row_count_check(spark):
    empty_df = create_small_dataframe(spark, [], TABLES["stg_prices"].schema)
    report = checks.run_checks(
        empty_df, "stg_prices", table_checks("stg_prices", timestamp_at(1))
    )
    assert [row.check_name for row in report.collect() if not row.passed] == [
        "row_count"
    ]


def test_non_trading_days_do_not_create_or_split_price_gaps(spark):
    market_prices = [price(number) for number in (1, 2, 5, 6, 7)]
    raw_df = table(
        spark,
        "raw_prices",
        [*market_prices, price(1, "B"), price(6, "B"), price(3, "B", NAN)],
    )
    assert_same_rows(audits.find_missing_sessions(raw_df), [("B", day(2), day(5), 2)])


def test_weather_gap_spans_midnight(spark):
    raw_rows = [
        make_weather_row(time)
        for time in (timestamp_at(1, 22.5), timestamp_at(2, 2), timestamp_at(2, 3))
    ]
    raw_rows.append(make_weather_row(timestamp_at(2), temperature=None))
    gaps = audits.find_missing_hours(table(spark, "raw_weather", raw_rows))
    assert_same_rows(gaps, [("aden", timestamp_at(1, 23), timestamp_at(2, 1), 3)])
