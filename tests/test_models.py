from feedhouse.models import market, staging
from feedhouse.models.weather import weather_summary
from tests.rows import (
    INF,
    NAN,
    timestamp_at,
    day,
    make_indicator_row,
    price,
    make_weather_row,
    table,
)
from tests.support import assert_same_rows


def stage_price_rows(spark, prices):
    return staging.stage_prices(table(spark, "raw_prices", prices))


def test_price_deduplication_ignores_rows_without_close(spark):
    duplicates = [
        (None, 900.0),
        (NAN, 800.0),
        (10.0, 500.0),
        (11.0, 100.0),
        (12.0, None),
        (13.0, NAN),
    ]
    prices = stage_price_rows(
        spark, [price(1, close=close, volume=volume) for close, volume in duplicates]
    )
    assert_same_rows(prices.select("close_price", "volume"), [(10.0, 500)])


def test_duplicates_are_ranked_by_unrounded_volume(spark):
    prices = stage_price_rows(
        spark, [price(1, close=9.0, volume=10.4), price(1, close=11.0, volume=10.2)]
    )
    assert_same_rows(prices.select("close_price", "volume"), [(9.0, 10)])


def test_tickers_are_case_and_whitespace_sensitive(spark):
    assert (
        stage_price_rows(
            spark, [price(1, ticker) for ticker in ("A.SR", "a.sr", "A.SR ")]
        ).count()
        == 3
    )


def test_market_summary_excludes_first_day_of_each_ticker(spark):
    closes = [
        (1, "A", 100.0),
        (2, "A", 110.0),
        (1, "B", 50.0),
        (2, "B", 45.0),
        (2, "C", 7.0),
    ]
    mart = market.market_summary(
        stage_price_rows(spark, [price(*row) for row in closes])
    )
    assert_same_rows(mart, [(day(2), "Fuels", 2, 20, 0.0, "A", 10.0, "B", -10.0)])


def test_single_ticker_is_top_gainer_and_loser_regardless_of_date_gap(spark):
    mart = market.market_summary(
        stage_price_rows(spark, [price(-400, close=100.0), price(5, close=98.0)])
    )
    assert_same_rows(mart, [(day(5), "Fuels", 1, 10, -2.0, "A", -2.0, "A", -2.0)])


def test_market_movers_break_ties_by_name_and_skip_null_names(spark):
    day1_prices = [price(1, ticker) for ticker in "ABC"]
    day2_prices = [
        price(2, "B", 11.0),
        price(2, "A", 11.0),
        price(2, "C", 15.0, company=None),
    ]
    movers = market.get_market_movers(
        stage_price_rows(spark, day1_prices + day2_prices)
    )
    assert_same_rows(movers, [(day(2), "A", 50.0, "A", 10.0)])


def test_daily_changes_exclude_day_after_non_positive_close(spark):
    closes = [10.0, 0.0, 12.0, -1.0, 5.0, 6.0]
    changes = market.compute_daily_changes(
        stage_price_rows(spark, [price(n, close=c) for n, c in enumerate(closes)])
    )
    assert sorted(row.trade_date for row in changes.collect()) == [
        day(1),
        day(3),
        day(5),
    ]


def test_stage_weather_is_idempotent(spark):
    raw_rows = [
        make_weather_row(timestamp_at(1), humidity=humidity)
        for humidity in (NAN, 10.0, None)
    ]
    raw_rows.append(make_weather_row(timestamp_at(2), temperature=NAN))
    staged_df = staging.stage_weather(table(spark, "raw_weather", raw_rows))
    assert_same_rows(staged_df, [(timestamp_at(1), "aden", 30.0, 10.0, 5.0)])
    assert_same_rows(staging.stage_weather(staged_df), staged_df)


def test_weather_summary_reports_partial_days_with_exact_means(spark):
    raw_rows = [
        make_weather_row(timestamp_at(1), "aden", 30.0, None, 0.25),
        make_weather_row(timestamp_at(1, 23.5), "aden", 30.1, None, None),
    ]
    raw_rows += [make_weather_row(timestamp_at(2), "aden", -0.05, 1e300, INF)]
    assert weather_summary(table(spark, "raw_weather", raw_rows)).orderBy(
        "obs_date"
    ).collect() == [
        (day(1), "aden", 30.0, 30.1, 30.1, None, 0.3, 2),
        (day(2), "aden", -0.1, -0.1, -0.1, 1e300, INF, 1),
    ]


def test_stage_indicators_keeps_zero_values(spark):
    raw_rows = [
        make_indicator_row(2020, 0.0, name=None),
        make_indicator_row(2020, -1.0),
        make_indicator_row(2021, NAN),
    ]
    result = staging.stage_indicators(table(spark, "raw_indicators", raw_rows))
    assert_same_rows(result, [("X.RATE", None, 2020, 0.0)])
