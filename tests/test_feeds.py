"""Tests for feed parsing and normalisation. All malformed response bodies are synthetic."""

import json

from feedhouse.feeds import indicators, prices, queries, weather
from feedhouse.feeds.replies import log_invalid_replies
from feedhouse.schemas import DATE, DOUBLE, LONG, WEATHER_MEASURES, record
from feedhouse.session import create_small_dataframe
from tests import rows
from tests.rows import (
    NAN,
    timestamp_at,
    day,
    make_indicator_body,
    make_fallback_body,
    make_fallback_entry,
    indicator_reply,
    make_primary_body,
    table,
    weather_reply,
)
from tests.support import assert_same_rows

VALID_PRIMARY_BODY = make_primary_body({timestamp_at(1): 30.0})
VALID_FALLBACK_BODY = make_fallback_body(
    make_fallback_entry(timestamp_at(1), air_temperature=29.0)
)


def unpivot_download(spark, header, data_rows):
    downloads = table(
        spark, "price_downloads", [rows.make_wide_download(header, data_rows)]
    )
    return prices.unpivot(downloads).drop("download_id", "fetched_at")


def parse_weather_responses(spark, responses):
    return weather.parse_replies(table(spark, "weather_responses", responses))


def parse_indicator_responses(spark, responses):
    return indicators.parse_replies(table(spark, "indicator_responses", responses))


def parse_indicators_with_catalog(spark, responses):
    catalog = table(spark, "indicator_catalog", rows.INDICATOR_NAMES)
    return indicators.with_years(parse_indicator_responses(spark, responses), catalog)


def collect_response_errors(replies):
    return [reply.problem for reply in replies.orderBy("response_id").collect()]


def test_unpivot_ignores_field_case_and_order_and_uses_first_duplicate_column(spark):
    header = [
        ("VOLUME", "B"),
        ("close", "A"),
        ("Adj Close", "B"),
        ("Close", "B"),
        ("Open", "A"),
    ]
    header += [("Open", "A"), None, (None, "A"), ("Close", None), ("High", "A")]
    cells = [7.0, 1.0, 9.0, 2.0, NAN, 3.0, 4.0, 5.0, 6.0]
    assert_same_rows(
        unpivot_download(spark, header, [(day(1), cells)]),
        [
            (day(1), "A", None, None, None, 1.0, None),
            (day(1), "B", None, None, None, 2.0, 7.0),
        ],
    )


def test_unpivot_drops_rows_missing_date_or_close_and_keeps_duplicates(spark):
    data_rows = [
        (day(1), [1.0]),
        (day(1), [1.0]),
        (None, [2.0]),
        (day(2), [NAN]),
        (day(3), None),
        None,
    ]
    result = unpivot_download(spark, [("Close", "A")], data_rows).select(
        "trade_date", "close"
    )
    assert_same_rows(result, [(day(1), 1.0)] * 2)


def test_unpivot_handles_thousands_of_tickers(spark):
    header = [(field, f"T{n}") for field in ("Open", "Close") for n in range(5000)]
    result = unpivot_download(
        spark, header, [(day(1), [float(n) for n in range(10000)])]
    )
    expected = [(f"T{n}", float(n), n + 5000.0) for n in range(5000)]
    assert_same_rows(result.select("ticker", "open", "close"), expected)


def test_wide_table_loads_as_download(spark):
    columns = {
        "Date": DATE,
        "Close__A.SR": DOUBLE,
        "Close__B.SR": DOUBLE,
        "Volume__A.SR": LONG,
    }
    wide_df = create_small_dataframe(
        spark, [(day(1), None, 5.0, 1), (day(2), 11.0, 6.0, 7)], record(**columns)
    )
    catalog = table(
        spark, "ticker_catalog", [*rows.TICKERS, ("ABSENT", "Ash", "Fuels")]
    )

    def load_prices(df):
        latest_df = prices.get_latest_prices(
            prices.as_download(df, 1, timestamp_at(3)), catalog
        )
        return latest_df.select("trade_date", "company", "close", "volume")

    assert_same_rows(
        load_prices(wide_df),
        [
            (day(1), "Birch", 5.0, None),
            (day(2), "Birch", 6.0, None),
            (day(2), "Alder", 11.0, 7.0),
        ],
    )
    assert (
        load_prices(wide_df.select("Date")).isEmpty()
        and load_prices(wide_df.limit(0)).isEmpty()
    )


def test_latest_prices_use_most_recent_download_with_valid_close(spark):
    downloads = [
        rows.make_download(
            9, timestamp_at(2), {1: {"A.SR": 1.0, "B.SR": 1.0, "UNLISTED": 1.0}}
        ),
        rows.make_download(1, timestamp_at(3), {1: {"A.SR": 2.0, "B.SR": NAN}}),
        rows.make_download(2, timestamp_at(3), {1: {"A.SR": 3.0}}),
    ]
    catalog = table(
        spark, "ticker_catalog", [*rows.TICKERS, ("ABSENT", "Ash", "Fuels")]
    )
    latest_df = prices.get_latest_prices(
        table(spark, "price_downloads", downloads), catalog
    )
    assert_same_rows(
        latest_df.select("download_id", "company", "close"),
        [(2, "Alder", 3.0), (9, "Birch", 1.0)],
    )


def test_primary_hours_preserve_position_and_require_temperature(spark):
    reply = weather_reply(
        make_primary_body(
            {timestamp_at(1): None, timestamp_at(1, 1): 31.2, timestamp_at(9): 30.8},
            humidity=None,
        )
    )
    hours = weather.explode_hours(parse_weather_responses(spark, [reply, reply]))
    assert_same_rows(
        hours.select("entry_no", "observed_at", *WEATHER_MEASURES),
        [
            (2, timestamp_at(1, 1), 31.2, None, 5.0),
            (3, timestamp_at(9), 30.8, None, 5.0),
        ],
    )


def test_invalid_primary_reply_yields_no_rows_and_reports_reason(spark):
    def make_body_with(**overrides):
        return json.dumps(
            {"hourly": json.loads(VALID_PRIMARY_BODY)["hourly"] | overrides}
        )

    cases = {
        None: "no_body",
        VALID_PRIMARY_BODY[:-1]: "malformed_body",
        VALID_PRIMARY_BODY + "<!-- cached -->": "malformed_body",
        '{"error": true}': "malformed_body",
        make_body_with(temperature_2m=["30"]): "malformed_body",
        make_body_with(wind_speed_10m=None): "missing_array",
        make_body_with(wind_speed_10m=[1, 2]): "unequal_arrays",
        make_body_with(time=["2026-07-01T25:00"]): "invalid_time",
        make_body_with(time=[2026]): "invalid_time",
        make_body_with(time=[None]): "invalid_time",
        make_primary_body({}): None,
    }
    responses = [
        *map(weather_reply, cases),
        weather_reply(VALID_PRIMARY_BODY, ok=False),
    ]
    replies = parse_weather_responses(spark, responses)
    assert collect_response_errors(replies) == [*cases.values(), "request_failed"]
    assert weather.explode_hours(replies).isEmpty()
    assert log_invalid_replies(replies, "weather")["invalid_time"] == 3


def test_fallback_entries_are_limited_to_three_before_filtering(spark):
    body = make_fallback_body(
        make_fallback_entry("2026-07-03T20:00:00Z", relative_humidity=8),
        make_fallback_entry(
            "2026-07-03T21:00:00Z",
            air_temperature=43,
            relative_humidity=8,
            wind_speed=5,
        ),
        make_fallback_entry(
            "2026-07-03T22:00:00Z", air_temperature=None, wind_speed=None
        ),
        make_fallback_entry("2026-07-03T23:00:00Z", air_temperature=40),
        make_fallback_entry("no time", air_temperature='"warm"'),
    )
    hours = weather.explode_hours(
        parse_weather_responses(spark, [weather_reply(body, provider="fallback")])
    )
    assert_same_rows(
        hours.select("entry_no", "observed_at", *WEATHER_MEASURES),
        [
            (2, timestamp_at(4), 43.0, 8.0, 18.0),
            (3, timestamp_at(4, 1), None, None, 0.0),
        ],
    )


def test_invalid_fallback_reply_yields_no_rows_and_reports_reason(spark):
    valid_entry = make_fallback_entry(timestamp_at(1), air_temperature=29.0)
    cases = {
        VALID_FALLBACK_BODY[:-2]: "malformed_body",
        '{"properties": {"timeseries": {}}}': "malformed_body",
        make_fallback_body(
            valid_entry, {"time": valid_entry["time"]}
        ): "malformed_entry",
        make_fallback_body(valid_entry, None): "malformed_entry",
        make_fallback_body(valid_entry, json.dumps(valid_entry)): "malformed_entry",
        make_fallback_body(
            valid_entry, make_fallback_entry(timestamp_at(1), symbol="sun")
        ): "malformed_entry",
        make_fallback_body(valid_entry, make_fallback_entry("noon")): "invalid_time",
        make_fallback_body(): None,
    }
    replies = parse_weather_responses(
        spark, [weather_reply(body, provider="fallback") for body in cases]
    )
    assert collect_response_errors(replies) == list(cases.values())
    assert weather.explode_hours(replies).isEmpty()


def test_one_invalid_city_reply_switches_entire_run_to_fallback(spark):
    replies = parse_weather_responses(
        spark,
        [
            *(weather_reply(VALID_PRIMARY_BODY, run) for run in (1, 2, 3)),
            *(
                weather_reply(VALID_FALLBACK_BODY, run, "fallback")
                for run in (1, 2, 3, 4)
            ),
            *(weather_reply(None, run, city="brae") for run in (2, 3)),
            weather_reply(None, 3, "fallback", city="brae"),
            weather_reply(None, 1, "other"),
            weather_reply(make_primary_body({timestamp_at(9): 30.0}), 4),
        ],
    )
    runs = weather.run_report(replies)
    assert_same_rows(
        runs.select("run_id", "source", "bad_responses", "failure"),
        [(1, "primary", 0, None), (2, "fallback", 1, None)]
        + [(3, None, 2, "bad_response"), (4, "primary", 0, "no_rows")],
    )
    observations = weather.observed_rows(weather.select_provider_replies(replies, runs))
    assert_same_rows(
        observations.select("run_id", "temperature_c"), [(1, 30.0), (2, 29.0)]
    )


def test_indicator_reply_without_entries_is_valid_and_empty(spark):
    bodies = [
        "[]",
        "[{}]",
        "[{}, null]",
        "[{}, []]",
        '[{}, {"date": "2020"}]',
        '[{}, "[{}]"]',
    ]
    replies = parse_indicator_responses(spark, map(indicator_reply, bodies))
    assert collect_response_errors(replies) == [None] * len(bodies)
    assert indicators.explode_entries(replies).isEmpty()


def test_truncated_indicator_reply_yields_no_partial_rows(spark):
    full_body = make_indicator_body({2020: 1.0, 2021: 2.0})
    bodies = [full_body[:length] for length in range(len(full_body))] + [
        '{"message": "no"}',
        full_body + "]",
    ]
    replies = parse_indicator_responses(spark, map(indicator_reply, bodies))
    assert collect_response_errors(replies) == ["malformed_body"] * len(bodies)
    assert indicators.explode_entries(replies).isEmpty()


def test_malformed_indicator_entries_preserve_position(spark):
    entries = [
        None,
        {"value": "3", "date": " 2019"},
        7,
        {"value": {"a": 1}, "date": 2018},
    ]
    entries += [{"date": None, "value": 1e9}, {"value": True}]
    replies = parse_indicator_responses(
        spark, [indicator_reply(json.dumps(["paging", entries, "more"]))]
    )
    assert_same_rows(
        indicators.explode_entries(replies).select("entry_no", "date_text", "value"),
        [(1, None, None), (2, " 2019", None), (3, None, None)]
        + [(4, "2018", None), (5, None, 1e9), (6, None, None)],
    )


def test_explode_years_keeps_only_valid_years_with_non_null_values(spark):
    periods = ["2019Q3", "+2019", "2019.0", " 2019", "2019\n", "", "٢٠١٩", "9" * 19]
    body = make_indicator_body({**dict.fromkeys(periods, 1.0), 2021: None, 2020: 0})
    replies = parse_indicators_with_catalog(
        spark, [indicator_reply(body), indicator_reply(body, code="UNLISTED")]
    )
    years = indicators.explode_years(replies).drop("response_id", "fetched_at")
    assert_same_rows(years, [(10, "X.RATE", "Rate", 2020, 0.0)])


def test_snapshot_skips_failed_runs_and_drops_indicators_with_empty_replies(spark):
    replies = parse_indicators_with_catalog(
        spark,
        [
            *(
                indicator_reply(make_indicator_body({2020: float(run)}), run)
                for run in (1, 2, 3)
            ),
            indicator_reply(make_indicator_body({2020: 5.0}), 1, "X.COUNT"),
            indicator_reply(make_indicator_body({}), 2, "X.COUNT"),
            indicator_reply(None, 3, "UNLISTED", ok=False),
            indicator_reply(make_indicator_body({}), 4),
        ],
    )
    snapshot = indicators.build_snapshot(replies, indicators.summarize_runs(replies))
    assert_same_rows(snapshot, [("X.RATE", "Rate", 2020, 2.0, timestamp_at(2))])


def test_unusable_responses_from_both_feeds_are_listed_once_with_reason(
    spark, tmp_path
):
    truncated_reply = weather_reply(VALID_PRIMARY_BODY[:-1], run=1)
    failed_reply = weather_reply(
        VALID_FALLBACK_BODY, 2, "fallback", city="brae", ok=False
    )
    null_body_reply = indicator_reply(None, run=3, code="UNLISTED")
    unreported_replies = [
        weather_reply(VALID_PRIMARY_BODY),
        weather_reply(None, provider="other"),
    ]
    data_dir = rows.create_input_dir(
        tmp_path,
        weather_responses=[
            truncated_reply,
            truncated_reply,
            failed_reply,
            *unreported_replies,
        ],
        indicator_responses=[null_body_reply, indicator_reply("[{}, null]")],
    )
    assert_same_rows(
        queries.unusable_responses(spark, data_dir),
        [
            (
                "weather",
                1,
                truncated_reply[0],
                "aden",
                timestamp_at(3),
                "malformed_body",
            ),
            ("weather", 2, failed_reply[0], "brae", timestamp_at(3), "request_failed"),
            (
                "indicators",
                3,
                null_body_reply[0],
                "UNLISTED",
                timestamp_at(3),
                "no_body",
            ),
        ],
    )
