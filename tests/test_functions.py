import math
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import coalesce, col, unix_micros
from pyspark.sql.types import ArrayType

from feedhouse.functions import numeric, temporal
from feedhouse.functions.arrays import running
from feedhouse.functions.strict_json import parse_json_strict
from feedhouse.schemas import DOUBLE, LOCAL_TIME, LONG, TEXT, record
from feedhouse.session import create_small_dataframe
from tests.rows import INF, NAN


def evaluate(spark, expression, values, data_type=DOUBLE):
    df = create_small_dataframe(
        spark, [(value,) for value in values], record(x=data_type)
    )
    return [result for (result,) in df.select(expression).collect()]


def test_round_half_away_rounds_scaled_double_ties_away_from_zero(spark):
    values = [0.125, -0.125, 1.005, -0.001, 0.004999999999999999, 1e300, None]
    rounded = evaluate(spark, numeric.round_half_away(col("x"), 2), values)
    assert rounded == [0.13, -0.13, 1.0, 0.0, 0.0, 1e300, None]
    assert math.copysign(1, rounded[3]) == 1


def test_round_to_bigint_rounds_half_to_even(spark):
    values = [2.5, 3.5, -2.5, 2.7, 8.6e10, -(2.0**63), None]
    expected = [2, 4, -2, 3, 86_000_000_000, -(2**63), None]
    assert evaluate(spark, numeric.round_to_bigint("x"), values) == expected


@pytest.mark.parametrize("value", [2.0**63, -1e19, INF])
def test_round_to_bigint_raises_on_overflow(spark, value):
    with pytest.raises(SparkRuntimeException, match="64 bits"):
        evaluate(spark, numeric.round_to_bigint("x"), [value])


def test_is_finite_rejects_nan_and_infinity(spark):
    assert (
        evaluate(spark, numeric.is_finite("x"), [0.0, NAN, INF, -INF])
        == [True] + [False] * 3
    )


def test_decimal_mean_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [rng.randint(-200, 600) for _ in range(rng.choice([2, 4, 24]))]
        for _ in range(2000)
    ]
    readings = [
        (key, tenths / 10) for key, group in enumerate(groups) for tenths in group
    ]
    df = create_small_dataframe(
        spark, readings, record(key=LONG, x=DOUBLE)
    ).repartition(5)
    means = dict(df.groupBy("key").agg(numeric.mean_as_decimal("x", 1)).collect())
    exact_means = [
        (Decimal(sum(group)) / len(group)).quantize(1, ROUND_HALF_UP) / 10
        for group in groups
    ]
    assert means == dict(enumerate(map(float, exact_means)))


def test_stable_mean_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    values = [rng.gauss(0, 3) for _ in range(5000)]
    df = create_small_dataframe(spark, [(value,) for value in values], record(x=DOUBLE))
    means = {
        df.repartition(n).agg(numeric.stable_mean("x")).first()[0] for n in (1, 3, 7)
    }
    assert means == {float(sum(map(Fraction, values))) / len(values)}


def test_running_carries_state_across_chunk_boundaries(spark):
    arrays = [[float(n) for n in range(size)] for size in (1, 15, 16, 17, 100)]
    totals = running(col("x"), lambda acc, value: coalesce(acc + value, value))
    expected = [list(accumulate(array)) for array in arrays]
    assert evaluate(spark, totals, arrays, ArrayType(DOUBLE)) == expected


def test_local_timestamps_are_unaffected_by_session_timezone_dst(spark):
    times = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 11, 1, 1, 59, 1, 500),
        datetime(1969, 1, 1, 5),
    ]
    hours = evaluate(
        spark, temporal.from_epoch_hour(temporal.to_epoch_hour("x")), times, LOCAL_TIME
    )
    assert hours == [time.replace(minute=0, second=0, microsecond=0) for time in times]
    assert evaluate(spark, temporal.format_timestamp("x"), times, LOCAL_TIME) == list(
        map(str, times)
    )
    micros = evaluate(
        spark, unix_micros(temporal.as_event_time("x")), times, LOCAL_TIME
    )
    assert micros == [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in times
    ]


def test_zoned_timestamp_string_converts_to_local_time(spark):
    cases = {
        "2026-07-03T22:00:00Z": datetime(2026, 7, 4, 1),
        "2026-03-07T23:30Z": datetime(2026, 3, 8, 2, 30),
        "2026-07-03T12:00:00+02:00": datetime(2026, 7, 3, 13),
        "2026-07-03T12:00:00": datetime(2026, 7, 3, 15),
        "2026-02-30T12:00:00Z": None,
        "2026-07-03T12:00:00+99:00": None,
        "2026": None,
        None: None,
    }
    parsed = evaluate(spark, temporal.zoned_text_to_local(col("x")), cases, TEXT)
    assert parsed == list(cases.values())


def test_local_timestamp_parsing_requires_minutes_regardless_of_padding(spark):
    cases = {
        "2026-07-01T13:00": datetime(2026, 7, 1, 13),
        "2026-07-01 13:00:05.5": datetime(2026, 7, 1, 13, 0, 5, 500000),
        "2026-07-01": None,
        "2026-07-01      ": None,
        "2026-07-01T25:00": None,
    }
    parsed = evaluate(spark, temporal.text_to_wall_clock(col("x")), cases, TEXT)
    assert parsed == list(cases.values())


def test_parse_json_strict_accepts_only_fully_valid_documents(spark):
    valid_json = ['{"a":[1,2]}', ' {\n"other": {"x": [null]}, "a": [1.0, 2e0]} ']
    # Intentionally malformed test inputs.
    invalid_json = ['{"a":[1,2]', '{"a":[1,2],"b":"x']
    invalid_json += ['{"a":[1,2]} x', '{"a":[1,2]},{}', '{"a":[1,2]}]}']
    invalid_json += [
        '{"a":[1,"2"]}',
        '{"a":[NaN]}',
        "{'a':[1]}",
        '[{"a":[1]}]',
        "<html>",
        "",
        None,
    ]
    invalid_json += [
        '{"a":[1]}],"x":[1',
        '{"a":[1]},{"a":[1]}],"x":[1',
        '{"a":[1]},{"a":[1]}]} <html>',
    ]
    parsed = parse_json_strict(col("x"), record(a=ArrayType(DOUBLE)))
    assert evaluate(spark, parsed["a"], valid_json, TEXT) == [[1.0, 2.0]] * len(
        valid_json
    )
    assert evaluate(spark, parsed, invalid_json, TEXT) == [None] * len(invalid_json)
