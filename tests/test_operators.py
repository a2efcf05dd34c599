import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc

from feedhouse.operators.clustering import k_means
from feedhouse.operators.combine import change_type, diff_tables, replace_groups
from feedhouse.operators.components import connected_components
from feedhouse.operators.dedup import deduplicate_by_priority, keep_latest_version
from feedhouse.operators.hourly import deduplicate_hourly
from feedhouse.operators.ordering import number_rows
from feedhouse.operators.series import align_on_days, find_gaps, filter_trailing_days
from feedhouse.schemas import (
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    WEATHER,
    WEATHER_MEASURES,
    record,
)
from feedhouse.session import create_small_dataframe
from tests.rows import INF, timestamp_at, day
from tests.support import assert_same_rows, settings

VERSIONED = record(key=TEXT, version=LONG, note=TEXT)


@pytest.mark.parametrize("partitions", [1, 4])
def test_deduplicate_by_priority_breaks_ties_and_ranks_nulls_lowest(spark, partitions):
    rows = [
        ("a", None, "z"),
        ("a", 1, None),
        ("a", 1, "é"),
        ("a", 1, "b"),
        (None, None, None),
    ] * 2
    df = create_small_dataframe(spark, rows, VERSIONED).repartition(partitions)
    deduplicated_df = deduplicate_by_priority(df, ["key"], ["version"])
    assert_same_rows(deduplicated_df, [("a", 1, "é"), (None, None, None)])


def test_deduplicate_hourly_matches_brute_force_for_packable_and_unpackable_values(
    spark,
):
    rng = random.Random(9)
    times = [
        None,
        timestamp_at(-25000, 23),
        timestamp_at(1),
        timestamp_at(1, 0.5),
        timestamp_at(1, 23),
        timestamp_at(2),
        timestamp_at(2, 7.000001),
    ]
    packable = [None, -1048.575, -0.001, 0.0, 30.1, 1048.575]
    unpackable = [-INF, -1048.576, 1e-9, 30.100000000000005, 1048.576, 1e300]
    cities = [None, *map(str, range(60))]

    def sample_measure():
        return rng.choice(packable if rng.random() < 0.8 else unpackable)

    rows = [
        (
            rng.choice(times),
            rng.choice(cities),
            sample_measure(),
            sample_measure(),
            sample_measure(),
        )
        for _ in range(2500)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(x is not None, x or 0.0) for x in row[2:]]
    )
    expected = {row[:2]: row for row in sorted_rows}.values()

    df = create_small_dataframe(spark, rows, WEATHER).repartition(3)
    actual = deduplicate_hourly(df, "observed_at", "city", WEATHER_MEASURES).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == set(expected)


def test_keep_latest_version_preserves_duplicates_within_version(spark):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("b", 1, "only")]
    latest_df = keep_latest_version(
        create_small_dataframe(spark, rows, VERSIONED), ["key"], ["version"]
    )
    assert_same_rows(latest_df, rows[1:])


def test_groups_are_replaced_unless_existing_version_is_newer(spark):
    replaced_rows = [
        ("older", 1, "s"),
        ("older", 1, "s"),
        ("same", 2, "s"),
        ("unversioned", None, "s"),
    ]
    retained_rows = [
        ("newer", 3, "s"),
        ("newer", 1, "s"),
        ("apart", 1, "s"),
        ("apart", None, "s"),
    ]
    upserted_rows = [
        (key, 2, "b") for key in ("older", "same", "same", "unversioned", "fresh")
    ]
    merged_df = replace_groups(
        create_small_dataframe(spark, replaced_rows + retained_rows, VERSIONED),
        create_small_dataframe(spark, [*upserted_rows, ("newer", 2, "b")], VERSIONED),
        [col("key")],
        col("version"),
    )
    assert_same_rows(merged_df, retained_rows + upserted_rows)


def test_diff_tables_is_null_safe(spark):
    old_rows = [
        (None, 1, "x"),
        ("same", None, None),
        ("gone", None, None),
        ("edited", 1, None),
    ]
    new_rows = [
        (None, 1, "x"),
        ("same", None, None),
        ("added", None, None),
        ("edited", 1, ""),
    ]
    diff_df = diff_tables(
        *(
            create_small_dataframe(spark, rows, VERSIONED)
            for rows in (old_rows, new_rows)
        ),
        ["key"]
    )
    change_types = diff_df.select("key", change_type("+", "-", "~"))
    assert_same_rows(change_types, [("added", "+"), ("gone", "-"), ("edited", "~")])


def test_number_rows_is_sequential_across_range_partitions(spark):
    df = spark.range(5000, numPartitions=4).select(
        (col("id") * 7919 % 5000).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, [desc("value")])
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.collect()) == {5000 - value: value for value in range(5000)}


def test_filter_trailing_days_has_inclusive_bounds(spark):
    df = create_small_dataframe(
        spark, [(day(number),) for number in range(1, 11)], record(day=DATE)
    )
    assert_same_rows(
        filter_trailing_days(df, "day", 7), [(day(number),) for number in range(3, 11)]
    )


def test_align_on_days_pads_with_nulls_only_for_observed_dates(spark):
    rows = [("a", day(1), 1.0), ("a", day(4), None), ("b", day(4), 2.0)]
    df = create_small_dataframe(spark, rows, record(city=TEXT, day=DATE, value=DOUBLE))
    assert_same_rows(
        align_on_days(df, "city", "day", "value"),
        [("a", day(1), 1, 1.0), ("a", day(4), 2, None)]
        + [("b", day(1), 1, None), ("b", day(4), 2, 2.0)],
    )


def test_find_gaps_matches_brute_force(spark):
    rng = random.Random(3)
    densities = (0.02, 0.5, 0.97)
    series = [
        [n for n in range(-200, 200) if rng.random() < density] for density in densities
    ]
    series += [
        [5],
        [63, 64],
        [62, 64],
        [63, 65],
        [-1, 0, 10**12],
        [*range(64), *range(128, 192)],
    ]
    rows = [
        (key, position)
        for key, positions in enumerate(series)
        for position in positions * 2
    ]
    expected = [
        (key, prev_position + 1, next_position - 1)
        for key, positions in enumerate(series)
        for prev_position, next_position in pairwise(positions)
        if next_position - prev_position > 1
    ]
    df = create_small_dataframe(spark, rows, record(key=LONG, at=LONG))
    assert_same_rows(find_gaps(df, "key", col("at")), expected)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    chain = list(pairwise(range(1000, 1600)))
    star = [(2000, leaf) for leaf in range(2001, 2200)]
    sparse = [tuple(rng.sample(range(400), 2)) for _ in range(220)]
    edges = chain + star + sparse + sparse[:5]

    expected = []
    for edge in map(set, edges):
        merged_group = edge.union(*(group for group in expected if group & edge))
        expected = [group for group in expected if not group & edge] + [merged_group]

    actual = defaultdict(set)
    df = create_small_dataframe(
        spark, [*edges, (9999, 9999)], record(node=LONG, neighbour=LONG)
    )
    for node, component in connected_components(df).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_k_means_finds_unequal_size_clusters_and_ignores_constant_feature(spark):
    rng = random.Random(5)
    centroids = [(0, 0)] * 30 + [(1, 900)] * 18 + [(2, 0)] * 28 + [(3, 900)] * 24
    points = [
        (x + rng.gauss(0, 0.05), y + rng.gauss(0, 20), 0.1, x) for x, y in centroids
    ]
    df = create_small_dataframe(
        spark, points, record(x=DOUBLE, y=DOUBLE, z=DOUBLE, truth=LONG)
    )
    assignments = (
        k_means(df, ["x", "y", "z"], ["x"], 4).select("truth", "cluster_id").distinct()
    )
    assert_same_rows(assignments, [(number, number) for number in range(4)])
