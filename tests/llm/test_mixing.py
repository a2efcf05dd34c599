from collections import Counter, defaultdict

import pytest

from feedhouse.llm import queries
from feedhouse.llm.mixing import apply_mix, plan_mix
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_sample_rows,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, sample_dir

DOCUMENTS_WITH_SOURCE = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def compute_expected_targets(sizes, weights):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, unallocated)
        )
        capped = {
            s: 3.0 * sizes[s] for s in unallocated if scale * weights[s] > 3 * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
        unallocated -= targets.keys()
    return targets


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.collect():
        groups[row.source].append(row)
    return groups


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {"tiny": 1, "small": 9, "large": 60, None: 30}
    rows = [
        (i, "word " * 10, source) for source, size in sizes.items() for i in range(size)
    ]
    weights_df = table(spark, [(source, 1.0) for source in sizes], WEIGHTS)
    groups = group_by_source(
        plan_mix(table(spark, rows, DOCUMENTS_WITH_SOURCE), weights_df)
    )
    expected = {"tiny": 30, "small": 270, "large": 350, None: 350}
    assert {source: rows[0].target for source, rows in groups.items()} == expected
    assert {
        source: 10 * sum(r.copies for r in rows) for source, rows in groups.items()
    } == expected


def test_deep_tree_sampling_meets_target_is_unbiased_and_ignores_partitioning(
    spark, no_python_in_plans
):
    rows = [(i, "w " * (1, 4, 30, 90)[i % 4], "hot") for i in range(6000)]
    rows += [(7, "w", "hot")] * 3000
    weights_df = table(spark, [("hot", 1.0)], WEIGHTS)
    first_plan, second_plan = (
        plan_mix(
            table(spark, rows, DOCUMENTS_WITH_SOURCE, num_partitions),
            weights_df,
            share=1.3,
            fan_in=24,
        ).collect()
        for num_partitions in (2, 7)
    )
    assert_same_rows(first_plan, second_plan)
    assert (
        abs(sum(row.size * row.copies for row in first_plan) - first_plan[0].target)
        <= 2
    )
    assert {row.copies for row in first_plan} == {1, 2}
    for size in (1, 4, 30, 90):
        copies = [row.copies for row in first_plan if row.size == size]
        assert sum(copies) / len(copies) == pytest.approx(1.3, abs=0.05)


def test_handles_edge_case_rows_and_weights(spark):
    sources = ["a", None, "unlisted", "negative"]
    rows = [
        (*row, source) for row in EDGE_CASE_DOCUMENTS[:-2] for source in sources
    ] + [(1, "", "blank")]
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        (None, 1.0),
        ("negative", -1.0),
        ("blank", 1.0),
        ("x", None),
    ]
    documents_df = add_conflicting_columns(table(spark, rows, DOCUMENTS_WITH_SOURCE))
    plan_df = plan_mix(documents_df, table(spark, weights, WEIGHTS))

    copies = [
        {"a": 3, None: 1}.get(source, 0) * bool(split_words(text))
        for _, text, source in rows
    ]
    assert_same_rows(
        plan_df.select("doc_id", "source", "size", "copies"),
        [
            (i, source, len(split_words(text)), n)
            for (i, text, source), n in zip(rows, copies)
        ],
    )
    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source"),
        [row for row, n in zip(rows, copies) for _ in range(n)],
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = table(spark, [], DOCUMENTS_WITH_SOURCE)
    plan_df = plan_mix(documents_df, queries.rotating_weights(documents_df))
    assert plan_df.collect() == [] and apply_mix(documents_df, plan_df).collect() == []


def test_weights_rotate_by_code_point_with_null_last(spark):
    sources = ["é", None, "a", "B", "🙂", "\uffff", "a"]
    documents_df = table(spark, zip(sources), "source string")
    assert_same_rows(
        queries.rotating_weights(documents_df),
        [("B", 1), ("a", 2), ("é", 3), ("\uffff", 1), ("🙂", 2), (None, 3)],
    )


def test_query_meets_source_targets_within_tolerance(spark):
    documents = read_sample_rows("documents", "doc_id", "source", "text", scale="sf0.1")
    result = {
        row.doc_id: row
        for row in queries.source_mix(spark, sample_dir("sf0.1")).collect()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source, text in documents:
        row = result[doc_id]
        assert row.size == len(split_words(text)) and row.taken in [
            n * row.size for n in range(4)
        ]
        sizes[source] += row.size
        sampled_sizes[source] += row.taken

    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.005)
    for doc_id, source, _ in documents:
        assert result[doc_id].source_size == sizes[source]
        assert result[doc_id].target == pytest.approx(targets[source], rel=1e-12)
