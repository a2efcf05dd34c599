import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedhouse.llm import queries, setsketch
from feedhouse.llm.corpus import workspace
from feedhouse.llm.graph import with_components
from feedhouse.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir


def brute_force_dedup(rows, width=5):
    def get_shingles(text):
        words = support.split_words(support.lowercase_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, support.find_connected_components(len(rows), edges)
    ):
        canonical_id = support.get_min_id(rows[member][0] for member in component)
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def generate_random_hashes(size, seed):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    a = generate_random_hashes(3, 1)
    b = generate_random_hashes(5000, 2)
    left, right, empty = setsketch.compute_sketches([a, b, a[:0]], 240)
    assert not empty.any()
    assert np.array_equal(
        setsketch.merge(left, right),
        setsketch.compute_sketches([np.append(a, b)], 240)[0],
    )


@pytest.mark.parametrize(
    "shared, only_left, only_right", [(8, 1, 1), (800, 200, 0), (300, 300, 400)]
)
def test_joint_estimator_is_unbiased_and_keeps_true_matches(
    shared, only_left, only_right
):
    unions = [
        generate_random_hashes(shared + only_left + only_right, seed)
        for seed in range(400)
    ]
    left = setsketch.compute_sketches(
        [hashes[: shared + only_left] for hashes in unions], 240
    )
    right = setsketch.compute_sketches([hashes[only_left:] for hashes in unions], 240)
    sizes = (np.full(400, shared + exclusive) for exclusive in (only_left, only_right))
    estimator = setsketch.JointEstimator(left, right, *sizes)
    jaccard = shared / len(unions[0])

    assert estimator.most_likely().mean() == pytest.approx(jaccard, abs=0.01)
    assert estimator.most_likely().std() <= 1.1 * (jaccard * (1 - jaccard) / 240) ** 0.5
    assert (estimator.may_reach(0.8) == (jaccard >= 0.8)).all()


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = generate_text(104, "edge").split()
    at_threshold = [(20, " ".join(words)), (21, " ".join(words[:84]).upper())]
    off_threshold = [
        (22, " ".join(words[-83:])),
        (23, apply_random_edits(EDGE_CASE_DOCUMENTS[-2][1], 50, 1)),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *at_threshold, *off_threshold]
    expected = list(brute_force_dedup(rows))
    assert [row[2] for row in expected[-4:]] == [20, 20, 22, 8]
    assert_same_rows(
        near_duplicates(add_conflicting_columns(table(spark, rows))), expected
    )


def test_sparse_cluster_split_across_tiles_loses_no_edges(spark):
    base_text = generate_text(100, "crowd")
    texts = [apply_random_edits(base_text, 1 + seed % 4, seed) for seed in range(150)]
    texts += [
        apply_random_edits(text, 1, 1000 + seed) for seed, text in enumerate(texts[::2])
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicates(table(spark, rows), block_bytes=30_000), brute_force_dedup(rows)
    )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(200, "twin")
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 0)),
        (None, text),
        (5, None),
        (6, None),
    ]
    documents_df = add_conflicting_columns(table(spark, rows))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(3, text), (5, None), (6, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(table(spark, [])).collect() == []


def test_finds_chain_and_star_components_across_partitions(spark):
    edges = [(i, i + 1) for i in range(499)] + [(i, 500) for i in range(501, 1000)]
    edges_df = table(spark, edges, "a long, b long", parts=8)
    with workspace(spark) as store:
        components_df = with_components(
            spark.range(1001).toDF("node"), edges_df, store, links_per_task=150
        )
        summary_df = (
            components_df.groupBy("component")
            .agg(F.min("node"), count("*"))
            .drop("component")
        )
        assert_same_rows(summary_df, [(0, 500), (500, 500), (1000, 1)])


def test_query_matches_brute_force(spark):
    expected = brute_force_dedup(
        read_sample_rows("documents", "doc_id", "text"), width=4
    )
    assert_same_rows(queries.near_copies(spark, sample_dir("sf0.01")), expected)
