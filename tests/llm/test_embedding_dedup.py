from collections import Counter

import numpy as np
import pytest

from feedhouse.llm import queries
from feedhouse.llm.embedding_dedup import (
    embedding_duplicates,
    candidate_block_pairs,
    assign_blocks_to_tiles,
    principal_axes,
)
from tests.llm.support import (
    find_connected_components,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

VECTORS = "vec_id long, embedding array<double>"


def brute_force_dedup(ids, matrix, threshold=0.9):
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    components = find_connected_components(len(ids), np.argwhere(adjacency).tolist())
    for vec_id, match_count, component in zip(
        ids, adjacency.sum(axis=1).tolist(), components
    ):
        canonical_id = min(ids[member] for member in component)
        yield vec_id, match_count - 1, canonical_id, vec_id == canonical_id


@pytest.mark.parametrize("threshold, block_rows", [(0.9, 700), (0.995, 40)])
def test_clusters_duplicates_and_chains_match_brute_force(spark, threshold, block_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1000, 16)) * 0.9 ** np.arange(16)
    dense_cluster = base[0] + 0.05 * rng.normal(size=(600, 16))
    matrix = np.concatenate(
        [base, dense_cluster, np.tile(base[1], (200, 1)), 7 * base[:50]]
    )
    ids = rng.permutation(len(matrix)).tolist()
    vectors_df = table(spark, zip(ids, matrix.tolist()), VECTORS)
    result_df = embedding_duplicates(vectors_df, threshold, block_rows=block_rows)
    assert_same_rows(result_df, brute_force_dedup(ids, matrix, threshold))


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000001]),
        (4, [1.0, 0.0]),
        (4, [1.0, -0.0]),
        (None, [1e300, 1e-300]),
        (5, [5e-324, 0.0]),
        (None, [0.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert_same_rows(
        embedding_duplicates(add_conflicting_columns(table(spark, rows, VECTORS))),
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 0, 3, True),
            (4, 3, 4, True),
            (4, 3, 4, True),
            (None, 3, 4, False),
            (5, 3, 4, False),
            (None, 0, None, True),
            *[(i, 0, i, True) for i in range(10, 22)],
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(table(spark, [], VECTORS)).collect() == []


def test_distant_blocks_are_never_paired(spark):
    bounding_boxes = [(i, [float(i), 0.0], [i + 0.8, 1.0]) for i in range(300)]
    schema = "block long, low array<double>, high array<double>"
    pairs_df = candidate_block_pairs(table(spark, bounding_boxes, schema), epsilon=0.5)
    assert_same_rows(
        pairs_df, [(i, j) for i in range(300) for j in (i, i + 1) if j < 300]
    )


def test_tile_size_is_bounded_when_all_block_pairs_are_candidates(spark):
    pairs = [(a, b) for a in range(40) for b in range(a, 40)]
    assignments = assign_blocks_to_tiles(
        table(spark, pairs, "a long, b long"), side=4
    ).collect()
    assert sorted((row.block, b) for row in assignments for b in row.partners) == pairs
    assert max(Counter(row.patch for row in assignments).values()) == 8
    assert set(Counter(row.block for row in assignments).values()) == {10}


def test_first_principal_axis_maximizes_variance(spark):
    matrix = np.random.default_rng(0).normal(size=(500, 4)) * [1, 1, 9, 1]
    vectors_df = table(
        spark, [(row,) for row in matrix.tolist()], "vector array<double>"
    )
    assert abs(principal_axes(vectors_df, 2)[2, 0]) > 0.99


def test_query_matches_brute_force(spark):
    ids, vectors = zip(*read_sample_rows("embeddings", "vec_id", "embedding"))
    expected = brute_force_dedup(ids, np.array(vectors))
    assert_same_rows(queries.similar_embeddings(spark, sample_dir("sf0.01")), expected)
