import hashlib
from collections import defaultdict

import pytest

from feedhouse.llm import exact_dedup, queries
from feedhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    first_occurrence_indices,
)
from feedhouse.llm.queries_sql import EXACT_COPIES
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    lowercase_ascii,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, sample_dir


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from ((i, keep_id, len(ids), i == keep_id, digest) for i in ids)


def test_hash_collisions_do_not_merge_distinct_contents():
    contents = [b"a", b"b", b"a", b"", b"b", b"ab", b""]
    assert first_occurrence_indices(contents, [15] * 7).tolist() == [
        0,
        1,
        0,
        3,
        1,
        5,
        3,
    ]


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "É"), (21, "é"), (22, "one ")]
    assert_same_rows(
        exact_duplicates(add_conflicting_columns(table(spark, rows))),
        brute_force_dedup(rows),
    )


def test_oversized_buckets_are_repartitioned(spark, monkeypatch):
    bytes_per_level = []
    merge_buckets = exact_dedup._RecursiveBucketMerger._merge_buckets

    def merge_buckets_spy(self, records, total_bytes, depth):
        bytes_per_level.append(total_bytes)
        return merge_buckets(self, records, total_bytes, depth)

    monkeypatch.setattr(
        exact_dedup._RecursiveBucketMerger, "_merge_buckets", merge_buckets_spy
    )
    rows = [
        (i, "The hot text" if i % 3 == 0 else generate_text(5, i % 50))
        for i in range(600)
    ]
    result_df = exact_duplicates(table(spark, rows, parts=24), bucket_bytes=2500)
    assert_same_rows(result_df, brute_force_dedup(rows))
    assert len(bytes_per_level) > 1 and bytes_per_level == sorted(
        bytes_per_level, reverse=True
    )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    rows = [(1, "a"), (2, "A"), (2, "a"), (2, "a"), (2, None), (None, "b")]
    documents_df = add_conflicting_columns(table(spark, rows))
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    normalized_rows = [
        (row.doc_id, lowercase_ascii(row.text)) for row in deduped_df.collect()
    ]
    assert_same_rows(normalized_rows, [(2, "a"), (2, ""), (None, "b")])


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(table(spark, [])).collect() == []


def test_rejects_zero_bucket_bytes(spark):
    with pytest.raises(ValueError):
        exact_duplicates(table(spark, []), bucket_bytes=0)


def test_query_matches_reference_sql(spark):
    input_dir = sample_dir("sf0.01")
    assert_matches_sql(queries.exact_copies(spark, input_dir), EXACT_COPIES, input_dir)
