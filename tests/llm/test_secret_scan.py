"""All keys and passwords in this module are fake test data."""

import hashlib
import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm import queries
from feedhouse.llm.crf import PackedSequences, Field
from feedhouse.llm.secret_examples import inject_secrets
from feedhouse.llm.secret_rules import find_rule_spans
from feedhouse.llm.secret_scan import find_secrets, scan_secrets, train_secret_tagger
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "toKen",
    *':= "🙂',
    "AKIA",
    "ABCD1234",
    "abcdef012345",
]


def find_expected_matches(text, group=2):
    candidates = [
        *(
            (m.span(group), 0, 6)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        ),
        *((m.span(), 1, 20) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((m.span(), 2, 24) for m in re.finditer("[0-9a-f]+", text)),
    ]
    matches = sorted(
        (a, kind, b) for (a, b), kind, min_length in candidates if b - a >= min_length
    )
    return [
        (("assign", "access", "hex")[kind], start, end) for start, kind, end in matches
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_secret_tagger(
        queries.read_table(spark, sample_dir("sf0.01"), "documents")
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 1, 6, 2, 6])
    crf = Field(rng.normal(size=(3, 9)), rng.normal(size=(3, 3)), rng.normal(size=3))
    crf.transitions[0, 2] = crf.beginnings[2] = -np.inf
    features = rng.integers(0, 9, (2, lengths.sum()))

    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(
        crf.emissions[:, features].sum(axis=1).T, lengths.cumsum()[:-1]
    ):
        paths = np.array(list(product(range(3), repeat=len(scores))))
        path_scores = (
            scores[np.arange(len(scores)), paths].sum(axis=1)
            + crf.beginnings[paths[:, 0]]
        )
        path_probs = np.exp(
            path_scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        path_probs /= path_probs.sum()
        best_labels += paths[path_probs.argmax()].tolist()
        marginals += [np.bincount(labels, path_probs) for labels in paths.T]
        for prev_labels, next_labels in pairwise(paths.T):
            np.add.at(transition_counts, (prev_labels, next_labels), path_probs)

    assert crf.decode(features, PackedSequences(lengths)).tolist() == best_labels
    actual_marginals, actual_counts = crf.marginals(features, PackedSequences(lengths))
    assert np.allclose(actual_marginals.T, marginals) and np.allclose(
        actual_counts, transition_counts
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert sorted(find_rule_spans(pa.array([text]))[0]) == sorted(
        find_expected_matches(text)
    )


def test_match_below_min_length_still_consumes_input():
    texts = pa.array(["token: token: abcdefg", "🙂token=abcdef"])
    assert find_rule_spans(texts) == [[], [("assign", 7, 13)]]


def test_held_out_precision_and_recall(tagger):
    rng = random.Random(99)
    held_out = [
        text for (text,) in read_sample_rows("documents", "text", scale="sf0.1")[-1500:]
    ]
    texts, injected_spans = zip(
        *(
            inject_secrets(text, rng)
            for text in held_out
            if not find_expected_matches(text)
        )
    )
    expected = {
        (row, *span) for row, spans in enumerate(injected_spans) for span in spans
    }
    results = find_secrets(pa.array(texts), tagger)
    predicted = {
        (row, *span[1:]) for row, spans in enumerate(results) for span in spans
    }
    assert len(predicted & expected) >= 0.95 * len(expected)
    assert len(predicted & expected) >= 0.95 * len(predicted)


def test_tagger_adds_unseen_key_format_to_rule_spans(tagger):
    key = "zq_" + "".join(
        random.Random(1).choices(string.ascii_letters + string.digits, k=34)
    )
    text = (
        f"{generate_text(30, 1)} {key} {generate_text(30, 2)} token = \"{'0a1b' * 8}\""
    )
    (spans,) = find_secrets(pa.array([text]), tagger)
    assert [span.kind for span in spans] == ["tagged", "assign", "hex"]
    assert text[spans[0].start : spans[0].end] in (key, key[3:])


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = f"{generate_text(200_000, 0)} passwd=hunter22"
    documents_df = add_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCUMENTS[:-1], (10, long_text)])
    )
    result_df = scan_secrets(documents_df, train_secret_tagger(documents_df))
    assert result_df.columns == [*documents_df.columns, "secrets"]
    assert result_df.count() == len(EDGE_CASE_DOCUMENTS)
    assert result_df.filter(
        "doc_id <= 5 AND doc_id > 0 AND size(secrets) != 0"
    ).isEmpty()
    assert result_df.filter("doc_id = 10").first().secrets[-1] == (
        "assign",
        len(long_text) - 8,
        len(long_text),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(table(spark, []), train_secret_tagger(table(spark, []))).collect()
        == []
    )


def test_query_reports_rule_spans_with_few_false_positives(spark):
    result = queries.secret_spans(spark, sample_dir("sf0.1")).collect()
    texts = dict(read_sample_rows("documents", "doc_id", "text", scale="sf0.1"))
    expected, false_positives = [], 0
    for row in result:
        spans = find_expected_matches(texts[row.doc_id], group=0)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        expected.append((row.doc_id, *counts, digest))
        assert set(serialized_spans) <= set(row.spans.split(","))
        false_positives += bool(row.spans and not spans)
    assert_same_rows([row[:-1] for row in result], expected)
    assert len(result) == len(texts) and false_positives <= len(texts) / 1000


def test_query_assignment_span_starts_at_secret_name(spark, tmp_path):
    text = f"🙂 Token = '{'0a1b' * 6}' passwd=short AKIA{'X' * 16}"
    table(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    expected_spans = ["assign:2:35", "hex:11:35", "access:50:70"]
    assert row[:5] == (
        1,
        1,
        1,
        1,
        hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
    )
    assert [
        span for span in row.spans.split(",") if not span.startswith("tagged")
    ] == expected_spans
