"""The abusive words here are invented for the tests."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm import queries
from feedhouse.llm.compression_distance import (
    WINDOW_BYTES,
    DictionaryPair,
    train_dictionary,
    extract_windows,
)
from feedhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

INSULTS = ["grizzwart", "snyvx", "twerzy", "vrothskrit"]
LABELS = "doc_id long, toxic int"


def generate_toxic_text(num_words, seed):
    return " ".join(
        [generate_text(num_words, seed), *random.Random(seed).sample(INSULTS, 2)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(60, i) if i % 5 == 0 else generate_text(60, i))
        for i in range(100, 700)
    ]
    labels = [(i, int(i % 5 == 0)) for i, _ in rows]
    edge_case_labels = [
        (None, 1),
        (101, None),
        (100, 0),
        (102, 0),
        (10**6, 1),
        (1, 0),
        (5, 0),
        (9, 0),
    ]
    documents = add_conflicting_columns(table(spark, [*rows, *EDGE_CASE_DOCUMENTS]))
    return train_toxicity_model(
        documents,
        add_conflicting_columns(table(spark, labels + edge_case_labels, LABELS)),
    )


def test_windows_cover_every_word_in_lower_case():
    windows, offsets = extract_windows(
        pa.array(["“Étoile”, x1!", "", "a" * 64 + "b c"])
    )
    assert windows.to_pylist() == [
        "étoile".encode(),
        b"x1",
        b"a" * 32,
        b"a" * 32,
        b"b",
        b"c",
    ]
    assert offsets.tolist() == [0, 2, 2, 6]


def test_only_toxic_words_and_variants_compress_better_with_toxic_dictionary():
    benign_words = sorted(set(generate_text(3000, 0).encode().split()))
    toxic_words = [word.encode() for word in INSULTS]
    pair = DictionaryPair(train_dictionary(toxic_words), train_dictionary(benign_words))
    savings, _ = pair.savings(
        pa.array([f"SNYVX grizzwarts unknown {generate_text(50, 1)}"])
    )
    assert savings[:2].min() >= 3 and not savings[2:].any()


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.binary(min_size=1, max_size=WINDOW_BYTES), unique=True))
def test_train_dictionary_accepts_small_or_empty_input(windows):
    dictionary = train_dictionary(windows)
    assert (
        not DictionaryPair(dictionary, dictionary)
        .savings(pa.array(["any text"]))[0]
        .any()
    )


def test_keeps_edge_case_documents_and_drops_document_with_toxic_suffix(spark, model):
    documents = add_conflicting_columns(
        table(spark, [*EDGE_CASE_DOCUMENTS, (10, generate_toxic_text(50_000, 1))])
    )
    scored_df = score_toxicity(documents, model)
    assert scored_df.columns == [*documents.columns, "score"]
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(i, 1) for i in range(200)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, labels):
    documents = table(
        spark,
        [*EDGE_CASE_DOCUMENTS, *((i, generate_text(50, i)) for i in range(20, 200))],
    )
    degenerate_model = train_toxicity_model(documents, table(spark, labels, LABELS))
    assert drop_toxic(documents, degenerate_model).count() == documents.count()


def test_empty_table_returns_no_scores(spark):
    degenerate_model = train_toxicity_model(
        table(spark, []), table(spark, [(1, 1)], LABELS)
    )
    assert score_toxicity(table(spark, []), degenerate_model).collect() == []


def test_query_meets_holdout_precision_and_recall_thresholds(spark):
    result = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)

    labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    outcomes = [
        (r.predicted, labels[r.doc_id])
        for r in result
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
