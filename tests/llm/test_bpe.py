import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from feedhouse.llm import bpe, queries
from feedhouse.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

TEXT_FRAGMENTS = [*"'stveS \n\xa0\x1c1²é🙂.", "re", "ll"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.tokenizer_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_locally(vocabulary, texts):
    words, offsets = vocabulary.split(pa.array(texts, pa.string()))
    ids = list(map(vocabulary.encode_word, words.to_pylist()))
    return [
        [i for word in ids[start:end] for i in word]
        for start, end in zip(offsets, offsets[1:])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_pretokenization_and_merges_match_tiktoken(vocabulary, library, texts):
    assert encode_locally(vocabulary, texts) == list(
        map(library.encode_ordinary, texts)
    )


def test_character_classes_match_tiktoken_across_unicode_planes(vocabulary, library):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, sys.maxunicode, 61)]
    texts = [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    assert encode_locally(vocabulary, texts) == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("broadcast_words", [0, 300, 500_000])
def test_edge_case_rows_round_trip_for_any_broadcast_size(
    spark, vocabulary, library, broadcast_words
):
    encoded_df = bpe.encode(
        add_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS)),
        vocabulary,
        broadcast_words,
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        bpe.decode(encoded_df, vocabulary),
        [
            (i, pack_token_ids(library.encode_ordinary(text)), text.encode())
            for i, text in texts
        ],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, vocabulary):
    decoded_df = bpe.decode(table(spark, [(None,)], "ids binary"), vocabulary)
    assert decoded_df.first().decoded == b""
    with pytest.raises(PythonException):
        bpe.decode(
            table(spark, [(pack_token_ids([60_000]),)], "ids binary"), vocabulary
        ).collect()


def test_query_digests_match_tiktoken(spark, library):
    def build_expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir("sf0.01")),
        [
            build_expected_row(*row)
            for row in read_sample_rows("documents", "doc_id", "text")
        ],
    )
