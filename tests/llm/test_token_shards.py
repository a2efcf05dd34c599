import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from feedhouse.llm import queries, simple8b, token_shards
from feedhouse.llm.shard_file import ShardWriter, read_ids
from feedhouse.llm.token_shards import read_token_shards, write_token_shards
from feedhouse.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 1500)), max_size=6)
TEXT_FRAGMENTS = [
    "a",
    "Σ",
    "É",
    "́",
    "'s",
    " ",
    "\n",
    "\t",
    " ",
    "\x01",
    "7",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    return load_encoder_and_reference(request.param)


def load_encoder_and_reference(name=queries.WORD_TOKENIZER):
    path = queries.tokenizer_file(name)
    tokenizer = Tokenizer.from_file(path)
    return (
        TextEncoder(path),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@settings(max_examples=200, deadline=None, database=None)
@given(RUNS)
def test_simple8b_round_trips_any_bit_width_per_block(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, size, np.uint64) for bits, size in runs]
    values = np.concatenate([np.empty(0, np.uint64), *parts])
    words, offsets = simple8b.pack(values)
    assert np.array_equal(simple8b.unpack(words), values)
    for block, (start, end) in enumerate(zip(offsets, offsets[1:])):
        expected = values[block * simple8b.BLOCK_VALUES :][: simple8b.BLOCK_VALUES]
        assert np.array_equal(simple8b.unpack(words[start:end]), expected)


def test_simple8b_pack_matches_known_encoding():
    values = np.array(
        [0] * 120 + [1] * 60 + [1, 2, 3, 2**15 - 1, 2**64 - 2, 5], np.uint64
    )
    assert simple8b.pack(values)[0].tolist() == [
        1 << 60,
        2 << 60 | 2**60 - 1,
        12 << 60 | 1 | 2 << 15 | 3 << 30 | 2**15 - 1 << 45,
        0b1111,
        15 << 60 | 2**60 - 2,
        15 << 60 | 5,
    ]


def test_shard_supports_random_access_only_when_complete(tmp_path):
    ids = np.random.default_rng(0).integers(-100, 50_000, 5000)
    path = tmp_path / "shard"
    writer = ShardWriter(str(path))
    for part in np.array_split(ids, 7):
        writer.append(part)
    assert not path.exists()
    writer.finish()

    for start, count in [
        (0, 5000),
        (1023, 2),
        (1024, 1024),
        (4999, 1),
        (5000, 0),
        (0, 0),
    ]:
        assert np.array_equal(
            read_ids(str(path), start, count), ids[start : start + count]
        )
    with pytest.raises(IndexError):
        read_ids(str(path), 4999, 2)
    path.write_bytes(path.read_bytes()[:-8])
    with pytest.raises(ValueError):
        read_ids(str(path))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


def test_encoder_handles_case_and_punctuation_next_to_accents_and_special_tokens(
    encoders,
):
    encoder, reference_encode = encoders
    words = [
        "J\u030c",
        "I\u0307x,",
        "It'S.",
        "A.",
        "B",
        "<|endoftext|>.",
        "<|ENDOFTEXT|>",
        "a?!",
    ]
    texts = [f"So {first} {second} so" for first in words for second in words] + words
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("token", ["Word", "word", "#end."])
def test_added_token_preserves_case_and_punctuation(tmp_path, token):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    tokenizer.add_special_tokens([token])
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    text = "One Word and one word at the #end. That is all"
    ids, _ = TextEncoder(str(tmp_path / "tokenizer.json")).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_edge_case_documents_form_contiguous_stream_ordered_by_doc_id(spark, tmp_path):
    encoder, reference_encode = load_encoder_and_reference()
    output_dir = tmp_path / "with blank"
    documents = add_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    write_token_shards(documents, encoder, str(output_dir), 1, shard_ids=10)
    rows = read_token_shards(spark, str(output_dir)).orderBy("start").collect()
    doc_tokens = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]

    assert [row.doc_id for row in rows] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        8,
        9,
        2**62,
    ]
    assert [row.start for row in rows] == np.cumsum([0, *map(len, doc_tokens)])[
        :-1
    ].tolist()
    assert_same_rows(
        [(row.doc_id, ids) for row, ids in zip(rows, doc_tokens)],
        [
            (doc_id, [*reference_encode(text), 1])
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )
    shard_tokens = [
        read_ids(str(path)).tolist() for path in sorted(output_dir.glob("*.s8b"))
    ]
    assert sum(shard_tokens, []) == sum(doc_tokens, [])


def test_task_retry_after_write_does_not_duplicate_output(spark, tmp_path, monkeypatch):
    write_range = token_shards._write_range

    def flaky_map_tasks(df, task_fn, schema, original_map_tasks=token_shards.map_tasks):
        def fail_after_first_write(batches):
            yield from task_fn(batches)
            if task_fn.func is write_range and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

        return original_map_tasks(df, fail_after_first_write, schema)

    monkeypatch.setattr(token_shards, "map_tasks", flaky_map_tasks)
    encoder, reference_encode = load_encoder_and_reference()
    rows = [(i, generate_text(20, i)) for i in range(30)]
    write_token_shards(table(spark, rows), encoder, str(tmp_path), 1)
    shard_tokens = [
        read_ids(str(path)).tolist() for path in sorted(tmp_path.glob("*.s8b"))
    ]
    assert sum(shard_tokens, []) == [
        i for _, text in rows for i in (*reference_encode(text), 1)
    ]
    assert read_token_shards(spark, str(tmp_path)).count() == 30


def test_empty_table_round_trips_and_existing_output_raises(spark, tmp_path):
    encoder, _ = load_encoder_and_reference()
    write_token_shards(table(spark, []), encoder, str(tmp_path), 1)
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(table(spark, []), encoder, str(tmp_path), 1)


def test_round_trip_query_matches_reference_tokenizer(spark):
    _, reference_encode = load_encoder_and_reference()
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        ids = np.array([*reference_encode(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(
        queries.token_shard_round_trip(spark, sample_dir("sf0.01")), expected
    )
