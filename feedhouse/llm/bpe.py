"""Distributed byte-level BPE: encode by shuffling distinct words, decode by a broadcast lookup.

Merging bytes is the expensive part of BPE, and words repeat across a corpus. Each distinct word is
therefore encoded once, and its token ids are joined back to every occurrence.

Word frequencies are heavily skewed, so the join is split in two. A bounded number of the most
frequent words are broadcast. The rest are exploded with their positions and go through a shuffle
join, which then has no hot keys. Each document is shuffled to join their token ids as an
``outline`` column: the frequent-word index at each position, about half the size of the text.
"""

from functools import partial
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_set,
    floor,
    length,
    lit,
    log2,
)

from feedhouse.llm.arrays import (
    byte_view,
    strings_from_offsets,
    lists_from_offsets,
    factorize_strings,
    list_view,
)
from feedhouse.llm.corpus import document_key, sanitize_text, workspace
from feedhouse.llm.tasks import map_batches, map_column, get_column_type
from feedhouse.llm.vocabulary import Vocabulary
from feedhouse.sources.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_BROADCAST_WORD_LENGTH = 64
_INDEX_DTYPE = np.dtype("<i4")


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    broadcast_words: int = 500_000,
    also_decode: bool = False,
) -> DataFrame:
    """Tokenize each full text without special tokens, returning ``doc_id`` and ``ids`` per row.

    ``ids`` is a binary column of little-endian uint32 values, ready for a data loader. At most
    ``broadcast_words`` words of up to 64 bytes are broadcast; this limit does not affect the ids.
    ``also_decode`` adds the output of ``decode`` without a second Python process per task.

    Null or empty text produces empty ``ids``. Rows with a null ``doc_id`` and duplicate rows are
    encoded normally. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    spark = documents.sparkSession
    rules = spark.sparkContext.broadcast(vocabulary)
    texts = documents.select(document_key(), sanitize_text())

    with workspace(spark) as store:
        lexicon = store(_encode_distinct_words(texts, rules))
        is_frequent = _frequent_word_filter(lexicon, broadcast_words)
        top_words = (
            lexicon.filter(is_frequent).toArrow().sort_by([("uses", "descending")])
        )
        frequent = spark.sparkContext.broadcast(
            dict(zip(top_words["word"].to_numpy(), count()))
        )
        frequent_ids = spark.sparkContext.broadcast(top_words["ids"].combine_chunks())

        schema = f"key {get_column_type(texts, 'key')}, position int, word binary"
        rare_words = map_batches(
            texts, partial(_explode_rare_words, rules, frequent), schema
        )
        rare_ids = materialize(
            rare_words.join(lexicon.filter(~is_frequent), "word")
            .groupBy("key")
            .agg(collect_set(array_prepend("ids", col("position"))).alias("rare"))
        )

    schema = f"key {get_column_type(texts, 'key')}, outline binary"
    word_indices = map_batches(
        texts, partial(_encode_word_indices, rules, frequent), schema
    )
    joined = word_indices.join(rare_ids, "key", "left")

    def build_output(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = _reassemble_token_ids(frequent_ids.value, batch)
        decoded = [_join_token_bytes(rules.value, ids)] if also_decode else []
        return [batch["key"].field("doc_id"), ids, *decoded]

    schema = f"doc_id {get_column_type(documents, 'doc_id')}, ids binary"
    return map_batches(
        joined, build_output, f"{schema}, decoded binary" if also_decode else schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The token-to-bytes table is only as large as the vocabulary, so it is broadcast to avoid a
    shuffle. Null or empty ``ids`` decode to empty bytes. An unknown token id raises an error.
    """
    rules = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    ids = coalesce("ids", lit(b""))
    decoded = map_column(
        ids, lambda batch: _join_token_bytes(rules.value, batch), "binary"
    )
    return encoded.withColumn("decoded", decoded)


def _join_token_bytes(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    packed, offsets = byte_view(ids)
    tokens = vocabulary.token_bytes.take(packed.view(TOKEN_ID_DTYPE))
    if tokens.null_count or (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("some ids are cut short or have no token in the vocabulary")
    data, token_offsets = byte_view(tokens)
    return strings_from_offsets(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])


def _encode_distinct_words(texts: DataFrame, rules: Broadcast) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> list[pa.Array]:
        words, _ = rules.value.split(batch["text"])
        return words.value_counts().flatten()

    def encode_words(words: pa.Array) -> list[list[int]]:
        return list(map(rules.value.encode_word, words.to_numpy(zero_copy_only=False)))

    return (
        map_batches(texts.select("text"), count_words, "word binary, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("ids", map_column(col("word"), encode_words, "array<int>"))
    )


def _frequent_word_filter(lexicon: DataFrame, limit: int) -> Column:
    """Build a predicate for up to ``limit`` frequent words, using a histogram to avoid a sort."""
    is_short = length("word") <= _MAX_BROADCAST_WORD_LENGTH
    bucket = floor(log2("uses") * 8)
    histogram = (
        lexicon.filter(is_short)
        .groupBy(bucket)
        .agg(F.max("uses"), F.count("*"))
        .collect()
    )
    for _, max_frequency, num_words in sorted(histogram, reverse=True):
        limit -= num_words
        if limit < 0:
            return is_short & (col("uses") > max_frequency)
    return is_short


def _lookup_word_indices(
    word_to_index: dict[bytes, int], words: pa.Array
) -> np.ndarray:
    """Return each word's index in the frequent-word table, or -1 if it is absent."""
    distinct, inverse = factorize_strings(words)
    return np.fromiter(map(word_to_index.get, distinct, repeat(-1)), _INDEX_DTYPE).take(
        inverse
    )


def _explode_rare_words(
    rules: Broadcast, frequent: Broadcast, batch: pa.RecordBatch
) -> tuple:
    words, offsets = rules.value.split(batch["text"])
    rare_positions = np.flatnonzero(_lookup_word_indices(frequent.value, words) < 0)
    rows = np.searchsorted(offsets, rare_positions, "right") - 1
    return (
        batch["key"].take(rows),
        rare_positions - offsets[rows],
        words.take(rare_positions),
    )


def _encode_word_indices(
    rules: Broadcast, frequent: Broadcast, batch: pa.RecordBatch
) -> tuple:
    """Serialize each text's word indices with byte-stream-split encoding for better compression."""
    words, offsets = rules.value.split(batch["text"])
    index_bytes = (
        _lookup_word_indices(frequent.value, words)
        .view(np.uint8)
        .reshape(-1, _INDEX_DTYPE.itemsize)
    )
    return batch["key"], [
        index_bytes[start:end].T.tobytes() for start, end in pairwise(offsets)
    ]


def _reassemble_token_ids(frequent_ids: pa.Array, batch: pa.RecordBatch) -> pa.Array:
    """Reassemble token ids in word order. Each list in ``rare`` is ``[position, *token_ids]``."""
    data, bounds = byte_view(batch["outline"])
    index_bytes = [
        data[start:end].reshape(_INDEX_DTYPE.itemsize, -1).T
        for start, end in pairwise(bounds)
    ]
    word_indices = np.concatenate(index_bytes).ravel().view(_INDEX_DTYPE)
    offsets = bounds // _INDEX_DTYPE.itemsize

    entries, entry_offsets = list_view(batch["rare"])
    values, bounds = list_view(entries)
    values = values.to_numpy()
    entry_starts = bounds[:-1]
    rare_ids = lists_from_offsets(
        np.delete(values, entry_starts), bounds - np.arange(len(bounds))
    )
    rare_positions = (
        np.repeat(offsets[:-1], np.diff(entry_offsets)) + values[entry_starts]
    )
    word_indices[rare_positions] = len(frequent_ids) + np.arange(len(entries))

    ids_by_word = pa.concat_arrays([frequent_ids, rare_ids.cast(frequent_ids.type)])
    ids, word_offsets = list_view(ids_by_word.take(word_indices))
    return strings_from_offsets(
        ids.to_numpy().astype(TOKEN_ID_DTYPE), word_offsets[offsets]
    )
