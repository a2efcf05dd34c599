"""Sets of word shingles, stored as sorted arrays of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedhouse.llm import arrays


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    hashes, word_counts = _hash_words(texts)
    # Zero padding separates consecutive texts and completes the shingle of a short text.
    starts = arrays.lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = hashes
    shingles = padded
    for step in range(1, width):
        shingles = arrays.splitmix64(shingles[:-1]) + padded[step:]
    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        _distinct(shingles[start : start + size]) for start, size in zip(starts, sizes)
    ]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sets."""
    return len(left) + len(right) - len(_distinct(np.concatenate([left, right])))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.byte_view(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = arrays.find_true_runs(in_word, offsets)
    words = arrays.strings_from_offsets(
        data[in_word], arrays.lengths_to_offsets(ends - starts)
    )
    unique_words, word_idx = arrays.factorize_strings(words)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[word_idx], np.diff(np.searchsorted(starts, offsets))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
