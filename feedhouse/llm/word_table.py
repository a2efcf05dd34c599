"""Fixed-size cache for expensive per-word results, backed by flat arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from feedhouse.llm import arrays

# Key layout: the word, zero padding, and a final byte holding the word's length plus one.
_KEY_BYTES = 32
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)


class WordCache:
    """Direct-mapped cache of the bytes ``compute`` returns per word, limited to ``memory_bytes``.

    Keys are compared in full, so results never depend on the cache state. Eviction is
    second-chance: a new word replaces a slot's entry unless that entry was hit since the last
    collision. Words of 32 bytes or more and results larger than ``result_bytes`` are never cached.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], pa.Array],
        result_bytes: int,
        memory_bytes: int,
    ):
        num_slots = max(memory_bytes // (_KEY_BYTES + result_bytes + 3), 1)
        self._compute = compute
        self._keys = np.zeros((num_slots, _KEY_BYTES // 8), np.uint64)
        self._results = np.zeros((num_slots, result_bytes), np.uint8)
        self._sizes = np.zeros(num_slots, np.uint16)
        self._asked_for = np.zeros(num_slots, bool)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's result, calling ``compute`` once with the distinct cache misses."""
        encoded = words.dictionary_encode()
        keys, fits = _encode_keys(encoded.dictionary)
        slots = self._slots_of(keys)
        is_hit = fits & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached = self._recall(slots[hits])
        computed = self._compute(
            encoded.dictionary.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        cacheable = misses[fits[misses]]
        self._remember(slots[cacheable], keys[cacheable], computed.filter(fits[misses]))

        positions = np.empty(len(is_hit), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(is_hit))
        results = pa.concat_arrays([cached, computed.cast(cached.type)])
        return results.take(positions.take(encoded.indices.to_numpy()))

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = arrays.splitmix64(hashes ^ part)
        return (hashes % np.uint64(len(self._keys))).astype(np.int64)

    def _recall(self, slots: np.ndarray) -> pa.Array:
        self._asked_for[slots] = True
        results = self._results.take(slots, axis=0)
        sizes = self._sizes.take(slots)
        valid_mask = np.arange(results.shape[1], dtype=sizes.dtype) < sizes[:, None]
        return arrays.strings_from_offsets(
            results[valid_mask], arrays.lengths_to_offsets(sizes)
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, results: pa.Array) -> None:
        rows, sizes = _leading_bytes(results, self._results.shape[1])
        candidates = np.flatnonzero(sizes <= rows.shape[1])
        unique_slots, first_idx = np.unique(slots[candidates], return_index=True)
        evictable = ~self._asked_for[unique_slots]
        self._asked_for[unique_slots] = False
        target_slots = unique_slots[evictable]
        source_idx = candidates[first_idx[evictable]]
        self._keys[target_slots] = keys[source_idx]
        self._results[target_slots] = rows[source_idx]
        self._sizes[target_slots] = sizes[source_idx]


def _encode_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key as a row of 64-bit integers, and a mask of the words that fit."""
    rows, sizes = _leading_bytes(words, _KEY_BYTES)
    sizes = sizes.clip(max=_KEY_BYTES)
    rows &= _KEY_MASKS.take(sizes, axis=0)
    rows[:, -1] = sizes + 1
    return rows.view(np.uint64), sizes < _KEY_BYTES


def _leading_bytes(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width`` bytes from each string's start, even past its end, and its actual length."""
    data, offsets = arrays.byte_view(strings)
    return sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]], np.diff(
        offsets
    )
