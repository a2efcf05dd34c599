"""Compare the compressed size of text windows under two zstandard dictionaries.

A window is one lowercased word, or a chunk of a very long word. Toxic content is often just a few
words in a long, otherwise ordinary text. With longer windows, the few bytes saved on those words
would be lost in the noise between the two dictionaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from feedhouse.llm import arrays
from feedhouse.llm.word_table import WordCache

WINDOW_BYTES = 32

# Padding both ends makes even a short word long enough for a match to save bytes, and favours
# matches that start or end on a word boundary.
_FRAME = b"   %b..."
_WINDOWS_PER_SAMPLE = 16
_MIN_SAMPLES = 16
_LETTER_BYTES = np.array(
    [chr(value).isalnum() or value >= 0x80 for value in range(256)]
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}\p{So}]"


def extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into windows, returning all windows in order and the per-text offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = arrays.byte_view(normalized)
    in_word = _LETTER_BYTES.take(data)
    starts, ends = arrays.find_true_runs(in_word, offsets)
    word_bounds = arrays.lengths_to_offsets(ends - starts)

    long_words = np.flatnonzero(ends - starts > WINDOW_BYTES)
    num_splits = (ends - starts - 1)[long_words] // WINDOW_BYTES
    split_words = np.repeat(long_words, num_splits)
    inner_bounds = word_bounds[split_words] + WINDOW_BYTES * arrays.concat_ranges(
        np.ones_like(num_splits), num_splits
    )
    bounds = np.insert(word_bounds, split_words + 1, inner_bounds)
    text_bounds = word_bounds[np.searchsorted(starts, offsets)]
    return arrays.strings_from_offsets(data[in_word], bounds), np.searchsorted(
        bounds, text_bounds
    )


def train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a dictionary large enough to hold all ``windows``. Empty input returns empty bytes."""
    padded = [_FRAME % window for window in windows]
    samples = [
        b"".join(padded[start : start + _WINDOWS_PER_SAMPLE])
        for start in range(0, len(padded), _WINDOWS_PER_SAMPLE)
    ]
    if not samples:
        return b""
    dict_size = sum(map(len, samples)) + 1024
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size,
        samples,
        k=256,
        d=8,
        f=20,
        split_point=1.0,
        accel=1,
        level=3,
        dict_id=1,
    ).as_bytes()


@dataclass(frozen=True, eq=False)
class DictionaryPair:
    """Two compression dictionaries, one trained on toxic text and one on ordinary text."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and the per-text offsets.

        Savings are relative to the ordinary dictionary and clamped at zero.
        """
        windows, offsets = extract_windows(texts)
        return arrays.byte_view(self._known.look_up(windows))[0], offsets

    def __reduce__(self) -> tuple:
        """Pickle only the dictionaries; each process creates its own compressors."""
        return DictionaryPair, (self.toxic, self.ordinary)

    @cached_property
    def _known(self) -> WordCache:
        compress_toxic = _compressor(self.toxic)
        compress_ordinary = _compressor(self.ordinary)
        overhead = len(compress_toxic(b"a")) - 1

        def count_saved_bytes(window: bytes) -> int:
            padded = _FRAME % window
            toxic_size = len(compress_toxic(padded))
            # The ordinary dictionary cannot do worse than no compression, so skip it.
            if toxic_size >= len(padded) + overhead:
                return 0
            return max(len(compress_ordinary(padded)) - toxic_size, 0)

        def encode_savings(windows: list[bytes]) -> pa.Array:
            savings = np.fromiter(
                map(count_saved_bytes, windows), np.uint8, len(windows)
            )
            return arrays.strings_from_offsets(savings, np.arange(len(windows) + 1))

        return WordCache(encode_savings, result_bytes=1, memory_bytes=32 << 20)


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor with minimal framing that searches the full dictionary for long matches."""
    window_log = max(len(dictionary).bit_length() + 1, 12)
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=window_log,
        chain_log=window_log,
        hash_log=window_log - 2,
        search_log=6,
        min_match=6,
        target_length=64,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=params).compress
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    dict_data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dict_data, compression_params=params
    ).compress
