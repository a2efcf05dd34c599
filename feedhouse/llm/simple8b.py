"""Simple-8b word-aligned encoding of 64-bit integers.

See Anh and Moffat, "Index compression using 64-bit words" (2010). The top 4 bits of a word select
how many values its 60-bit payload holds. Here selector 0 is an escape for values wider than 60
bits: the escape word holds the value's top 4 bits, and the next word holds the rest.

Values are encoded in word-aligned blocks. Block offsets allow any range to be decoded
independently, and all blocks can be encoded at once with vectorized operations.
"""

import numpy as np

from feedhouse.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0

_WIDEST_SELECTOR = 15
_PAYLOAD_BITS = np.uint64(60)
_OVERFLOW_SENTINEL = 255


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values``, returning the packed words and the block offsets into them."""
    values = values.astype(np.uint64)
    starts, selectors = _choose_selectors(values)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_idx]
        packed = words[word_idx]
        for slot in range(COUNTS[selector]):
            # An oversized value's top bits overlap its selector bits, which are already all set.
            packed |= values[slot:][value_offsets] << np.uint64(slot * WIDTHS[selector])
        words[word_idx] = packed

    single_value_idx = np.flatnonzero(selectors == _WIDEST_SELECTOR)
    overflow_idx = single_value_idx[
        values[starts[single_value_idx]] >> _PAYLOAD_BITS > 0
    ]
    words = np.insert(
        words, overflow_idx, values[starts[overflow_idx]] >> _PAYLOAD_BITS
    )
    block_starts = np.searchsorted(starts, np.arange(0, len(values), BLOCK_VALUES))
    return words, np.append(
        block_starts + np.searchsorted(overflow_idx, block_starts), len(words)
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks into unsigned 64-bit integers."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS.take(selectors))
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_idx]
        packed = words[word_idx]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            values[slot:][value_offsets] = packed >> np.uint64(
                slot * width
            ) & np.uint64(2**width - 1)
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    values[starts[escape_idx]] |= words[escape_idx] << _PAYLOAD_BITS
    return values


def _choose_selectors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, processing one word of every block per step."""
    num_blocks = -(-len(values) // BLOCK_VALUES)
    # The most tightly packed selector that is wide enough for each value.
    min_selectors = np.full(num_blocks * BLOCK_VALUES, _OVERFLOW_SENTINEL, np.uint8)
    min_selectors[: len(values)] = 1
    max_value = int(values.max(initial=0))
    downcast_values = values.astype(np.min_scalar_type(max_value))
    for width in WIDTHS[1:_WIDEST_SELECTOR].tolist():
        if max_value >> width:
            min_selectors[: len(values)] += downcast_values >= 2**width

    best_selectors = np.full((num_blocks, BLOCK_VALUES), _WIDEST_SELECTOR, np.uint8)
    window_max = min_selectors.reshape(best_selectors.shape)
    for selector in range(_WIDEST_SELECTOR - 1, ESCAPE, -1):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(
            window_max[:, :-extra_slots], window_max[:, extra_slots:]
        )
        best_selectors[:, : window_max.shape[1]] -= window_max <= selector
    best_selectors = best_selectors.ravel()

    is_word_start = np.zeros(len(values), bool)
    cursors = np.arange(num_blocks) * BLOCK_VALUES
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(values))]
    starts = np.flatnonzero(is_word_start)
    return starts, best_selectors[starts]
