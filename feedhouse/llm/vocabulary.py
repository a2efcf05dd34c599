"""Byte-level BPE vocabulary, with pre-tokenization and byte-pair merging."""

import base64
import heapq
import sys
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from feedhouse.llm.arrays import byte_view, code_points, strings_from_offsets

# The pre-tokenization regex that ``Vocabulary.split`` implements, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE merge ranks, which also serve as token ids, and each code point's character class."""

    ranks: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        return cls(ranks, _character_classes())

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table of token bytes, indexed by token id. Unused ids are null."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the ``SPLIT_PATTERN`` matches in all texts and the per-text offsets.

        Matches cover the text without gaps, so only their start positions are needed. Finding them
        with vectorized operations is about ten times faster than running the regex.
        """
        data, offsets = byte_view(texts)
        classes = self._byte_classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True

        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # The last whitespace before a word joins it if it is a space, or else is its own match.
        last_whitespace = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
        )
        leading_space = last_whitespace & (data[:-1] == ord(" "))
        is_start[:-2] |= leading_space
        is_start[1:-1] &= ~leading_space
        whitespace_starts = np.flatnonzero(last_whitespace & ~leading_space)
        while (is_continuation := _is_continuation_byte(data[whitespace_starts])).any():
            whitespace_starts -= is_continuation
        is_start[whitespace_starts] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[data[matches + step] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

        bounds = np.flatnonzero(is_start)
        return strings_from_offsets(data, bounds), np.searchsorted(bounds, offsets)

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        Merge candidates are kept in a heap, so encoding is O(n log n) in the word length.
        """
        get_rank = self.ranks.get
        if (token_id := get_rank(word)) is not None:
            return [token_id]
        size = len(word)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2])) is not None
        ]
        heapq.heapify(heap)

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := get_rank(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start:
                push_candidate(prev_starts[start], start, end)
            if end < size:
                push_candidate(start, end, ends[end])
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self.classes[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii]
        char_idx = np.cumsum(~_is_continuation_byte(non_ascii_bytes)) - 1
        classes[non_ascii] = self.classes[code_points(str(non_ascii_bytes, "utf-8"))][
            char_idx
        ]
        return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


@cache
def _character_classes() -> np.ndarray:
    """Classify code points with tiktoken's regex, as Python and Java use other Unicode versions."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
        )
        classes[code_points(bytes(matcher.encode_ordinary(all_chars)).decode())] = (
            char_class
        )
    return classes
