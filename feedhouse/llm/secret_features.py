"""Tokenization and feature extraction for the secret tagger.

A token is an alphanumeric run, so a key such as ``sk-live-...`` spans several tokens. Each line is
one sequence. Features cover a token's shape, the surrounding words and punctuation, and how closely
its document resembles configuration or data rather than prose.
"""

import string
from dataclasses import dataclass

import numpy as np

from feedhouse.llm.arrays import code_points, lengths_to_offsets, segment_ids
from feedhouse.llm.crf import PackedSequences

TEMPLATES = 12
TEMPLATE_SIZE = 1 << 16

# Character classes are bit flags: the low byte for token characters, the high byte for separators.
_DIGIT, _HEX_LOWER, _LOWER, _HEX_UPPER, _UPPER, _FOREIGN = (
    1 << bit for bit in range(6)
)
_LINE_BREAK, _BLANK, _ASSIGN, _QUOTE, _DASH, _SLASH, _DOT, _SYMBOL = (
    1 << bit for bit in range(8)
)
_GAP_CHARACTERS = {
    "\n\r": _LINE_BREAK,
    " \t": _BLANK,
    "=:": _ASSIGN,
    "\"'`": _QUOTE,
    "-_": _DASH,
    "+/": _SLASH,
    ".": _DOT,
}
_MAX_CLASSIFIED_CODE_POINT = ord("ぁ")
_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 12, 15, 19, 23, 31, 39, 63], np.arange(65)
)


def _character_classes() -> np.ndarray:
    is_alnum = [chr(point).isalnum() for point in range(_MAX_CLASSIFIED_CODE_POINT + 1)]
    classes = np.where(is_alnum, _FOREIGN, _SYMBOL << 8).astype(np.uint16)
    classes[code_points(string.digits)] = _DIGIT
    classes[code_points(string.ascii_lowercase)] = [_HEX_LOWER] * 6 + [_LOWER] * 20
    classes[code_points(string.ascii_uppercase)] = [_HEX_UPPER] * 6 + [_UPPER] * 20
    for characters, flag in _GAP_CHARACTERS.items():
        classes[code_points(characters)] = flag << 8
    return classes


_CLASSES = _character_classes()


@dataclass(frozen=True)
class Tokens:
    """A batch of tokens, with each token's text index, span in that text and template features."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    begins_line: np.ndarray

    def lines(self) -> PackedSequences:
        """Return the sequences to tag, one per line."""
        return PackedSequences(
            np.diff(np.flatnonzero(np.append(self.begins_line, True)))
        )


def extract_token_features(texts: list[str]) -> Tokens:
    """Tokenize texts and extract features. A token's features depend only on its own text."""
    points = code_points("\n".join(["", *texts, ""]))
    text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
    classes = _CLASSES.take(points, mode="clip")
    in_token = classes < 256
    start, end = (
        (np.flatnonzero(in_token[1:] != in_token[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_idx = segment_ids(np.diff(np.searchsorted(start, text_starts)))

    class_flags = np.bitwise_or.reduceat(classes, start)
    gap_after = class_flags >> 8
    gap_after[gap_after & _LINE_BREAK > 0] = _LINE_BREAK
    gap_before = np.roll(gap_after, 1)
    begins_line = gap_before == _LINE_BREAK
    ends_line = gap_after == _LINE_BREAK

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~begins_line

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1) * ~ends_line

    length_bucket = _LENGTH_BUCKETS.take(end - start, mode="clip").astype(np.uint16)
    shape = (class_flags & 0xFF) << 4 | length_bucket
    word_hash = _word_hashes(points, start, end)
    is_assigned = gap_before & _ASSIGN > 0
    doc_type = 4 * _marked_fraction_bucket(
        text_idx, is_assigned
    ) + _marked_fraction_bucket(text_idx, class_flags & _DIGIT > 0)
    templates = [
        shape,
        _class_transition_rate(classes, start, end) << 4 | length_bucket,
        gap_before,
        gap_after,
        word_hash,
        lag(word_hash),
        lag(lag(word_hash)),
        lead(word_hash),
        lag(word_hash) * is_assigned,
        lag(shape) << 1 | (gap_before & _BLANK > 0),
        lead(shape) << 1 | (gap_after & _BLANK > 0),
        doc_type << 6 | class_flags & 0xFF,
    ]
    features = np.add(
        np.stack(templates), np.arange(TEMPLATES)[:, None] * TEMPLATE_SIZE
    )
    return Tokens(
        text_idx,
        start - text_starts[text_idx],
        end - text_starts[text_idx],
        features,
        begins_line,
    )


def _word_hashes(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a case-insensitive 16-bit hash of each word's length, prefix and last character."""
    last = end - 1
    hashes = (end - start).astype(np.uint32)
    for position in (
        start,
        *(np.minimum(start + step, last) for step in (1, 2, 3)),
        last,
    ):
        hashes = (hashes + (points.take(position) | 0x20)) * np.uint32(0x9E3779B1)
    return (hashes >> 16).astype(np.uint16)


def _class_transition_rate(
    classes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return each token's digit and uppercase transitions per character, quantized to eighths."""
    is_digit = classes == _DIGIT
    is_upper = classes & (_HEX_UPPER | _UPPER) > 0
    in_token = (classes[1:] | classes[:-1]) < 256
    transitions = np.flatnonzero(
        in_token & ((is_digit[1:] != is_digit[:-1]) | (is_upper[1:] != is_upper[:-1]))
    )
    counts = np.bincount(
        np.searchsorted(end, transitions, "right"), minlength=len(start)
    )
    return (8 * counts / (end - start)).astype(np.uint16)


def _marked_fraction_bucket(text_idx: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """For each token, bucket the fraction of marked tokens in its text from 0 (low) to 3 (high)."""
    token_counts = np.bincount(text_idx)
    fractions = np.bincount(
        text_idx[is_marked], minlength=len(token_counts)
    ) / np.maximum(token_counts, 1)
    return np.searchsorted([0.01, 0.05, 0.2], fractions).astype(np.uint16)[text_idx]
