"""Batch text encoding with the ``tokenizers`` library."""

import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedhouse.llm import arrays
from feedhouse.llm.word_table import WordCache

_WORDS_PER_CALL = 64
# Separates the words batched into one tokenizer call. It almost never occurs in real text.
_SEPARATOR = "\x01"
_TRAILING_PUNCTUATION = ".,;:!?"
_IS_MARK, _IS_CAPITAL, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        _TRAILING_PUNCTUATION,
        string.ascii_uppercase,
        string.ascii_letters,
    )
)


class TextEncoder:
    """Batch equivalent of ``encode(text, add_special_tokens=False)`` without truncation or padding.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words'
    ids. Words are then cached per worker and only cache misses are tokenized, which is several
    times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._divider_id is None:
            return self._encode_each(texts.to_pylist())
        data, offsets = arrays.byte_view(texts)
        data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
        is_word_start = np.append(True, data == ord(" "))
        is_word_start[offsets] = True
        if self._reads_bare_words:
            capitals, punctuation = _find_capitals_and_punctuation(data)
            data[capitals] += ord("a") - ord("A")
            is_word_start[punctuation] = True
        bounds = np.flatnonzero(is_word_start)

        packed, word_offsets = arrays.byte_view(
            self._known.look_up(arrays.strings_from_offsets(data, bounds))
        )
        ids = packed.view(np.uint32)
        return ids, word_offsets[np.searchsorted(bounds, offsets)] // ids.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known(self) -> WordCache:
        return WordCache(self._encode_words, result_bytes=40, memory_bytes=96 << 20)

    @cached_property
    def _divider_id(self) -> int | None:
        """The separator's single token id, or None if words cannot be encoded independently."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(len(token.content.split()) != 1 for token in added_tokens):
            return None
        words = ["In", "the", "year", "2000,", _SEPARATOR, "it's"]
        per_word_ids, offsets = self._encode_each(words)
        for sep in (" ", "\n", "  \n "):
            if not np.array_equal(
                self._encode_each([sep.join(["", *words, ""])])[0], per_word_ids
            ):
                return None
        separator_ids = np.split(per_word_ids, offsets[1:])[words.index(_SEPARATOR)]
        return int(separator_ids[0]) if len(separator_ids) == 1 else None

    @cached_property
    def _reads_bare_words(self) -> bool:
        """Whether "Word," encodes like "word" plus ",", so normalizing can reduce cache misses."""
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if (
                token.content[0] in string.ascii_letters
                or token.content[-1] in _TRAILING_PUNCTUATION
            ):
                return False
        words = [f"{letter}or{letter}" for letter in string.ascii_letters]
        raw = [f"{word}{punct}" for word in words for punct in _TRAILING_PUNCTUATION]
        normalized = [
            f"{word.lower()} {punct}"
            for word in words
            for punct in _TRAILING_PUNCTUATION
        ]
        return np.array_equal(
            self._encode_each(raw)[0], self._encode_each(normalized)[0]
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Return each word's token ids as bytes, batching words to amortize per-call overhead."""
        separator = f" {_SEPARATOR} ".encode()
        chunks = [
            (
                separator.join(words[start : start + _WORDS_PER_CALL]) + separator
            ).decode()
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, _ = self._encode_each(chunks)
        sep_idx = np.flatnonzero(ids == self._divider_id)
        if len(sep_idx) == len(words):
            ids = np.delete(ids, sep_idx)
            offsets = np.append(0, sep_idx - np.arange(len(words)))
        else:
            ids, offsets = self._encode_each([word.decode() for word in words])
        return arrays.strings_from_offsets(ids, offsets)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        offsets = arrays.lengths_to_offsets(list(map(len, id_lists)))
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]),
            offsets,
        )


def _find_capitals_and_punctuation(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of word-initial capitals and of trailing punctuation after a letter.

    Capitals followed by a non-ASCII character are skipped, because a combining accent may compose
    with only one case of the letter.
    """
    spaces = np.flatnonzero(data[2:-2] == ord(" ")) + 2
    capitals = spaces[_IS_CAPITAL.take(data.take(spaces + 1))] + 1
    punctuation = spaces[_IS_MARK.take(data.take(spaces - 1))] - 1
    return (
        capitals[data[capitals + 1] < 0x80],
        punctuation[_IS_LETTER.take(data[punctuation - 1])],
    )
