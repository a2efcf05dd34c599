"""Token shard file format: Simple-8b blocks with an offset index for random access.

The file consists of little-endian 64-bit words::

    blocks | index (word offset of each block, then of the index itself) | token count | MAGIC
"""

import re
import uuid

import numpy as np
import pyarrow.fs

from feedhouse.llm import simple8b
from feedhouse.llm.simple8b import BLOCK_VALUES

MAGIC = b"SIMPLE8B"

_WORD = np.dtype("<u8")


class ShardWriter:
    """Streams token IDs to a temporary file, renamed to the shard path only once complete."""

    def __init__(self, uri: str):
        self.uri = uri
        self.size = 0
        self._files, self._path = _resolve_filesystem(uri)
        directory, _, name = self._path.rpartition("/")
        self._draft = f"{directory}/_{name}.{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._draft)
        self._offsets = [0]
        self._pending = np.empty(0, np.uint64)

    def append(self, ids: np.ndarray) -> None:
        """Append token IDs, buffering any that do not yet fill a block."""
        self.size += len(ids)
        pending = np.concatenate(
            [self._pending, ids], dtype=np.uint64, casting="unsafe"
        )
        aligned_length = len(pending) - len(pending) % BLOCK_VALUES
        self._write_blocks(pending[:aligned_length])
        self._pending = pending[aligned_length:]

    def finish(self) -> None:
        """Flush the last block, write the footer and move the file to its final path."""
        self._write_blocks(self._pending)
        self._stream.write(
            np.array([*self._offsets, self.size], _WORD).tobytes() + MAGIC
        )
        self._stream.close()
        self._files.move(self._draft, self._path)

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, offsets = simple8b.pack(ids)
        self._stream.write(words.astype(_WORD, copy=False).tobytes())
        self._offsets.extend((self._offsets[-1] + offsets[1:]).tolist())


def read_ids(uri: str, start: int = 0, count: int | None = None) -> np.ndarray:
    """Read ``count`` token IDs (default: all) from ``start``, fetching only the blocks needed."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as shard:

        def read_words(offset: int, num_words: int) -> np.ndarray:
            data = shard.read_at(num_words * _WORD.itemsize, offset * _WORD.itemsize)
            return np.frombuffer(data, _WORD)

        footer_offset = shard.size() // _WORD.itemsize - 2
        if (
            footer_offset < 1
            or (footer := read_words(footer_offset, 2))[1].tobytes() != MAGIC
        ):
            raise ValueError(f"{uri} is not a complete token shard")
        size = int(footer[0])
        end = size if count is None else start + count
        if not 0 <= start <= end <= size:
            raise IndexError(f"{uri} has {size} ids, not those from {start} to {end}")

        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        index_offset = footer_offset - _count_blocks(size) - 1
        offsets = read_words(
            index_offset + first_block, _count_blocks(end) - first_block + 1
        ).tolist()
        ids = simple8b.unpack(read_words(offsets[0], offsets[-1] - offsets[0]))
    return ids[offset_in_block:][: end - start].view(np.int64)


def _count_blocks(num_ids: int) -> int:
    return -(-num_ids // BLOCK_VALUES)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
