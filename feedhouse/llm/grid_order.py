"""Task-local step of the epsilon grid order join, which joins two sorted blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedhouse.llm.arrays import list_view
from feedhouse.llm.graph import connected_component_labels

_LEAF_ROWS = 512
# Well above the float32 error of a cosine similarity, so the prefilter has no false negatives.
_PREFILTER_MARGIN = 1e-3


def epsilon_for(threshold: float) -> float:
    """Convert a cosine threshold to a distance between unit vectors, plus a rounding tolerance."""
    return float(np.sqrt(2 - 2 * threshold)) + 1e-6


def matrices_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow and
    underflow when squaring.
    """
    values, offsets = list_view(vectors)
    values, dims = values.to_numpy(), np.diff(offsets)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = values[np.repeat(dims == dim, dims)].astype(float).reshape(-1, dim)
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield indices, np.ldexp(matrix, -exponents)


@dataclass(frozen=True)
class Sequence:
    """Vectors of the same dimension in grid order, with their coordinates on the principal axes."""

    node: np.ndarray
    copies: np.ndarray
    coordinates: np.ndarray
    matrix: np.ndarray
    norms: np.ndarray
    rough_units: np.ndarray

    @classmethod
    def by_length(cls, block: pa.StructArray) -> dict[int, "Sequence"]:
        """Split a block into sequences, keyed by vector dimension."""
        node = block.field("node").to_numpy()
        copies = block.field("copies").to_numpy()
        coordinates = (
            block.field("coordinates").flatten().to_numpy().reshape(len(block), -1)
        )
        sequences = {}
        for idx, matrix in matrices_by_dimension(block.field("vector")):
            norms = np.linalg.norm(matrix, axis=1)
            unit_vectors = (matrix / norms[:, None]).astype(np.float32)
            fields = (
                node[idx],
                copies[idx],
                coordinates[idx],
                matrix,
                norms,
                unit_vectors,
            )
            sequences[matrix.shape[1]] = cls(*fields)
        return sequences


def join_sequences(
    left: Sequence, right: Sequence, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the matched nodes, their degrees and a representative of each one's component.

    Degrees are weighted by ``copies``. ``right`` must be ``left`` itself or sort entirely after it.
    The matching pairs never leave the task.
    """
    nodes = np.union1d(left.node, right.node)
    degrees = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    full_intervals = slice(0, len(left.node)), slice(0, len(right.node))
    for rows, columns in _candidate_interval_pairs(
        left, right, *full_intervals, epsilon_for(threshold)
    ):
        is_candidate = (
            left.rough_units[rows] @ right.rough_units[columns].T
            >= threshold - _PREFILTER_MARGIN
        )
        if left is right:
            is_candidate &= left.node[rows, None] < right.node[columns]
        a = rows.start + np.flatnonzero(is_candidate.any(axis=1))
        if not len(a):
            continue
        b = columns.start + np.flatnonzero(is_candidate.any(axis=0))
        cosines = (
            left.matrix[a] @ right.matrix[b].T / np.outer(left.norms[a], right.norms[b])
        )
        is_match = (cosines >= threshold) & (left.node[a, None] < right.node[b])

        idx_a = np.searchsorted(nodes, left.node[a])
        idx_b = np.searchsorted(nodes, right.node[b])
        degrees[idx_a] += is_match @ right.copies[b]
        degrees[idx_b] += left.copies[a] @ is_match
        i, j = np.nonzero(is_match & (labels[idx_a, None] != labels[idx_b]))
        labels = connected_component_labels(
            len(nodes), labels[idx_a[i]], labels[idx_b[j]]
        )[labels]
    return nodes[degrees > 0], degrees[degrees > 0], nodes[labels[degrees > 0]]


def _candidate_interval_pairs(
    left: Sequence, right: Sequence, rows: slice, columns: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect the longer interval to leaf size, pruning by bounding box distance."""
    if left.node[rows.start] >= right.node[columns.stop - 1]:
        return
    a = left.coordinates[rows]
    b = right.coordinates[columns]
    gaps = np.maximum(
        a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
    ).clip(0)
    if np.linalg.norm(gaps) > epsilon:
        return
    if max(len(a), len(b)) <= _LEAF_ROWS:
        yield rows, columns
    elif len(a) >= len(b):
        for half in _split_interval(rows):
            yield from _candidate_interval_pairs(left, right, half, columns, epsilon)
    else:
        for half in _split_interval(columns):
            yield from _candidate_interval_pairs(left, right, rows, half, epsilon)


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)
