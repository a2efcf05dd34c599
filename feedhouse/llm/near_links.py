"""Near-duplicate verification: prefilter candidates by sketch, then check exact Jaccard similarity.

Candidates are grouped into *tiles* of bounded size. Each assignment (an element of the ``seats``
column) places a ``node`` on one ``side`` of a ``tile``, with the ``label`` of its current connected
component. Side 0 is compared with side 1, and ``BOTH_SIDES`` with itself. Pairs are materialized
only within a task: a text is shuffled once per tile in which it has a likely match, and only edges
that connect two components are emitted.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from feedhouse.llm import arrays, setsketch
from feedhouse.llm.shingles import intersection_size, build_shingle_sets
from feedhouse.llm.tasks import map_batches

BOTH_SIDES = 2

_PAIR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding settings for near-duplicate detection.

    A pair of similarity s shares no band with probability (1 - s ** band_width) ** bands. With the
    defaults, this false negative rate is 5e-6 at the threshold and 6e-9 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and the other settings positive"
            )

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_width


def find_verified_links(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``left``, ``right``) between labels: a spanning forest of each tile's matches.

    ``candidates`` has each node's ``size``, ``registers`` and ``text``. Each assignment also has
    its tile's LSH ``band``. A pair that shares an earlier band is handled in that band instead.
    """
    assignment = struct("side", "node", "label", "band", "size", "registers")
    tiles = (
        assignments.join(candidates.drop("text"), "node")
        .groupBy("tile")
        .agg(sort_array(collect_list(assignment)).alias("seats"))
    )
    schema = "tile long, node long, label long, partners array<long>"
    prefiltered = map_batches(tiles, partial(_prefilter_candidates, similarity), schema)
    tiles_with_text = (
        prefiltered.join(candidates.select("node", "text"), "node")
        .groupBy("tile")
        .agg(collect_list(struct("node", "label", "partners", "text")).alias("seats"))
    )
    return map_batches(
        tiles_with_text,
        partial(_verify_candidates, similarity),
        "left long, right long",
    )


def _prefilter_candidates(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> tuple:
    """Return the assignments in likely pairs, listing each right node as a partner of the left."""
    assignments, offsets = arrays.list_view(tiles["seats"])
    side, node, label, band, size = (
        assignments.field(name).to_numpy()
        for name in ("side", "node", "label", "band", "size")
    )
    data, _ = arrays.byte_view(assignments.field("registers"))
    registers = data.view(setsketch.REGISTER).reshape(len(assignments), -1)
    tile_idx = arrays.segment_ids(np.diff(offsets))

    left, right = _comparison_pairs(tile_idx, side, offsets)
    size_ratio = np.minimum(size[left], size[right]) / np.maximum(
        size[left], size[right]
    )
    is_eligible = (label[left] != label[right]) & (size_ratio >= similarity.threshold)
    left = left[is_eligible]
    right = right[is_eligible]

    band_values = registers.view(f"V{similarity.band_width * registers.itemsize}")
    band_codes = np.unique(band_values, return_inverse=True)[1].reshape(
        len(assignments), -1
    )
    is_likely_match = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        a = left[start:][:_PAIR_BATCH_SIZE]
        b = right[start:][:_PAIR_BATCH_SIZE]
        pair_idx = np.flatnonzero(
            (band_codes[a] == band_codes[b]).argmax(axis=1) >= band[a]
        )
        a, b = a[pair_idx], b[pair_idx]
        estimator = setsketch.JointEstimator(
            registers[a], registers[b], size[a], size[b]
        )
        is_likely_match[start + pair_idx] = estimator.may_reach(similarity.threshold)
    left = left[is_likely_match]
    right = right[is_likely_match]

    matched_idx = np.union1d(left, right)
    partners = arrays.lists_from_offsets(
        node[right], np.append(np.searchsorted(left, matched_idx), len(left))
    )
    return (
        tiles["tile"].take(tile_idx[matched_idx]),
        node[matched_idx],
        label[matched_idx],
        partners,
    )


def _comparison_pairs(
    tile_idx: np.ndarray, side: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return the index pairs to compare. Each tile's assignments must be sorted by side."""
    end = offsets[1:][tile_idx]
    side_1_start = (
        end - np.bincount(tile_idx[side == 1], minlength=len(offsets))[tile_idx]
    )
    start = np.select(
        [side == BOTH_SIDES, side == 0],
        [np.arange(len(tile_idx)) + 1, side_1_start],
        end,
    )
    return arrays.segment_ids(end - start), arrays.concat_ranges(start, end - start)


def _verify_candidates(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> tuple[list[int], list[int]]:
    """Check exact Jaccard similarity with integer arithmetic, skipping already connected pairs."""
    threshold = Fraction(str(similarity.threshold))
    assignments, offsets = arrays.list_view(tiles["seats"])
    shingle_sets = build_shingle_sets(
        assignments.field("text"), similarity.shingle_words
    )
    nodes, labels = (
        assignments.field(name).to_numpy().tolist() for name in ("node", "label")
    )
    partners = assignments.field("partners").to_numpy(zero_copy_only=False)
    left_labels, right_labels = [], []
    for start, end in pairwise(offsets):
        index_by_node = {nodes[i]: i for i in range(start, end)}
        parents = {label: label for label in labels[start:end]}
        for a in range(start, end):
            for b in map(index_by_node.get, partners[a].tolist()):
                root_a = _find_root(parents, labels[a])
                root_b = _find_root(parents, labels[b])
                if root_a == root_b:
                    continue
                intersection = intersection_size(shingle_sets[a], shingle_sets[b])
                union = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection
                if intersection * threshold.denominator >= union * threshold.numerator:
                    parents[root_a] = root_b
                    left_labels.append(labels[a])
                    right_labels.append(labels[b])
    return left_labels, right_labels


def _find_root(parents: dict[int, int], label: int) -> int:
    while parents[label] != label:
        parents[label] = parents[parents[label]]
        label = parents[label]
    return label
