"""SetSketch construction and Jaccard similarity estimation.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021). Every element
generates an exponentially distributed value for each register. A register stores the minimum,
quantized on a logarithmic scale so that it needs only 16 bits.
"""

from collections.abc import Sequence

import numpy as np

from feedhouse.llm.arrays import segment_ids, splitmix64

# The paper's base b and rate a for 16-bit registers, suitable for sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_STREAM_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_POINTS_PER_BATCH = 1 << 15
_SETS_PER_BATCH = 64


def compute_sketches(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit elements. An empty set yields all zeros."""
    minima = np.concatenate(
        [
            _compute_register_minima(
                sets[start : start + _SETS_PER_BATCH], num_registers
            )
            for start in range(0, len(sets), _SETS_PER_BATCH)
        ]
    )
    quantized = np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE))
    return quantized.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


class JointEstimator:
    """Vectorized maximum-likelihood Jaccard estimator for pairs of sets of known cardinality.

    It counts greater and smaller registers as well as equal ones, which gives lower variance than
    MinHash's fraction of equal registers. The formulas assume a base near 1.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._registers = left.shape[1]
        self._ahead = (left > right).sum(axis=1, dtype=np.uint16).astype(float)
        self._behind = (left < right).sum(axis=1, dtype=np.uint16).astype(float)
        self._equal = self._registers - self._ahead - self._behind
        self._left_share = left_size / (left_size + right_size)
        self._right_share = 1 - self._left_share

    def most_likely(self) -> np.ndarray:
        """Return the maximum-likelihood similarity estimate for each pair."""
        u, v = self._left_share, self._right_share
        left = u * u * (self._equal + self._behind)
        right = v * v * (self._equal + self._ahead)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._ahead * self._behind * (u * v) ** 2
        )
        return (left + right - root) / (2 * self._registers * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given each pair's registers."""
        u, v = self._left_share, self._right_share
        outcomes = (
            (self._ahead, u - v * similarity),
            (self._behind, v - u * similarity),
            (self._equal, similarity),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)

    def may_reach(self, threshold: float, sigmas: float = 5.0) -> np.ndarray:
        """Return whether each pair's similarity could meet ``threshold``.

        False where a likelihood-ratio test puts it over ``sigmas`` standard deviations below.
        """
        estimate = self.most_likely()
        deviance = 2 * (self.log_likelihood(estimate) - self.log_likelihood(threshold))
        return (estimate >= threshold) | (deviance <= sigmas**2)


def _compute_register_minima(
    sets: Sequence[np.ndarray], num_registers: int
) -> np.ndarray:
    """Compute the minimum value of each register for each set.

    Each element assigns ascending, exponentially spaced points to random registers and stops once
    they exceed all of its set's minima. A large set therefore costs little more than one point per
    element, regardless of the number of registers.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    set_idx = segment_ids([len(elements) for elements in sets])
    seeds = splitmix64(np.concatenate(sets))
    last_points = np.zeros(len(seeds))
    while len(seeds):
        steps = min(max(_POINTS_PER_BATCH // len(seeds), 1), num_registers)
        states = (
            seeds
            + _STREAM_INCREMENT * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
        )
        random_bits = splitmix64(states)
        points = -np.log(
            ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        )
        points[0] += last_points
        for step in range(1, steps):
            points[step] += points[step - 1]
        register_idx = (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (register_idx + set_idx * num_registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        seeds = states[-1][active]
        last_points = points[-1][active]
        set_idx = set_idx[active]
    return minima
