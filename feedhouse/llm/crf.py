"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Each token has one feature per template, represented as an index into a shared weight table.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedhouse.llm.arrays import lengths_to_offsets, segment_ids


class PackedSequences:
    """Sequences packed in time-major order: all first tokens, then all second tokens, and so on.

    Sequences are sorted longest first, so those active at each step are a prefix of the previous
    step.
    """

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        sequence_ids = segment_ids(lengths)
        step = np.arange(len(sequence_ids)) - lengths_to_offsets(lengths)[sequence_ids]
        step_offsets = lengths_to_offsets(np.bincount(step))
        self.place_of_token = step_offsets[step] + rank[sequence_ids]
        self.token_at_place = np.empty_like(self.place_of_token)
        self.token_at_place[self.place_of_token] = np.arange(len(sequence_ids))
        step_ranges = list(pairwise(step_offsets.tolist()))
        self.first = slice(*step_ranges[0]) if step_ranges else slice(0, 0)
        # The (previous, current) slices of packed positions for each transition between steps.
        self.moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(step_ranges)
        ]


@dataclass(frozen=True, eq=False)
class Field:
    """A CRF with emission (tag by feature), transition (tag by next tag) and start weights.

    A weight of negative infinity forbids that transition or start tag.
    """

    emissions: np.ndarray
    transitions: np.ndarray
    beginnings: np.ndarray

    def decode(self, features: np.ndarray, packed: PackedSequences) -> np.ndarray:
        """Return the most likely tag path for each sequence using Viterbi decoding."""
        scores = self._scores(features).take(packed.token_at_place, axis=1)
        scores[:, packed.first] += self.beginnings[:, None]
        for prev, curr in packed.moves:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            # Only relative scores matter. Subtract the max to keep precision on long sequences.
            scores[:, curr] -= scores[:, curr].max(axis=0)
        tags = scores.argmax(axis=0)
        for prev, curr in reversed(packed.moves):
            tags[prev] = (
                scores[:, prev] + self.transitions.take(tags[curr], 1)
            ).argmax(axis=0)
        return tags[packed.place_of_token]

    def marginals(
        self, features: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token tag marginals and expected transition counts using forward-backward."""
        potentials = (
            self._scores(features).take(packed.token_at_place, axis=1).astype(float)
        )
        potentials[:, packed.first] += self.beginnings[:, None]
        potentials = np.exp(potentials - potentials.max(axis=0))
        exp_transitions = np.exp(self.transitions.astype(float))

        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev, curr in packed.moves:
            forward[:, curr] *= exp_transitions.T @ forward[:, prev]
            forward[:, curr] /= forward[:, curr].sum(axis=0)
        expected_counts = np.zeros_like(exp_transitions)
        for prev, curr in reversed(packed.moves):
            weighted_backward = potentials[:, curr] * backward[:, curr]
            message = exp_transitions @ weighted_backward
            totals = (forward[:, prev] * message).sum(axis=0)
            expected_counts += exp_transitions * (
                forward[:, prev] @ (weighted_backward / totals).T
            )
            backward[:, prev] = message / message.sum(axis=0)
        joint = forward * backward
        return (joint / joint.sum(axis=0)).take(
            packed.place_of_token, axis=1
        ), expected_counts

    def trained(
        self,
        features: np.ndarray,
        packed: PackedSequences,
        tags: np.ndarray,
        epochs: int = 40,
        penalty: float = 0.5,
    ) -> "Field":
        """Return a new CRF trained with RMSProp to maximize log-likelihood with an L2 ``penalty``."""
        feature_ids, remapped = np.unique(features, return_inverse=True)
        remapped = remapped.reshape(features.shape)
        crf = Field(
            self.emissions.take(feature_ids, axis=1),
            self.transitions.copy(),
            self.beginnings,
        )
        allowed = np.isfinite(crf.transitions)
        one_hot_tags = np.arange(len(allowed))[:, None] == tags
        packed_tags = tags[packed.token_at_place]
        true_counts = np.zeros(allowed.shape)
        for prev, curr in packed.moves:
            np.add.at(true_counts, (packed_tags[prev], packed_tags[curr]), 1)

        emission_optimizer = _RmsProp()
        transition_optimizer = _RmsProp()
        for _ in range(epochs):
            tag_probs, expected_counts = crf.marginals(remapped, packed)
            gradient = [
                sum(
                    np.bincount(template, error, len(feature_ids))
                    for template in remapped
                )
                for error in one_hot_tags - tag_probs
            ]
            crf.emissions[:] += emission_optimizer.step(
                gradient - penalty * crf.emissions
            )
            gradient = (true_counts - expected_counts)[
                allowed
            ] - penalty * crf.transitions[allowed]
            crf.transitions[allowed] += transition_optimizer.step(gradient)

        emissions = self.emissions.copy()
        emissions[:, feature_ids] = crf.emissions
        return Field(emissions, crf.transitions, crf.beginnings)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (len(self.emissions), features.shape[1]), self.emissions.dtype
        )
        for template in features:
            for tag_scores, weights in zip(scores, self.emissions):
                tag_scores += weights.take(template)
        return scores


class _RmsProp:
    """RMSProp optimizer that scales down updates for weights with large recent gradients."""

    _RATE = 0.5
    _MEMORY = 0.7

    def __init__(self):
        self._squares = 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._squares = self._MEMORY * self._squares + gradient**2
        return self._RATE * gradient / np.sqrt(self._squares + 1)
