"""A semi-Markov conditional random field over hashed features (Sarawagi and Cohen, 2004).

A labelling segments a token sequence into bounded-length entities, each of one kind, and single
non-entity tokens. Its score is the sum of each entity's feature weights, including span-level
features, plus a transition weight for each pair of adjacent entities. Non-entity tokens score
zero, as only differences between labellings matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

N_FEATURES = 1 << 18

_IMPOSSIBLE_SCORE = -1e9
_MAX_SCORE = 100
_LEARNING_RATE = 0.5


class Features(NamedTuple):
    """Feature IDs for the segments of a token sequence.

    ``opening``, ``inner`` and ``closing`` have one row per token, applied to segments that start
    with, contain or end with it. ``whole`` and ``allowed`` are indexed by [start, length - 1].
    If ``forms`` is set, segments share rows instead, looked up by ``forms[length - 1, start]``.
    """

    opening: np.ndarray
    inner: np.ndarray
    closing: np.ndarray
    whole: np.ndarray
    allowed: np.ndarray
    forms: np.ndarray | None = None

    def whole_of(self, start: np.ndarray, length_idx: np.ndarray) -> np.ndarray:
        """Return the span-level feature rows for the given starts and length indices (length - 1)."""
        return self.whole[
            (start, length_idx) if self.forms is None else self.forms[length_idx, start]
        ]


class Segment(NamedTuple):
    start: int
    end: int
    kind: int
    score: float = 0.0


class Batch(NamedTuple):
    """Examples padded to equal length and concatenated, with their ground-truth entities."""

    n_examples: int
    features: Features
    entities: list[Segment]


@dataclass(frozen=True)
class SegmentCRF:
    """A semi-Markov CRF with ``weights[feature, kind]`` and ``transitions[from_kind, to_kind]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[Batch], n_kinds: int, tolerance: float = 0.02
    ) -> SegmentCRF:
        """Train with AdaGrad until an epoch reduces the loss by at most ``tolerance`` per example."""
        shapes = (N_FEATURES, n_kinds), (n_kinds, n_kinds)
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        weight_accum, transition_accum = (
            np.ones(shape, np.float32) for shape in shapes
        )
        n_examples = sum(batch.n_examples for batch in batches)
        prev_loss = math.inf
        loss = 1e30
        while prev_loss - loss > tolerance * n_examples:
            prev_loss, loss = loss, 0.0
            for batch in batches:
                batch_loss, segment_grads, transition_grads = model.loss_and_slopes(
                    batch
                )
                feature_ids, grads = _feature_gradients(batch.features, segment_grads)
                weight_accum[feature_ids] += grads**2
                model.weights[feature_ids] -= (
                    _LEARNING_RATE * grads / np.sqrt(weight_accum[feature_ids])
                )
                transition_accum += transition_grads**2
                model.transitions[:] -= (
                    _LEARNING_RATE * transition_grads / transition_accum**0.5
                )
                loss += batch_loss
        return model

    def scores(self, features: Features) -> np.ndarray:
        """Return the score of every segment, indexed by [start, length - 1, kind]."""
        opening, inner, closing, scores = map(self._add_weights, features[:4])
        scores[~features.allowed] = _IMPOSSIBLE_SCORE
        if features.forms is not None:
            scores = scores.take(features.forms, axis=0).swapaxes(0, 1)
        for length_idx in range(min(scores.shape[:2])):
            opening = opening[: len(inner) - length_idx] + inner[length_idx:]
            scores[: len(opening), length_idx] += opening + closing[length_idx:]
        return scores

    def _add_weights(self, feature_ids: np.ndarray) -> np.ndarray:
        total = self.weights.take(feature_ids[..., 0], axis=0)
        for column in range(1, feature_ids.shape[-1]):
            total += self.weights.take(feature_ids[..., column], axis=0)
        return total

    def candidates(self, features: Features) -> list[Segment]:
        """Return all segments that could appear in the best labelling, sorted by start.

        A segment is pruned if even its best transitions cannot beat leaving its tokens unlabelled.
        """
        max_bonus = self.transitions.max(axis=0).clip(0) + self.transitions.max(
            axis=1
        ).clip(0)
        scores = self.scores(features)
        starts = np.flatnonzero((scores.max(axis=1) + max_bonus > 0).any(axis=1))
        start_idx, length_idx, kind = np.nonzero(scores[starts] + max_bonus > 0)
        start = starts[start_idx]
        columns = start, start + length_idx + 1, kind, scores[start, length_idx, kind]
        return list(map(Segment, *(column.tolist() for column in columns)))

    def best_labelling(self, candidates: Iterable[Segment]) -> list[Segment]:
        """Jointly decode boundaries and kinds with Viterbi. Candidates must be sorted by start."""
        # Each path is a (score, last entity, previous path) tuple.
        best_outside, heap, adjacent, position = (0.0, None, None), [], [], -1
        for i, segment in enumerate(candidates):
            if segment.start > position:
                position = segment.start
                while heap and heap[0][0] <= position:
                    adjacent.append(heappop(heap)[2])
                non_adjacent = [path for path in adjacent if path[1].end < position]
                best_outside = max([best_outside, *non_adjacent], key=_path_score)
                adjacent = [path for path in adjacent if path[1].end == position]
            extensions = [
                (p[0] + float(self.transitions[p[1].kind, segment.kind]), p)
                for p in adjacent
            ]
            score, prev_path = max(
                [(best_outside[0], best_outside), *extensions], key=_path_score
            )
            heappush(
                heap, (segment.end, i, (score + segment.score, segment, prev_path))
            )
        path, entities = (
            max([best_outside, *adjacent, *(p for *_, p in heap)], key=_path_score),
            [],
        )
        while path[1]:
            entities.append(path[1])
            path = path[2]
        return entities[::-1]

    def loss_and_slopes(self, batch: Batch) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its gradients for segment scores and transitions."""
        scores = self.scores(batch.features)
        log_z, segment_grads, transition_grads = self._marginals(
            scores.reshape(batch.n_examples, -1, *scores.shape[1:])
        )
        segment_grads = segment_grads.reshape(scores.shape)
        loss = float(log_z.sum())
        for prev_entity, entity in zip([None, *batch.entities], batch.entities):
            idx = entity.start, entity.end - entity.start - 1, entity.kind
            loss, segment_grads[idx] = loss - float(scores[idx]), segment_grads[idx] - 1
            if prev_entity and prev_entity.end == entity.start:
                loss -= float(self.transitions[prev_entity.kind, entity.kind])
                transition_grads[prev_entity.kind, entity.kind] -= 1
        return loss, segment_grads, transition_grads

    def _marginals(
        self, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log partition function, segment marginals and expected transition counts.

        Uses scaled forward-backward. Sums at each token boundary are scaled by the partition
        function of the prefix, stored as ``log_z``, to avoid overflow without summing in log space.
        """
        n_examples, n_tokens, max_length, n_kinds = scores.shape
        potentials = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        # Forward (alpha) and backward (beta) sums over the labellings before and after each token
        # boundary, for an entity that ends or starts at that boundary.
        shape = n_examples, n_tokens + max_length + 1
        alpha_end, alpha_start, beta_end, beta_start = np.zeros((4, *shape, n_kinds))
        log_z, alpha_start[:, 0] = np.full(shape, np.inf), 1
        log_z[:, 0] = 0
        for t in range(n_tokens):
            starts = np.arange(max(0, t + 1 - max_length), t + 1)
            scale = np.exp(log_z[:, starts] - log_z[:, t, None])
            end_potentials = potentials[:, starts, t - starts]
            alpha = np.einsum(
                "es,esk,esk->ek", scale, alpha_start[:, starts], end_potentials
            )
            norm = 1 + alpha.sum(axis=1, keepdims=True)
            alpha_end[:, t + 1], alpha_start[:, t + 1] = (
                alpha / norm,
                (1 + alpha @ exp_transitions) / norm,
            )
            log_z[:, t + 1] = log_z[:, t] + np.log(norm[:, 0])
        beta_end[:, n_tokens], beta_total = 1, np.ones((n_examples, 1))
        for t in reversed(range(n_tokens)):
            ends = slice(t + 1, t + 1 + max_length)
            scale = np.exp(log_z[:, t, None] - log_z[:, ends])
            potentials[:, t] *= beta_end[:, ends] * scale[..., None]
            beta_start[:, t], beta_outside = (
                np.einsum("elk->ek", potentials[:, t]),
                beta_total * scale[:, :1],
            )
            beta_end[:, t] = beta_outside + beta_start[:, t] @ exp_transitions.T
            beta_total = beta_outside + beta_start[:, t].sum(axis=1, keepdims=True)
        potentials *= alpha_start[:, :n_tokens, None]
        transition_counts = (
            alpha_end.reshape(-1, n_kinds).T
            @ beta_start.reshape(-1, n_kinds)
            * exp_transitions
        )
        return log_z[:, n_tokens], potentials, transition_counts


def _path_score(path: tuple) -> float:
    return path[0]


def _feature_gradients(
    features: Features, grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate segment gradients, returning the distinct feature IDs and their gradients."""
    start, length_idx = np.nonzero(np.einsum("slk,slk->sl", grads, grads) > 1e-7)
    grads = grads[start, length_idx]
    opening, closing = np.zeros((2, len(features.inner), grads.shape[1]))
    np.add.at(opening, start, grads)
    np.add.at(closing, start + length_idx, grads)
    inner = np.cumsum(opening - closing, axis=0) + closing
    feature_ids = (*features[:3], features.whole_of(start, length_idx))
    unique_ids, inverse = np.unique(
        np.concatenate([ids.ravel() for ids in feature_ids]), return_inverse=True
    )
    grads_and_ids = zip((opening, inner, closing, grads), feature_ids)
    flat_grads = np.concatenate(
        [np.repeat(grad, ids.shape[1], axis=0) for grad, ids in grads_and_ids]
    )
    return unique_ids, np.column_stack(
        [np.bincount(inverse, column) for column in flat_grads.T]
    )
