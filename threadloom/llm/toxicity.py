"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

A linear model cannot capture that a word is harmless alone but abusive next to the name of a
group. A factorization machine also learns a latent vector for each term and adds the dot product
of every pair of terms in a text, at a cost that is linear in the number of terms.

The terms of a text are its distinct lowercase words and their stems. Every term is hashed to one
of ``N_HASH_BUCKETS`` (2 ** 20) buckets, however rare or neutral it is. Spark converts each example
to a list of bucket indices, the model is fitted to those sparse rows on the driver, and the
executors score all texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.arrays import (
    to_object_array,
    lengths_to_offsets,
    dictionary_encode,
    find_sorted,
    concat_ranges,
    find_runs,
)
from threadloom.llm.corpus import map_texts, text_bytes
from threadloom.llm.words import ALPHANUMERIC_RULE
from threadloom.runtime import Saved

N_HASH_BUCKETS = 1 << 20

_STEM_CHARS = 5
_BATCH_SIZE = 256
_LEARNING_RATE = 0.05
# Early stopping: training ends when this many steps lower the mean loss by less than the tolerance.
_PATIENCE_STEPS, _TOLERANCE = 200, 1e-3

_EXAMPLES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "slots": pa.list_(pa.int32())}
)
_SCORES_SCHEMA = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})


@dataclass(frozen=True)
class SparseRows:
    """A binary sparse matrix in COO format, sorted by row, with the term count of each row."""

    row: np.ndarray
    column: np.ndarray
    sizes: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each row's nonzero columns (``X @ values``)."""
        row_starts = find_runs(self.row)[0]
        totals = np.zeros((len(self.sizes), *values.shape[1:]))
        totals[self.row[row_starts]] = np.add.reduceat(
            values.take(self.column, axis=0), row_starts
        )
        return totals

    def spread(self, values: np.ndarray, n_columns: int) -> np.ndarray:
        """Sum ``values`` over each column's nonzero rows (``X.T @ values``)."""
        return np.bincount(self.column, values.take(self.row), n_columns)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a ``bias``, plus a weight and latent factors per hash bucket in ``terms``.

    ``terms`` is sorted. Buckets unseen in training are omitted, as their parameters are zero.
    """

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Return the log odds for sparse rows, or a dense binary matrix with a column per term."""
        if isinstance(features, np.ndarray):
            features = SparseRows(*features.nonzero(), features.sum(axis=1))
        factor_sums = features.total(self.factors)
        sq_norms = np.einsum("tf,tf->t", self.factors, self.factors)
        interactions = ((factor_sums**2).sum(axis=1) - features.total(sq_norms)) / 2
        return (
            self.bias
            + features.total(self.weights)
            + interactions * _pair_scale(features)
        )

    def gradients(
        self, features: SparseRows, logit_grads: np.ndarray
    ) -> list[np.ndarray]:
        """Return the bias, weight and factor gradients, given the loss gradient at each logit."""
        scaled_grads = logit_grads * _pair_scale(features)
        n_terms = len(self.terms)
        sum_grads = np.empty(self.factors.shape[::-1], self.factors.dtype)
        for grad, factor_sum in zip(sum_grads, features.total(self.factors).T):
            grad[:] = features.spread(scaled_grads * factor_sum, n_terms)
        factor_grads = (
            -features.spread(scaled_grads, n_terms).astype(sum_grads.dtype)[:, None]
            * self.factors
        )
        factor_grads += sum_grads.T
        return [
            logit_grads.sum(keepdims=True),
            features.spread(logit_grads, n_terms),
            factor_grads,
        ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    n_factors: int = 8,
    max_examples: int = 50_000,
    penalty: float = 0.3,
) -> FactorizationMachine:
    """Train a factorization machine on the documents labeled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are used, sampled by a hash of the id. This bounds the
    broadcast size and the number of sparse rows held in memory. ``penalty`` is the regularization
    strength relative to the summed loss; it applies to the L1 norm of the weights and to half the
    squared L2 norm of the factors.

    Label rows containing a null are ignored. An id with conflicting labels is treated as toxic,
    and duplicate rows count once. With no training examples, every text scores 0.1.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    deduped_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = Saved(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("data"))
    examples = texts.join(F.broadcast(sampled_labels.rows), "doc_id")
    featurized = map_texts(examples, _featurize_examples, _EXAMPLES_SCHEMA)
    table = (
        featurized.groupBy("doc_id", "toxic")
        .agg(F.max("slots").alias("slots"))
        .toArrow()
    )
    sampled_labels.release()
    table = table.sort_by("doc_id")
    bucket_lists = table["slots"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    sizes = bucket_lists.value_lengths().to_numpy()
    return _fit(buckets, sizes, table["toxic"].to_numpy(), n_factors, penalty)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the toxicity probability given its text alone.

    Texts are never truncated, and null or empty texts are scored on the bias only. Ids may be
    null or duplicated.
    """

    def score_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        row, buckets, sizes = _hash_features(batch["data"])
        column = find_sorted(model.terms, np.arange(N_HASH_BUCKETS))[buckets]
        features = SparseRows(row[column >= 0], column[column >= 0], sizes)
        yield {"doc_id": batch["doc_id"], "score": _sigmoid(model.logits(features))}

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("data"))
    return map_texts(texts, score_batch, _SCORES_SCHEMA)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's word and stem hashes, the word codes, and per-text word offsets."""
    words, offsets = ALPHANUMERIC_RULE.split(texts)
    codes, vocabulary = dictionary_encode(words)
    lowercased = [
        word.decode(errors="replace").lower() for word in to_object_array(vocabulary)
    ]
    word_hashes = [zlib.crc32(word.encode()) for word in lowercased]
    stem_hashes = [zlib.crc32(word[:_STEM_CHARS].encode()) for word in lowercased]
    return np.array([word_hashes, stem_hashes], np.int64), codes, offsets


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, bucket) pairs and the bucket count of each text."""
    hashes, codes, offsets = _hash_terms(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = np.sort(
        row * N_HASH_BUCKETS + (hashes % N_HASH_BUCKETS)[:, codes], axis=None
    )
    row, buckets = np.divmod(pairs[find_runs(pairs)[0]], N_HASH_BUCKETS)
    return row, buckets.astype(np.int32), np.bincount(row, minlength=len(texts))


def _featurize_examples(examples: pa.RecordBatch) -> Iterator[dict]:
    _, buckets, sizes = _hash_features(examples["data"])
    bucket_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes).astype(np.int32), buckets
    )
    yield {
        "doc_id": examples["doc_id"],
        "toxic": examples["toxic"],
        "slots": bucket_lists,
    }


def _compact_indices(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices. Values must be below ``limit``."""
    seen = np.zeros(limit, np.bool_)
    seen[values] = True
    return np.flatnonzero(seen), (seen.cumsum(dtype=values.dtype) - 1)[values]


def _fit(
    buckets: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    n_factors: int,
    penalty: float,
) -> FactorizationMachine:
    """Fit the model with mini-batch Adam and a proximal L1 step until the loss stops improving.

    Updates are sparse: a step only touches the buckets in its batch, and lazily applies the
    regularization accumulated since their last update.
    """
    rng, n = np.random.default_rng(0), len(labels)
    (terms, columns), offsets = _compact_indices(
        buckets, N_HASH_BUCKETS
    ), lengths_to_offsets(sizes)
    params = [
        np.log([(labels.sum() + 0.1) / (n - labels.sum() + 0.9)], dtype=np.float32),
        np.zeros(len(terms), np.float32),
        rng.normal(0, 0.1, (len(terms), n_factors)).astype(np.float32),
    ]
    model, (bias, weights, factors) = FactorizationMachine(terms, *params), params
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    best_loss = math.inf
    loss = 0.0
    last_updated = np.zeros(len(terms), np.int64)
    for step in count(1) if n else ():
        batch = rng.choice(n, min(n, _BATCH_SIZE), replace=False)
        batch_columns = columns[concat_ranges(offsets[batch], sizes[batch])].astype(
            np.int64
        )
        active, column = _compact_indices(batch_columns, len(terms))
        features = SparseRows(
            np.repeat(np.arange(len(batch)), sizes[batch]), column, sizes[batch]
        )
        batch_model = FactorizationMachine(
            active, bias, weights[active], factors.take(active, axis=0)
        )
        logits = batch_model.logits(features)
        targets = labels[batch].astype(np.float32)
        grads = batch_model.gradients(
            features, (_sigmoid(logits) - targets) / len(batch)
        )
        lazy_penalty, last_updated[active] = (
            penalty / n * (step - last_updated[active]).astype(np.float32),
            step,
        )
        grads[2] += lazy_penalty[:, None] * batch_model.factors
        for param, idx, grad, *moments in zip(
            params, ([0], active, active), grads, first_moments, second_moments
        ):
            value, mean, mean_sq = (
                array.take(idx, axis=0) for array in (param, *moments)
            )
            grad = grad.astype(np.float32, copy=False)
            mean += (grad - mean) * max(0.1, 1 / step)
            mean_sq += (grad**2 - mean_sq) * max(0.001, 1 / step)
            step_size = _LEARNING_RATE / (np.sqrt(mean_sq) + 1e-3)
            value -= step_size * mean
            if param is weights:
                value -= np.clip(
                    value, -step_size * lazy_penalty, step_size * lazy_penalty
                )
            param[idx], moments[0][idx], moments[1][idx] = value, mean, mean_sq
        loss += np.mean(np.logaddexp(0, logits) - targets * logits) / _PATIENCE_STEPS
        if step % _PATIENCE_STEPS == 0:
            loss += penalty / n * (np.abs(weights).sum() + (factors**2).sum() / 2)
            if not loss < best_loss - _TOLERANCE:
                break
            best_loss, loss = loss, 0.0
    return model


def _pair_scale(features: SparseRows) -> np.ndarray:
    """Return the per-row scale that keeps the quadratic number of pairs from dominating long texts."""
    return 1 / np.maximum(features.sizes, 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
