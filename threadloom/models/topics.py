"""Unsupervised topic modelling of submissions.

The model is probabilistic latent semantic analysis (Hofmann, 1999): each document is a mixture of
topics, and each topic is a distribution over words. Feature hashing maps words to a fixed number of
buckets (``slots``), which bounds the model size without dropping words, and frequent words are
down-weighted. In each iteration, tasks compute expected word counts per topic and Spark sums them
per slot. The counts are fixed-point integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom.functions.text import has_text
from threadloom.models.features import tokens
from threadloom.operators.versions import merge_versions
from threadloom.runtime import Saved, register_module_by_value, create_small_dataframe
from threadloom.store.dataset import Dataset

register_module_by_value(__name__)

TOPICS = "submission_topics"
TOPIC_WORDS = "topic_words"

# Words above this document frequency are progressively down-weighted.
_FULL_WEIGHT_SHARE = 0.03
# Approximate sample size for topic initialisation. Fitting uses all documents.
_SEED_TEXTS = 5000

_SMOOTHING = 0.05
_WORD_WEIGHT_SCALE = 1 << 16


@dataclass(frozen=True)
class TopicModel:
    """PLSA model with a weight and weighted per-topic counts for each of the sorted ``slots``."""

    slots: np.ndarray
    weights: np.ndarray
    uses: np.ndarray
    tolerance: float

    def seeded(self, docs: pa.ListArray) -> TopicModel:
        """Initialise each topic by clustering unassigned documents around their top word."""
        doc_idx, word_idx = self._entries(docs)
        counts = np.zeros(self.uses.shape)
        unassigned = np.ones(len(docs), np.bool_)
        weights = self.weights[word_idx]
        doc_norms = np.sqrt(np.bincount(doc_idx, weights))
        for topic_counts in counts.T:
            top_word = np.bincount(word_idx, weights**2 * unassigned[doc_idx]).argmax()
            members = np.bincount(doc_idx, word_idx == top_word) > 0
            for _ in range(3):
                centroid = np.bincount(word_idx, weights * members[doc_idx])
                similarity = (
                    np.bincount(doc_idx, weights * centroid[word_idx])
                    * unassigned
                    / doc_norms
                )
                members = (similarity > 0) & (
                    similarity >= np.quantile(similarity, 1 - 1 / len(counts.T))
                )
            topic_counts += np.bincount(
                word_idx, weights * members[doc_idx], len(topic_counts)
            )
            unassigned &= ~members
        return replace(self, uses=counts)

    def reestimate(self, docs: DataFrame) -> TopicModel:
        """Run one expectation maximisation (EM) iteration over all documents."""
        topic_columns = [f"topic{topic}" for topic in range(self.uses.shape[1])]

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_counts = np.zeros(self.uses.shape, np.int64)
            for _, word_idx, expected_counts, _ in self._explain(batches):
                for topic, scaled in enumerate(
                    np.rint(expected_counts * _WORD_WEIGHT_SCALE)
                ):
                    partial_counts[:, topic] += np.bincount(
                        word_idx, scaled, len(partial_counts)
                    ).astype(np.int64)
            nonzero_idx = np.flatnonzero(partial_counts.any(axis=1))
            yield pa.record_batch(
                [nonzero_idx, *partial_counts[nonzero_idx].T],
                names=["word", *topic_columns],
            )

        schema = ", ".join(f"{name} bigint" for name in ["word", *topic_columns])
        totals = (
            docs.select("slots")
            .mapInArrow(compute_partial_counts, schema)
            .groupBy("word")
            .sum(*topic_columns)
        )
        word_idx, *scaled_counts = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        counts = np.zeros(self.uses.shape)
        counts[word_idx] = np.column_stack(scaled_counts) / _WORD_WEIGHT_SCALE
        return replace(self, uses=counts)

    def fitted(self, docs: DataFrame) -> TopicModel:
        """Run EM until an iteration reassigns at most a ``tolerance`` fraction of all counts."""
        previous, model = self, self.reestimate(docs)
        while (
            np.abs(model.uses - previous.uses).sum() / 2
            > self.tolerance * model.uses.sum()
        ):
            previous, model = model, model.reestimate(docs)
        return model

    def assign(self, docs: DataFrame) -> DataFrame:
        """Return each document's dominant ``topic`` and its ``weight``."""

        def predict_topics(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, _, _, mixtures in self._explain(batches):
                predictions = {
                    "topic": mixtures.argmax(axis=0),
                    "weight": mixtures.max(axis=0),
                }
                yield pa.record_batch(
                    {"id": batch["id"], "subreddit": batch["subreddit"], **predictions}
                )

        schema = "id string, subreddit string, topic bigint, weight double"
        return docs.select("id", "subreddit", "slots").mapInArrow(
            predict_topics, schema
        )

    def leading_slots(self, top_n: int) -> Iterator[tuple[int, int, int, float]]:
        """Yield (topic, rank, slot, share) for each topic's ``top_n`` slots by weighted count."""
        for topic, counts in enumerate(self.uses.T):
            for rank, word_idx in enumerate(
                np.argsort(-counts, kind="stable")[:top_n], start=1
            ):
                yield topic, rank, self.slots[word_idx], counts[word_idx] / (
                    counts.sum() or 1
                )

    def _entries(self, docs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and model row index of every word in ``docs``."""
        word_idx = np.searchsorted(self.slots, docs.flatten().to_numpy())
        return pc.list_parent_indices(docs).to_numpy(), word_idx

    def _explain(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield (batch, word indices, expected counts per topic, topic mixtures) for each batch.

        Each document's mixture is iterated to convergence independently of the rest of its batch.
        """
        smoothed = self.uses + _SMOOTHING
        likelihood = np.ascontiguousarray((smoothed / smoothed.sum(axis=0)).T)

        def compute_expected_counts(
            word_idx: np.ndarray, mixtures: np.ndarray
        ) -> np.ndarray:
            joint_probs = likelihood.take(word_idx, axis=1) * mixtures
            return joint_probs * (self.weights[word_idx] / sum(joint_probs))

        for batch in batches:
            doc_idx, word_idx = self._entries(batch["slots"])
            mixtures = np.full((len(likelihood), len(batch)), 1 / len(likelihood))
            active_docs = np.arange(len(batch))
            lengths = np.bincount(doc_idx)
            active_words = word_idx
            while len(active_docs):
                counts = compute_expected_counts(
                    active_words, np.repeat(mixtures[:, active_docs], lengths, axis=1)
                )
                updated = (
                    np.add.reduceat(counts, np.cumsum(lengths) - lengths, axis=1)
                    + _SMOOTHING
                )
                updated /= sum(updated)
                unconverged = (
                    np.abs(updated - mixtures[:, active_docs]).max(axis=0)
                    > self.tolerance
                )
                mixtures[:, active_docs], active_words = (
                    updated,
                    active_words[np.repeat(unconverged, lengths)],
                )
                active_docs = active_docs[unconverged]
                lengths = lengths[unconverged]
            yield batch, word_idx, compute_expected_counts(
                word_idx, mixtures.take(doc_idx, axis=1)
            ), mixtures


def discover_topics(
    destination: Dataset,
    submissions: DataFrame,
    k: int = 10,
    n_words: int = 10,
    n_slots: int = 1 << 18,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Learn ``k`` topics from titles and post texts, and write two tables to ``destination``.

    ``submission_topics``, which is returned, holds the dominant ``topic`` and its ``weight`` for
    every submission with at least one token. ``topic_words`` holds each topic's top words. When
    words collide in one of the ``n_slots`` hash buckets, the most frequent one is reported.
    """
    text_columns = (
        F.when(has_text(column), F.col(column)) for column in ("title", "selftext")
    )
    words = F.array_distinct(tokens(F.concat_ws(" ", *text_columns))).alias("words")
    slot_expr = f"int(pmod(xxhash64(word), {n_slots}))"
    merged = merge_versions(submissions, "subreddit", "title", "selftext")
    hashed = merged.select("id", "subreddit", words).withColumn(
        "slots", F.expr(f"transform(words, word -> {slot_expr})")
    )
    saved = Saved(hashed, n=F.expr("count_if(size(slots) > 0)"))
    docs = saved.rows.where("size(slots) > 0")

    slot_counts = (
        docs.selectExpr("explode(array_distinct(slots)) AS slot")
        .groupBy("slot")
        .count()
    )
    slots, doc_freqs = (
        column.to_numpy() for column in slot_counts.toArrow().sort_by("slot").columns
    )
    scaled_idf = np.log(doc_freqs / (saved.measured["n"] + 1)) / np.log(
        _FULL_WEIGHT_SHARE
    )
    model = TopicModel(
        slots, scaled_idf.clip(0.03, 1) ** 2, np.zeros((len(slots), k)), tolerance
    )
    if len(slots):
        sampled = docs.where(
            f"pmod(xxhash64({seed}, id), {saved.measured['n']}) < {_SEED_TEXTS}"
        )
        seed_docs = sampled.select("id", "slots").toArrow().sort_by("id")
        model = model.seeded(seed_docs["slots"].combine_chunks()).fitted(docs)

    schema = StructType.fromDDL("topic bigint, rank bigint, slot int, share double")
    top_words = (
        docs.selectExpr("explode(words) AS word")
        .withColumn("slot", F.expr(slot_expr))
        .join(
            create_small_dataframe(
                destination.spark, model.leading_slots(n_words), schema
            ),
            "slot",
        )
        .groupBy("topic", "rank")
        .agg(
            F.mode("word", deterministic=True).alias("word"),
            F.max("share").alias("share"),
        )
    )
    change = destination.change()
    change.replace(TOPIC_WORDS, top_words.coalesce(1))
    change.replace(TOPICS, model.assign(docs))
    change.commit()
    saved.release()
    return change.read(TOPICS)
