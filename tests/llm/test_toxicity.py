"""Tests for the toxicity classifier. All insults and group names are fictional."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, generate_text, table
from threadloom.llm.toxicity import (
    FactorizationMachine,
    score_toxicity,
    train_toxicity_model,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_learns_interactions_that_linear_model_cannot(spark):
    # Each word is equally frequent in toxic and clean texts; only the pair predicts the label.
    rng = Random(0)
    toxic_pairs = {("soggy", "zorblings"), ("rusty", "quaxes")}
    pairs = list(product(["soggy", "rusty"], ["zorblings", "quaxes"])) * 150
    rows = [
        (n, f"{a} {generate_text(rng, 6, 200)} {b}") for n, (a, b) in enumerate(pairs)
    ]
    label_rows = [(n, int(pair in toxic_pairs)) for n, pair in enumerate(pairs)]
    edge_cases = [(600, None), (600, ""), (None, "zzz " * 300_000 + "SOGGY Zorblings!")]
    docs_df = documents(spark, rows + edge_cases)
    train_labels_df = labels(spark, [*label_rows[:400] * 2, (None, 1), (1, None)])

    def compute_accuracy(scores):
        return np.mean([(scores[n] >= 0.5) == toxic for n, toxic in label_rows[400:]])

    scored = score_toxicity(
        docs_df, train_toxicity_model(docs_df, train_labels_df)
    ).collect()
    assert compute_accuracy(dict(scored)) >= 0.97 and dict(scored)[None] > 0.5
    assert (
        len(scored) == 603
        and len({score for doc_id, score in scored if doc_id == 600}) == 1
    )
    linear_model = train_toxicity_model(docs_df, train_labels_df, n_factors=0)
    assert compute_accuracy(dict(score_toxicity(docs_df, linear_model).collect())) < 0.7


def test_learns_rare_word_interactions_in_large_vocabulary(spark):
    # Each of the 6,000 other words is more frequent and more predictive than the paired words.
    toxic_pairs = {("soggy", "zorblings"), ("rusty", "quaxes")}
    pairs = list(product(["soggy", "rusty"], ["zorblings", "quaxes"])) * 6
    rows = [(n, f"{a} {b}") for n, (a, b) in enumerate(pairs)]
    label_rows = [(n, int(pair in toxic_pairs)) for n, pair in enumerate(pairs)]
    filler_texts = [" ".join(f"{letter}{n}" for n in range(3000)) for letter in "vw"]
    filler_labels = [(n, n % 2) for n in range(24, 46)]
    docs_df = documents(
        spark, rows + [(n, filler_texts[toxic]) for n, toxic in filler_labels]
    )
    model = train_toxicity_model(
        docs_df, labels(spark, label_rows[:20] + filler_labels)
    )
    scores = dict(score_toxicity(docs_df, model).collect())
    assert all((scores[n] >= 0.5) == toxic for n, toxic in label_rows[20:])


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(4, 3))
    model = FactorizationMachine(np.arange(4), np.array([0.5]), weights, factors)
    pairwise_sum = (
        factors[0] @ factors[1] + factors[0] @ factors[3] + factors[1] @ factors[3]
    )
    expected = 0.5 + weights[[0, 1, 3]].sum() + pairwise_sum / 3
    assert model.logits(np.array([[1.0, 1, 0, 1]])) == pytest.approx([expected])


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_predicts_non_toxic_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    scores = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, []))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([0.1] * len(rows))
