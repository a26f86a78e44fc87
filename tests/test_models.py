"""Test model quality on held-out data and behavior on edge-case input."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, discover_queries
from tests.samples import make_df, read_rows
from threadloom.models import embeddings, predictions, queries, topics
from threadloom.models.queries import CUTOFF
from threadloom.sources.tables import read_comments, read_name_list, read_submissions


def split_at_cutoff(table_dir, kind):
    rows = brute_force.merge(read_rows(table_dir, f"forum_{kind}")).values()
    timestamped_rows = [row for row in rows if row["created_utc"] is not None]
    train = [row for row in timestamped_rows if row["created_utc"] < CUTOFF]
    return train, [row for row in timestamped_rows if row["created_utc"] >= CUTOFF]


def n_pairs(counts):
    return sum(n * (n - 1) for n in counts.values())


def test_controversy_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = queries.predict_controversial(spark, data_dir).toPandas()
    holdout = split_at_cutoff(data_dir, "comments")[1]
    expected = {
        c["id"]: c["controversiality"]
        for c in holdout
        if c["controversiality"] in (0, 1)
    }
    assert dict(zip(scored.id, scored.label)) == expected and len(scored) == len(
        expected
    )
    ranks = scored.probability.rank()[scored.label == 1]
    n_positive = scored.label.sum()
    assert (ranks.mean() - (n_positive + 1) / 2) / (len(scored) - n_positive) >= 0.7
    assert abs(scored.probability.mean() - scored.label.mean()) <= 0.03


def test_holdout_labels_do_not_leak_into_training(spark, data_dir):
    comments = read_comments(spark, data_dir)
    flipped_label = F.expr(
        f"IF(created_utc >= {CUTOFF}, 1 - controversiality, controversiality)"
    )
    original_scores, flipped_scores = (
        dict(predictions.predict_controversial(df, CUTOFF).drop("label").collect())
        for df in (
            comments,
            comments.withColumn("controversiality", flipped_label).repartition(3),
        )
    )
    assert original_scores == pytest.approx(flipped_scores, rel=1e-9)


def test_thread_size_predictions_correlate_with_actuals_and_beat_baseline(
    spark, data_dir
):
    scored = queries.predict_thread_size(spark, data_dir).toPandas()
    train_targets, holdout_targets = (
        {
            p["id"]: np.log1p(p["num_comments"])
            for p in posts
            if p["num_comments"] is not None and p["num_comments"] >= 0
        }
        for posts in split_at_cutoff(data_dir, "submissions")
    )
    assert dict(zip(scored.id, scored.actual)) == pytest.approx(holdout_targets)
    assert scored.predicted.corr(scored.actual) >= 0.15
    baseline_errors = scored.actual - np.mean(list(train_targets.values()))
    assert np.linalg.norm(scored.actual - scored.predicted) <= 0.97 * np.linalg.norm(
        baseline_errors
    )


def test_community_classifier_beats_majority_class_baseline(spark, data_dir):
    scored = queries.classify_community(spark, data_dir).toPandas()
    names = read_name_list(spark, data_dir, "study")
    train, holdout = (
        [
            c
            for c in rows
            if c["subreddit"] in names
            and c["body"] not in (None, "[deleted]", "[removed]")
        ]
        for rows in split_at_cutoff(data_dir, "comments")
    )
    assert sorted(scored.id) == sorted(comment["id"] for comment in holdout)
    class_counts = Counter(comment["subreddit"] for comment in train)
    assert set(scored.predicted) <= set(class_counts)
    baseline = (scored.subreddit == class_counts.most_common(1)[0][0]).mean()
    assert (scored.subreddit == scored.predicted).mean() >= baseline + 0.25


def test_topics_align_with_communities_and_are_deterministic(spark, dataset, data_dir):
    result = topics.discover_topics(
        dataset, read_submissions(spark, data_dir).repartition(5)
    )
    assert_same_rows(result, queries.discover_topics(spark, data_dir))
    rows = result.collect()
    assert all(0 <= row.topic < 10 and 0 < row.weight <= 1 for row in rows)
    assert max(Counter(row.topic for row in rows).values()) <= len(rows) / 2
    rows = [row for row in rows if row.subreddit is not None]
    joint_pairs = n_pairs(Counter((row.subreddit, row.topic) for row in rows))
    community_pairs, topic_pairs = (
        n_pairs(Counter(row[key] for row in rows)) for key in ("subreddit", "topic")
    )
    assert joint_pairs / community_pairs >= 1.5 * (topic_pairs - joint_pairs) / (
        len(rows) * (len(rows) - 1) - community_pairs
    )
    assert_same_rows(
        dataset.read(topics.TOPIC_WORDS).groupBy("topic").count(),
        [(n, 10) for n in range(10)],
    )


def test_embedding_similarity_reflects_audience_overlap(spark, data_dir):
    result = queries.community_embeddings(spark, data_dir)
    comments = read_comments(spark, data_dir)
    assert_same_rows(
        result, embeddings.community_embeddings(comments.union(comments).repartition(3))
    )
    members = defaultdict(set)
    for row in read_rows(data_dir, "forum_comments"):
        if row["subreddit"] is not None and row["author"] not in (None, "[deleted]"):
            members[row["subreddit"]].add(row["author"])
    sizes = {
        name: len(authors) for name, authors in members.items() if len(authors) >= 10
    }
    assert dict(result.drop("embedding").collect()) == sizes
    vectors = {row.subreddit: np.array(row.embedding) for row in result.collect()}
    assert all(
        len(v) == 16 and np.linalg.norm(v) == pytest.approx(1) for v in vectors.values()
    )
    hits = 0
    for name, vector in vectors.items():
        others = sorted(set(vectors) - {name})
        jaccard_scores = [
            len(members[name] & members[o]) / len(members[name] | members[o])
            for o in others
        ]
        cosine_scores = [vector @ vectors[other] for other in others]
        hits += cosine_scores[np.argmax(jaccard_scores)] > np.median(cosine_scores)
    assert hits >= 0.8 * len(vectors)


@pytest.mark.parametrize("name", discover_queries("models"))
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, name):
    result = getattr(queries, name)(spark, odd_dir).toPandas()
    assert (
        len(result) and result.iloc[:, 0].is_unique and result.iloc[:, -1].notna().all()
    )
    assert getattr(queries, name)(spark, empty_dir).count() == 0


@pytest.mark.parametrize("n_earlier", [0, 1, 3])
def test_models_handle_empty_or_constant_training_data(spark, n_earlier):
    times = [0] * n_earlier + [CUTOFF]
    common_fields = {
        "subreddit": "a",
        "controversiality": 0,
        "num_comments": 2,
        "body": "same",
    }
    rows = [
        {"id": str(n), "created_utc": time, **common_fields}
        for n, time in enumerate(times)
    ]
    comments = make_df(spark, "forum_comments", rows)
    posts = make_df(spark, "forum_submissions", rows)
    [controversy] = predictions.predict_controversial(comments, CUTOFF).collect()
    [size] = predictions.predict_thread_size(posts, CUTOFF).collect()
    [community] = predictions.classify_community(comments, ["a", "b"], CUTOFF).collect()
    expected = (0, np.log(3), "a") if n_earlier else (0.5, 0, None)
    assert (
        controversy.probability,
        size.predicted,
        community.predicted,
    ) == pytest.approx(expected)


def test_synthetic_topics_are_recovered_from_large_vocabulary(spark, dataset):
    # Each synthetic title has five of its topic's ten words, and thirty that occur nowhere else.
    rng = np.random.default_rng(0)
    titles = [
        [f"t{n % 10}w{word}" for word in rng.choice(10, 5, replace=False)]
        + [f"rare{n}x{word}" for word in range(30)]
        for n in range(2000)
    ]
    rows = [
        {"id": str(n), "subreddit": t[0][:2], "title": " ".join(t)}
        for n, t in enumerate(titles)
    ]
    result = topics.discover_topics(dataset, make_df(spark, "forum_submissions", rows))
    topic_labels = result.select("topic", "subreddit").distinct().collect()
    assert sorted(topic for topic, _ in topic_labels) == list(range(10))
    expected = [
        (topic, f"{name}w{word}") for topic, name in topic_labels for word in range(10)
    ]
    assert_same_rows(dataset.read(topics.TOPIC_WORDS).select("topic", "word"), expected)


def test_classifier_avoids_feature_collisions_with_many_communities(spark):
    names = [f"c{n}" for n in range(3000)]
    rows = [
        {
            "id": f"{name} {time}",
            "subreddit": name,
            "created_utc": time,
            "body": f"about{name}",
        }
        for name in names
        for time in (0, 1)
    ]
    result = predictions.classify_community(
        make_df(spark, "forum_comments", rows), names, 1
    )
    assert result.where("predicted = subreddit").count() == 3000
