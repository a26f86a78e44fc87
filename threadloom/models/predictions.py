"""Models that are trained on rows before a cutoff time and applied to all later rows.

Rows are deduplicated by id first, so a holdout row cannot leak into training through a duplicate.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import has_text, extract_domain
from threadloom.models.features import (
    make_feature_hasher,
    split_by_time,
    category_token,
    tokens,
)
from threadloom.operators.skew import lookup_join
from threadloom.operators.versions import merge_versions
from threadloom.runtime import Saved, repartition_small_input

# Default number of hashed features, which bounds the size of a regression model.
N_FEATURES = 1 << 16

# Train until the loss converges within this relative tolerance, with no effective iteration limit.
_CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}

_SMOOTHING = 0.1
_CANDIDATES_TYPE = (
    "array<struct<community string, prior double, unseen double, bonus double>>"
)


def predict_controversial(
    comments: DataFrame, cutoff: int, n_features: int = N_FEATURES
) -> DataFrame:
    """Return each holdout comment's ``probability`` of being controversial and its true ``label``.

    Uses logistic regression on the body's words and the community. Few words are informative, so
    L1 regularization keeps only those whose effect stands out from the noise.
    """
    merged = merge_versions(
        comments, "subreddit", "created_utc", "controversiality", "body"
    )
    split = split_by_time(merged.where("controversiality IN (0, 1)"), cutoff)
    feature_tokens = F.array_append(
        tokens("body"), category_token("subreddit", "subreddit")
    ).alias("tokens")
    train, holdout = (
        make_feature_hasher(n_features).transform(
            df.select("id", F.col("controversiality").alias("label"), feature_tokens)
        )
        for df in (split.train, split.later)
    )
    if not split.n_train:
        return holdout.select("id", "label", F.lit(0.5).alias("probability"))
    regression = LogisticRegression(
        family="binomial",
        regParam=0.6 / math.sqrt(split.n_train),
        elasticNetParam=1.0,
        **_CONVERGENCE_PARAMS,
    )
    model = _fit(regression, train.select("label", "features"))
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(holdout).select("id", "label", probability)


def predict_thread_size(
    submissions: DataFrame, cutoff: int, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the ``predicted`` and ``actual`` ln(1 + num_comments) for each holdout submission.

    Uses L1-regularized linear regression on features available at posting time: the title's words,
    the community, the post type, the link domain and the time of day.
    """
    merged = merge_versions(
        submissions,
        "subreddit",
        "created_utc",
        "is_self",
        "title",
        "url",
        "num_comments",
    )
    split = split_by_time(merged.where("num_comments >= 0"), cutoff)
    category_tokens = F.array(
        category_token("subreddit", "subreddit"),
        category_token("is_self", "is_self"),
        category_token("site", extract_domain()),
        category_token("hours", F.expr("pmod(created_utc, 86400) DIV 14400")),
    )
    feature_tokens = F.concat(tokens("title"), category_tokens).alias("tokens")
    actual = F.log1p("num_comments").alias("actual")
    train, holdout = (
        make_feature_hasher(n_features).transform(
            df.select("id", actual, feature_tokens)
        )
        for df in (split.train, split.later)
    )
    if not split.n_train:
        return holdout.select("id", "actual", F.lit(0.0).alias("predicted"))
    regression = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        regParam=2 / math.sqrt(split.n_train),
        elasticNetParam=1.0,
        solver="l-bfgs",
        **_CONVERGENCE_PARAMS,
    )
    model = _fit(regression, train.select("actual", "features"))
    return model.transform(holdout).select("id", "actual", "predicted")


def classify_community(
    comments: DataFrame, subreddits: Sequence[str], cutoff: int
) -> DataFrame:
    """Predict the community of each holdout comment in ``subreddits`` from its text alone.

    Uses multinomial naive Bayes. The model is a table of counts by word and community, so it keeps
    the full vocabulary regardless of the number of communities. ``predicted`` is null only if the
    training set is empty.
    """
    merged = merge_versions(comments, "subreddit", "created_utc", "body")
    split = split_by_time(
        merged.where(F.col("subreddit").isin(*subreddits) & has_text("body")), cutoff
    )
    if not split.n_train:
        return split.later.selectExpr("id", "subreddit", "string(NULL) AS predicted")
    train = split.train.selectExpr("subreddit AS community", "body")
    word = F.explode(tokens("body")).alias("word")
    counts = Saved(
        train.select("community", word).groupBy("word", "community").count()
    ).rows
    communities = _compute_community_log_probs(train, counts)
    log_ratios = _compute_word_likelihood_ratios(
        repartition_small_input(split.later, "id").select("id", word),
        counts,
        communities,
    )

    # Add every community as a candidate with a zero bonus, as it may share no words with a comment.
    baselines_json = F.lit(
        json.dumps([row.asDict() | {"bonus": 0} for row in communities.collect()])
    )
    candidates = F.concat(
        F.from_json(baselines_json, _CANDIDATES_TYPE), F.coalesce("offers", F.array())
    )

    def score_candidate(candidate: Column) -> Column:
        log_prob = (
            candidate.prior
            + F.zeroifnull("n_known") * candidate.unseen
            + candidate.bonus
        )
        return F.struct(log_prob.alias("total"), candidate.community.alias("community"))

    predicted = F.array_max(F.transform(candidates, score_candidate)).community.alias(
        "predicted"
    )
    return split.later.join(log_ratios, "id", "left").select(
        "id", "subreddit", predicted
    )


def _compute_community_log_probs(train: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each community's log ``prior`` and the log-probability of a word ``unseen`` in it.

    The result is collected and broadcast; its size is bounded by the caller's list of communities.
    """
    vocab_size = counts.select("word").distinct().count() or 1
    unseen_log_prob = F.log(
        _SMOOTHING / (F.zeroifnull("total") + _SMOOTHING * vocab_size)
    )
    return Saved(
        train.groupBy("community")
        .agg(F.log(F.count("*")).alias("prior"))
        .join(
            counts.groupBy("community").agg(F.sum("count").alias("total")),
            "community",
            "left",
        )
        .select("community", "prior", unseen_log_prob.alias("unseen"))
    ).rows


def _compute_word_likelihood_ratios(
    words: DataFrame, counts: DataFrame, communities: DataFrame
) -> DataFrame:
    """Count each id's in-vocabulary words and sum their log-likelihood ratios by community.

    The count is ``n_known``, and the ratios are relative to a word unseen in that community.
    """
    # Decimal sums are order-independent. Rows with a null community count in-vocabulary words.
    log_ratios = counts.select(
        "word", "community", F.log1p(F.col("count") / _SMOOTHING)
    )
    vocab_markers = (
        counts.select("word").distinct().select("word", F.lit(None), F.lit(1.0))
    )
    return (
        lookup_join(
            words,
            log_ratios.union(vocab_markers).toDF("word", "community", "bonus"),
            "word",
        )
        .groupBy("id", "community")
        .agg(F.expr("double(sum(CAST(bonus AS decimal(8, 6)))) AS bonus"))
        .join(F.broadcast(communities), "community", "left")
        .groupBy("id")
        .agg(
            F.expr("max(IF(community IS NULL, bonus, NULL)) AS n_known"),
            F.expr("collect_list(struct(community, prior, unseen, bonus)) AS offers"),
        )
    )


def _fit(estimator: Estimator, train: DataFrame) -> Model:
    """Fit with the training data cached, since a regression makes multiple passes over it."""
    train.cache()
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()
