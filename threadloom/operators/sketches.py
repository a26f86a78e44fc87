"""Sketch-based approximations for queries whose exact result would shuffle the whole archive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.dates import utc_year, format_year

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def author_sketches(comments: DataFrame) -> DataFrame:
    """Compute the comment count and a HyperLogLog ``sketch`` of authors per community and year.

    Sketches from separate loads can be stored in one table; ``estimate_authors`` merges them.
    """
    # Hash first so that an empty author name is counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author"), _SKETCH_BITS)
    return (
        comments.where(
            "subreddit IS NOT NULL AND created_utc IS NOT NULL AND author IS NOT NULL"
        )
        .groupBy("subreddit", utc_year().alias("year"))
        .agg(F.count("*").alias("n_comments"), sketch.alias("sketch"))
        .withColumn("year", format_year("year"))
    )


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per community and year, per community, per year and overall."""
    level_expr = "elt(int(grouping_id()) + 1, 'subreddit_year', 'subreddit', 'year', 'all') AS level"
    return (
        sketches.cube("subreddit", "year")
        .agg(
            F.expr(level_expr),
            F.sum("n_comments").alias("n_comments"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_authors"),
        )
        .select("level", "subreddit", "year", "n_comments", "approx_authors")
    )


def score_quantiles(comments: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each community's p50, p90 and p99 scores to within the relative ``rank_error``."""
    quantiles = F.percentile_approx(
        "score", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        comments.where("subreddit IS NOT NULL AND score IS NOT NULL")
        .groupBy("subreddit")
        .agg(F.count("*").alias("n_scores"), quantiles.alias("q"))
        .selectExpr(
            "subreddit", "n_scores", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def frequent_authors(comments: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find authors with at least ``min_share`` of all comments, using a frequent-items sketch.

    Authors below ``min_share / 2`` are never reported, and the count error is under
    ``min_share / 4`` of all comments. Each task emits one sketch, sized only by ``min_share``.
    """
    # The sketch's error is at most 3.5 * N / slots, and it has more slots than tracked items.
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    return (
        comments.where("author IS NOT NULL")
        .selectExpr(
            "count(*) AS n",
            f"approx_top_k(author, {top_k}, {max_items_tracked}) AS top",
        )
        .selectExpr("n", "inline(top) AS (author, approx_count)")
        .where(F.col("approx_count") >= F.col("n") * (0.75 * min_share))
        .drop("n")
    )
