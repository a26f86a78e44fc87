"""Keyword and term frequency analysis per community. Deleted and removed comments are excluded."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.dates import format_month, utc_month
from threadloom.functions.text import has_text, words, extract_words
from threadloom.operators.activity import HAS_COMMUNITY_AND_TIME
from threadloom.operators.ranking import top_per_group
from threadloom.operators.skew import lookup_join
from threadloom.runtime import Saved, repartition_small_input


def keyword_trends(comments: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count comments with a whole-word match, and their share, per community, month and keyword."""
    keywords = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    keyword_counts = [
        F.struct(
            F.lit(keyword).alias("keyword"),
            F.count_if(_contains_keyword(keyword)).alias("n_matching"),
        )
        for keyword in keywords
    ]
    monthly_counts = (
        comments.where(HAS_COMMUNITY_AND_TIME)
        .where(has_text("body"))
        .withColumn("lowered", F.lower("body"))
        .groupBy("subreddit", utc_month().alias("month"))
        .agg(F.array(*keyword_counts).alias("counts"), F.count("*").alias("n_comments"))
    )
    return (
        monthly_counts.withColumn("month", format_month("month"))
        .select("subreddit", "month", F.inline("counts"), "n_comments")
        .where("n_matching > 0")
        .withColumn("share", F.expr("n_matching / n_comments"))
    )


def distinctive_terms(comments: DataFrame, k: int = 10, min_uses: int = 5) -> DataFrame:
    """Return each community's top ``k`` terms, ranked by its share of the term's occurrences.

    ``lift`` is the ratio of the term's relative frequency in the community to that in the archive.
    """
    texts = comments.where(F.isnotnull("subreddit") & has_text("body")).select(
        "subreddit", "body"
    )
    materialized = Saved(
        repartition_small_input(texts, "body")
        .select("subreddit", F.explode(extract_words("body")).alias("word"))
        .groupBy("subreddit", F.lower("word").alias("term"))
        .agg(F.count("*").alias("n_uses")),
        n_words=F.sum("n_uses"),
    )
    term_counts = materialized.rows
    global_counts = term_counts.groupBy("term").agg(F.sum("n_uses").alias("n_uses_all"))
    candidates = lookup_join(
        term_counts.where(F.col("n_uses") >= min_uses), global_counts, "term"
    )
    order = [F.expr("n_uses / n_uses_all").desc(), F.desc("n_uses"), "term"]
    community_totals = term_counts.groupBy("subreddit").agg(
        F.sum("n_uses").alias("n_words")
    )
    lift = F.expr("n_uses / n_words") / (
        F.col("n_uses_all") / F.lit(materialized.measured["n_words"])
    )
    return (
        top_per_group(candidates, ["subreddit"], order, k)
        .join(community_totals, "subreddit")
        .select("subreddit", "rank", "term", "n_uses", "n_uses_all", lift.alias("lift"))
    )


def _contains_keyword(keyword: str) -> Column:
    """Match ``keyword`` as a whole word in ``body``, tokenizing only after a substring match."""
    # Exclude Greek sigma from the prefilter: it is the only letter with context-dependent lowercase.
    substring = max(re.split("[σς]", keyword), key=len)
    return F.col("lowered").contains(substring) & F.array_contains(
        words("body"), keyword
    )
