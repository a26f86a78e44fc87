"""Joins and aggregations that relate comments to their threads and parents.

The lookup side is deduplicated by id first (see ``merge_versions``), so joins never fan out.
Ids must include their prefixes, as they do when read with ``open_forum``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import is_known_author
from threadloom.operators.ranking import running_totals
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.operators.versions import merge_versions, parent_candidates
from threadloom.runtime import Saved


def thread_comments(
    submissions: DataFrame, comments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich each comment with its submission's post_title, post_author and post_created_utc.

    With ``how="left"``, comments without a matching submission are kept.
    """
    posts = merge_versions(submissions, "title", "author", "created_utc").toDF(
        "link_id", "post_title", "post_author", "post_created_utc"
    )
    joined = lookup_join(comments, posts, "link_id", how)
    return joined.select(*comments.columns, *posts.columns[1:])


def resolve_parents(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Enrich each comment with its parent's kind, author and timestamp, or nulls if unmatched."""
    parents = parent_candidates(submissions, comments, "author", "created_utc")
    resolved = lookup_join(comments, parents, "parent_id", "left")
    return resolved.select(*comments.columns, *parents.columns[1:])


def merged_replies(
    submissions: DataFrame,
    comments: DataFrame,
    reply_cols: Sequence[str],
    parent_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Deduplicate comments by id, keeping ``reply_cols`` and joining in ``parent_cols``."""
    replies = merge_versions(comments, "parent_id", *reply_cols)
    parents = parent_candidates(submissions, comments, *parent_cols)
    return lookup_join(
        replies, parents, "parent_id", how, find_hot_keys(comments, "parent_id")
    )


def thread_summary(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return comment and author counts, reply times and the top-scoring comment per submission."""
    # ~score reverses the order like -score, but cannot overflow.
    best_comment_expr = "min(IF(score IS NULL, NULL, struct(~score, id))).id"
    thread_stats = (
        merge_versions(
            comments, "link_id", "parent_id", "author", "created_utc", "score"
        )
        .groupBy("link_id")
        .agg(
            F.count("*").alias("n_comments"),
            F.expr("count_if(parent_id = link_id) AS n_top_level"),
            F.count_distinct(F.when(is_known_author(), F.col("author"))).alias(
                "n_authors"
            ),
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
            F.expr(f"{best_comment_expr} AS best_comment_id"),
        )
        .withColumnRenamed("link_id", "id")
    )
    posts = merge_versions(submissions, "subreddit", "created_utc")
    return posts.join(thread_stats, "id", "left").selectExpr(
        "id",
        "subreddit",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_comments", "n_top_level", "n_authors")
        ),
        "try_subtract(first_utc, created_utc) AS first_reply_s",
        "try_subtract(last_utc, created_utc) AS last_reply_s",
        "best_comment_id",
    )


def reply_latency(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the mean, exact median and p90 reply latency per community and parent kind."""
    replies = merged_replies(
        submissions, comments, ["subreddit", "created_utc"], ["created_utc"]
    )
    group_cols = ["subreddit", "parent_kind"]
    histogram = Saved(
        replies.withColumn("delay", F.try_subtract("created_utc", "parent_created_utc"))
        .where("subreddit IS NOT NULL AND delay >= 0")
        .groupBy(*group_cols, "delay")
        .agg(F.count("*").alias("n"))
    ).rows
    # For delays of up to D seconds, this gives sqrt(D) buckets of at most 2 * sqrt(D) values each.
    bucket = F.floor(F.sqrt("delay"))
    return (
        running_totals(histogram, group_cols, ["delay"], {"place": F.col("n")}, bucket)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS n_replies"),
            F.expr("sum(double(delay) * n) / sum(n) AS mean_s"),
            F.expr("min(delay) FILTER (WHERE 2 * place >= place_total) AS median_s"),
            F.expr("min(delay) FILTER (WHERE 10 * place >= 9 * place_total) AS p90_s"),
        )
    )


def flair_interactions(comments: DataFrame) -> DataFrame:
    """Compute reply count, controversial count and mean score per community and flair pair."""
    merged = merge_versions(
        comments,
        "subreddit",
        "parent_id",
        "author_flair_text",
        "controversiality",
        "score",
    )
    flaired = merged.withColumn("flair", F.lower(F.trim("author_flair_text"))).where(
        "flair != ''"
    )
    replies = flaired.where("subreddit IS NOT NULL AND parent_id != id")
    parents = flaired.selectExpr("id AS parent_id", "flair AS parent_flair")
    return (
        lookup_join(
            replies, parents, "parent_id", hot=find_hot_keys(comments, "parent_id")
        )
        .groupBy("subreddit", "flair", "parent_flair")
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if(F.col("controversiality") == 1).alias("n_controversial"),
            F.avg("score").alias("avgscore"),
        )
    )
