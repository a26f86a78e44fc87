"""Base views of the submissions and comments tables, shared by several analyses.

Loads are append-only, so an id may appear in multiple rows, which may or may not be identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.paths import COMMENTS, SUBMISSIONS


def merge_versions(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by id, taking the maximum non-null value of each of ``columns``."""
    return df.groupBy("id").agg(*(F.max(column).alias(column) for column in columns))


def union_with_kind(
    submissions: DataFrame, comments: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union the given columns of both tables, with a leading ``kind`` column naming the source."""
    return submissions.select(F.lit(SUBMISSIONS).alias("kind"), *columns).union(
        comments.select(F.lit(COMMENTS).alias("kind"), *columns)
    )


def parent_candidates(
    submissions: DataFrame, comments: DataFrame, *columns: str
) -> DataFrame:
    """Return all possible parents as ``parent_id``, ``parent_kind`` and ``parent_<column>``.

    Rows are deduplicated by id, and a submission takes priority over comments with the same id.
    """
    # max(kind) is 'submissions' if the id has any, so one aggregation deduplicates and prioritizes.
    is_post = F.col("kind") == SUBMISSIONS
    has_post = F.max("kind") == SUBMISSIONS
    merged_cols = (
        F.when(has_post, F.max(F.when(is_post, F.col(column))))
        .otherwise(F.max(column))
        .alias(f"parent_{column}")
        for column in columns
    )
    return (
        union_with_kind(submissions, comments, F.col("id").alias("parent_id"), *columns)
        .groupBy("parent_id")
        .agg(F.max("kind").alias("parent_kind"), *merged_cols)
    )


def posts_and_comments(
    submissions: DataFrame, comments: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union both tables. ``text`` is a submission's selftext or a comment's body."""
    null_string = F.lit(None).cast("string")
    return union_with_kind(
        submissions.withColumns(
            {
                "link_id": null_string,
                "parent_id": null_string,
                "text": F.col("selftext"),
            }
        ),
        comments.withColumns({"title": null_string, "text": F.col("body")}),
        *"subreddit id author created_utc score link_id parent_id title text".split(),
        *extra_cols,
    )
