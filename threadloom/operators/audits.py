"""Completeness and consistency checks for the stored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.dates import utc_year, format_year
from threadloom.operators.threads import merged_replies
from threadloom.operators.versions import merge_versions


def link_integrity(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Count referential integrity violations per community.

    Covers comments that lack a thread or parent, predate their parent, or are their own parent.
    """
    comment_columns = ["subreddit", "link_id", "created_utc"]
    # Aggregate before the join so each thread contributes one row regardless of its size.
    thread_counts = (
        merged_replies(
            submissions, comments, comment_columns, ["created_utc"], how="left"
        )
        .groupBy("subreddit", "link_id")
        .agg(
            F.expr("count(*) AS n_comments"),
            F.expr("count_if(parent_kind IS NULL) AS n_no_parent"),
            F.expr("count_if(created_utc < parent_created_utc) AS n_before_parent"),
            F.expr("count_if(parent_id = id) AS n_own_parent"),
        )
    )
    submission_ids = submissions.selectExpr(
        "id AS link_id", "true AS stored"
    ).distinct()
    return (
        thread_counts.join(submission_ids, "link_id", "left")
        .groupBy("subreddit")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            F.expr("sum(IF(stored, 0, n_comments)) AS n_no_thread"),
            *(F.sum(name).alias(name) for name in thread_counts.columns[3:]),
        )
    )


def comment_count_reconciliation(
    submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Reconcile submissions' ``num_comments`` with stored comment counts per community and year."""
    stored_counts = (
        merge_versions(comments, "link_id")
        .groupBy("link_id")
        .count()
        .toDF("id", "found")
    )
    return (
        merge_versions(submissions, "subreddit", "created_utc", "num_comments")
        .dropna()
        .join(stored_counts, "id", "left")
        .fillna({"found": 0})
        .groupBy("subreddit", utc_year().alias("year"))
        .agg(
            F.expr("count(*) AS n_threads"),
            F.expr("try_sum(num_comments) AS n_declared"),
            F.expr("sum(found) AS n_found"),
            F.expr("count_if(found < num_comments) AS n_short"),
            F.expr("count_if(found > num_comments) AS n_over"),
        )
        .withColumn("year", format_year("year"))
        .withColumn("coverage", F.try_divide("n_found", "n_declared"))
    )
