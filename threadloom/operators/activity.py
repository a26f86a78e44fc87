"""Activity metrics by community and time period.

Window functions run over daily or monthly aggregates, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions.dates import (
    epoch_day,
    format_month,
    utc_date,
    utc_month,
    utc_year,
    format_year,
)
from threadloom.functions.text import DELETED, REMOVED, is_known_author
from threadloom.operators.ranking import most_frequent
from threadloom.operators.versions import union_with_kind

HAS_COMMUNITY_AND_TIME = "subreddit IS NOT NULL AND created_utc IS NOT NULL"


def yearly_activity(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count rows and distinct authors, grouped and sorted by ``extra_keys``, UTC year, community."""
    return (
        df.groupBy(*extra_keys, utc_year().alias("year"), "subreddit")
        .agg(
            F.count("*").alias("n_posts"), F.count_distinct("author").alias("n_authors")
        )
        .orderBy(*extra_keys, "year", "subreddit")
        .withColumn("year", format_year("year"))
    )


def activity_span(df: DataFrame) -> DataFrame:
    """Return the UTC dates of each community's earliest and latest rows."""
    return (
        df.groupBy("subreddit")
        .agg(F.min("created_utc").alias("first"), F.max("created_utc").alias("latest"))
        .select(
            utc_date("first").cast("string").alias("first_post"),
            utc_date("latest").cast("string").alias("latest_post"),
            "subreddit",
        )
        .orderBy("subreddit")
    )


def monthly_activity(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Count submissions, comments, known authors and new authors per community and month."""
    activity = union_with_kind(
        submissions, comments, "subreddit", "author", "created_utc"
    ).where(HAS_COMMUNITY_AND_TIME)
    per_author = activity.groupBy(
        "subreddit",
        F.when(is_known_author(), F.col("author")).alias("author"),
        utc_month().alias("month"),
    ).agg(
        F.expr("count_if(kind = 'submissions') AS n_posts"),
        F.expr("count_if(kind = 'comments') AS n_comments"),
    )
    first_month = F.min("month").over(Window.partitionBy("subreddit", "author"))
    return (
        per_author.withColumn("first_month", first_month)
        .groupBy("subreddit", "month")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_comments").alias("n_comments"),
            F.count("author").alias("n_authors"),
            F.expr(
                "count_if(author IS NOT NULL AND month = first_month) AS n_new_authors"
            ),
        )
        .withColumn("month", format_month("month"))
    )


def moderation_summary(comments: DataFrame) -> DataFrame:
    """Count removed, deleted, moderator and controversial comments per community and year."""
    return (
        comments.where(HAS_COMMUNITY_AND_TIME)
        .groupBy("subreddit", utc_year().alias("year"))
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if(F.col("body") == REMOVED).alias("n_removed"),
            F.count_if(F.col("body") == DELETED).alias("n_deleted"),
            F.count_if(F.col("distinguished") == "moderator").alias("n_moderator"),
            F.count_if(F.col("controversiality") == 1).alias("n_controversial"),
        )
        .withColumn("year", format_year("year"))
        .withColumn("removed_share", F.expr("n_removed / n_comments"))
    )


def coverage_gaps(
    submissions: DataFrame,
    comments: DataFrame,
    min_days: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days with no rows, per kind and community.

    ``rows_before`` counts the rows in the ``lookback_days`` before a gap. A high count suggests a
    crawl outage, while a low count suggests an inactive community.
    """
    daily_counts = (
        union_with_kind(submissions, comments, "subreddit", "created_utc")
        .where(HAS_COMMUNITY_AND_TIME)
        .groupBy("kind", "subreddit", epoch_day().cast("bigint").alias("day"))
        .count()
    )
    day_window = Window.partitionBy("kind", "subreddit").orderBy("day")
    window_columns = {
        "next_day": F.lead("day").over(day_window),
        "rows_before": F.sum("count").over(
            day_window.rangeBetween(1 - lookback_days, 0)
        ),
    }
    gaps = daily_counts.withColumns(window_columns).where(
        F.expr("next_day - day") > min_days
    )
    return gaps.selectExpr(
        "kind",
        "subreddit",
        "date_from_unix_date(int(day + 1)) AS first_day",
        "date_from_unix_date(int(next_day - 1)) AS last_day",
        "next_day - day - 1 AS n_days",
        "rows_before",
    )


def activity_bursts(
    comments: DataFrame,
    min_comments: int = 20,
    factor: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Find days reaching ``factor`` times a community's trailing mean, with their top thread."""
    daily_counts = (
        comments.where(HAS_COMMUNITY_AND_TIME)
        .groupBy("subreddit", epoch_day().cast("bigint").alias("day"), "link_id")
        .count()
        .groupBy("subreddit", "day")
        .agg(
            F.sum("count").alias("n_comments"),
            most_frequent("link_id", "count").alias("thread"),
        )
    )
    lookback_window = (
        Window.partitionBy("subreddit").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    day_total = F.col("n_comments")
    lookback_total = F.col("recent")
    return (
        daily_counts.withColumn(
            "recent", F.coalesce(F.sum(day_total).over(lookback_window), F.lit(0))
        )
        .where(
            (day_total >= min_comments)
            & (day_total * lookback_days >= lookback_total * factor)
        )
        .select(
            "subreddit",
            F.expr("date_from_unix_date(int(day)) AS day"),
            "n_comments",
            (lookback_total / lookback_days).alias("baseline"),
            F.col("thread").alias("top_link_id"),
        )
    )
