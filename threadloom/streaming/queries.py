"""Predefined streaming jobs over a directory of input tables.

Each job backfills a new dataset in three batches, restarting from its checkpoint between batches,
and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.functions.paths import SUBMISSIONS, is_dump_of
from threadloom.sources.tables import read_comments, read_forum, read_table
from threadloom.store.dataset import Dataset
from threadloom.streaming import counts, replies, sessions, versions
from threadloom.streaming.backfill import backfill


def stream_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions and distinct authors per year and subreddit from a stream of dump lines."""
    dataset = Dataset.scratch(spark)
    backfill(
        counts.track_yearly_activity, [_read_submission_lines(spark, data_dir)], dataset
    )
    return counts.YEARLY_ACTIVITY.compact(dataset)


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest crawled version of each submission from a stream of dump lines."""
    dataset = Dataset.scratch(spark)
    backfill(
        versions.track_latest_versions,
        [_read_submission_lines(spark, data_dir)],
        dataset,
    )
    return versions.LATEST_SUBMISSIONS.compact(dataset).drop("file", "line_no")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, comments and threads per subreddit and day from a stream of comments."""
    comments = read_comments(spark, data_dir).select(
        "subreddit", "created_utc", "id", "link_id"
    )
    dataset = Dataset.scratch(spark)
    backfill(counts.track_daily_activity, [comments], dataset)
    return counts.DAILY_ACTIVITY.compact(dataset)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of comments by author."""
    comments = read_comments(spark, data_dir).select("author", "id", "created_utc")
    dataset = Dataset.scratch(spark)
    backfill(sessions.track_author_sessions, [comments], dataset)
    return sessions.AUTHOR_SESSIONS.compact(dataset)


def stream_first_hour_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-hour reply metrics per thread from streams of submissions and comments."""
    submissions, comments = read_forum(spark, data_dir)
    tables = [
        submissions.select("id", "created_utc"),
        comments.select("id", "link_id", "created_utc"),
    ]
    dataset = Dataset.scratch(spark)
    backfill(replies.track_first_hour_replies, tables, dataset)
    return replies.FIRST_HOUR_REPLIES.compact(dataset)


def _read_submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines").where(is_dump_of(SUBMISSIONS))
