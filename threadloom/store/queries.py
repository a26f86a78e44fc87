"""Predefined maintenance jobs over the stored tables in an input folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from threadloom.functions.paths import COMMENTS, KINDS
from threadloom.operators.versions import posts_and_comments
from threadloom.sources.tables import SCHEMAS, read_forum, read_table, table_path
from threadloom.store import directory, extracts, layout, reading, skipping
from threadloom.store.dataset import Dataset
from threadloom.store.repair import deduplicate_table
from threadloom.store.statistics import analyze_dataset
from threadloom.store.transcripts import export_transcripts

POSTERS_WHO_COMMENT = """
SELECT author, n_posts, n_comments
FROM (SELECT author, count(*) AS n_posts FROM submissions WHERE subreddit = :subreddit GROUP BY 1)
JOIN (SELECT author, count(*) AS n_comments FROM comments WHERE subreddit = :subreddit GROUP BY 1)
USING (author)"""

POSTS_BY_CALENDAR = """
SELECT :pattern AS pattern, bucket, subreddit, n_posts, n_authors,
       strftime('%s', first_time) AS first_epoch
FROM (SELECT bucket, subreddit, count(*) AS n_posts, count(DISTINCT author) AS n_authors,
             min(created_utc) AS first_time
      FROM (SELECT *, strftime(:pattern, created_utc) AS bucket FROM submissions)
      GROUP BY bucket, subreddit)"""


def stored_dataset(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = KINDS
) -> Dataset:
    """Create a scratch dataset whose first version is a shallow clone of the stored tables.

    It references the source files until a job writes new ones, and never copies or modifies them.
    """
    dataset = Dataset.scratch(spark)
    txn = dataset.change()
    for kind in kinds:
        txn.adopt(
            kind,
            table_path(data_dir, f"forum_{kind}"),
            SCHEMAS[f"forum_{kind}"],
            "full",
        )
    txn.commit()
    return dataset


def optimize_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the submissions and comments tables for lookups and return the rewritten rows."""
    dataset = stored_dataset(spark, data_dir)
    layout.optimize_layout(dataset)
    return posts_and_comments(*reading.open_forum(dataset))


def layout_skipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the row groups needed by month, author and id lookups before and after clustering."""
    ids_df = read_table(spark, data_dir, "wanted_ids")
    authors_df = read_table(spark, data_dir, "study_authors").select("author")
    lookup_dfs = [
        skipping.build_month_lookups(read_table(spark, data_dir, "month_requests")),
        skipping.build_key_lookups("author", authors_df),
        *(
            skipping.build_key_lookups(key, ids_df)
            for key in ("id", "link_id", "parent_id")
        ),
    ]
    dataset = stored_dataset(spark, data_dir)
    return skipping.compare_layouts(dataset, reduce(DataFrame.union, lookup_dfs))


def analyze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return exact statistics for every column of both tables."""
    return analyze_dataset(stored_dataset(spark, data_dir)).drop("is_exact")


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query for the authors who both posted and commented in ``harbor_talk``."""
    dataset = stored_dataset(spark, data_dir)
    return reading.run_sql(dataset, POSTERS_WHO_COMMENT, {"subreddit": "harbor_talk"})


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the comments table and report how many copies and versions each row had."""
    return deduplicate_table(stored_dataset(spark, data_dir, [COMMENTS]), COMMENTS)


def export_month_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract for each request in ``month_requests`` and return its row counts."""
    requests_df = read_table(spark, data_dir, "month_requests")
    return extracts.export_months(
        Dataset.scratch(spark), requests_df, *read_forum(spark, data_dir)
    )


def sample_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of each subreddit's threads as a dataset and return those threads."""
    return extracts.sample_threads(
        Dataset.scratch(spark), *read_forum(spark, data_dir), share=0.1
    )


def sql_calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate submissions in SQL by week, hour of the week and day of the year."""
    dataset = stored_dataset(spark, data_dir)
    patterns = ("%Y-%W", "%w-%H", "%j")
    result_dfs = (
        reading.run_sql(dataset, POSTS_BY_CALENDAR, {"pattern": pattern})
        for pattern in patterns
    )
    return reduce(DataFrame.union, result_dfs)


def build_key_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the subreddits and time ranges in which each author, id, thread and parent occurs."""
    return directory.build_key_index(stored_dataset(spark, data_dir))


def export_thread_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every thread in reading order and return each item with its position."""
    transcripts_df = export_transcripts(
        stored_dataset(spark, data_dir), Dataset.scratch(spark)
    )
    return transcripts_df.select(
        "kind", "id", "root_id", "position", "depth", "author", "text"
    )
