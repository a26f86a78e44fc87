"""Predefined analytical queries over the tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.functions.dates import month_bounds
from threadloom.operators import (
    activity,
    audiences,
    audits,
    authors,
    coordination,
    links,
    lookups,
    sketches,
    threads,
    vocabulary,
)
from threadloom.sources.tables import (
    read_comments,
    read_forum,
    read_submissions,
    read_table,
)
from threadloom.store.dataset import Dataset

COMMUNITY = "harbor_talk"
KEYWORDS = ("ballot", "harvest", "café")


def preview_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary submissions."""
    return lookups.preview(read_submissions(spark, data_dir))


def comments_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments posted to ``COMMUNITY`` in October 2020."""
    return lookups.comments_in_month(
        read_comments(spark, data_dir), COMMUNITY, 2020, 10
    )


def submissions_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions posted to ``COMMUNITY`` in October 2020."""
    return lookups.submissions_in_month(
        read_submissions(spark, data_dir), COMMUNITY, 2020, 10
    )


def activity_in_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submissions and comments from the last quarter of 2020."""
    start = month_bounds(2020, 10)[0]
    end = month_bounds(2020, 12)[1]
    return lookups.activity_in_time_range(*read_forum(spark, data_dir), start, end)


def author_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all activity for each author in ``study_authors``, numbered chronologically."""
    study_authors = read_table(spark, data_dir, "study_authors")
    return lookups.author_timelines(*read_forum(spark, data_dir), study_authors)


def fetch_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions and comments whose ids are listed in ``wanted_ids``."""
    wanted_ids = read_table(spark, data_dir, "wanted_ids")
    return lookups.fetch_by_ids(*read_forum(spark, data_dir), wanted_ids)


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions and distinct authors per year and community."""
    return activity.yearly_activity(read_submissions(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of each community's first and latest submission."""
    return activity.activity_span(read_submissions(spark, data_dir))


def monthly_community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions, comments, authors and new authors per community and month."""
    return activity.monthly_activity(*read_forum(spark, data_dir))


def moderation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed, deleted, moderator and controversial comments per community and year."""
    return activity.moderation_summary(read_comments(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more days without data, per kind and community."""
    return activity.coverage_gaps(*read_forum(spark, data_dir))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with at least 5x a community's baseline activity, and each day's top thread."""
    return activity.activity_bursts(read_comments(spark, data_dir))


def author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comment count and mean score per community and author."""
    return authors.author_scores(read_comments(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors in ``COMMUNITY`` by comment count."""
    return authors.top_authors(read_comments(spark, data_dir), COMMUNITY)


def top_authors_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten known authors in each community by comment count."""
    return authors.top_authors_per_community(read_comments(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per known author across all communities."""
    return authors.author_profiles(*read_forum(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author retention for each community's yearly cohorts."""
    return authors.author_retention(*read_forum(spark, data_dir))


def author_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors whose primary community changes from one year to the next."""
    return authors.author_migration(read_comments(spark, data_dir))


def participation_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each community's comments are among its authors."""
    return authors.participation_inequality(read_comments(spark, data_dir))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find community pairs whose commenter sets have a Jaccard similarity of at least 10%."""
    return audiences.similar_audiences(read_comments(spark, data_dir), min_percent=10)


def coordinated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of authors who comment within five minutes of each other in multiple threads."""
    return coordination.coordinated_authors(read_comments(spark, data_dir))


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find community pairs that share at least three commenters."""
    return audiences.community_overlap(read_comments(spark, data_dir))


def thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich comments with their submission's title, author and timestamp."""
    submissions, comments = read_forum(spark, data_dir)
    projected = comments.select(
        "id", "link_id", "subreddit", "author", "created_utc", "score", "body"
    )
    return threads.thread_comments(submissions, projected)


def resolve_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich comments with their parent's kind, author and timestamp."""
    submissions, comments = read_forum(spark, data_dir)
    projected = comments.select("id", "parent_id", "subreddit", "author", "created_utc")
    return threads.resolve_parents(submissions, projected)


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each thread's size, participants, reply times and top-scoring comment."""
    return threads.thread_summary(*read_forum(spark, data_dir))


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply latency statistics for submissions and comments in each community."""
    return threads.reply_latency(*read_forum(spark, data_dir))


def flair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize replies between flair groups in each community."""
    return threads.flair_interactions(read_comments(spark, data_dir))


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments whose thread or parent is missing or inconsistent, per community."""
    return audits.link_integrity(*read_forum(spark, data_dir))


def comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site-reported comment counts with stored comments, per community and year."""
    return audits.comment_count_reconciliation(*read_forum(spark, data_dir))


def link_domain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most linked domains in each community."""
    return links.domain_ranking(read_submissions(spark, data_dir))


def link_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cross-posted URL's first community and the time it took to reach another."""
    return links.link_spread(read_submissions(spark, data_dir))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments containing each of the ``KEYWORDS``, per community and month."""
    return vocabulary.keyword_trends(read_comments(spark, data_dir), KEYWORDS)


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms in each community's comments."""
    return vocabulary.distinctive_terms(read_comments(spark, data_dir))


def approx_yearly_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store commenter sketches per community and year, then estimate counts at every level."""
    transaction = Dataset.scratch(spark).change()
    transaction.append(
        "author_sketches", sketches.author_sketches(read_comments(spark, data_dir))
    )
    transaction.commit()
    return sketches.estimate_authors(transaction.read("author_sketches"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each community's comment scores."""
    return sketches.score_quantiles(read_comments(spark, data_dir))


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors who account for at least 0.2% of all comments, with approximate counts."""
    return sketches.frequent_authors(read_comments(spark, data_dir))
