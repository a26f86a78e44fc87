"""Exact counts and distinct counts over streams.

The state store holds one small entry per distinct value rather than a set per group. This spreads a
subreddit of any size across all tasks, and a batch touches only the entries for its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadloom.functions.dates import utc_date, utc_year, format_year
from threadloom.functions.paths import SUBMISSIONS, is_dump_of
from threadloom.ingest.records import REJECT_COLUMNS, parse_lines
from threadloom.operators.activity import HAS_COMMUNITY_AND_TIME
from threadloom.profiles import Profile, known_fields
from threadloom.runtime import Saved
from threadloom.store.dataset import QUARANTINE_TABLE, Transaction, Dataset
from threadloom.streaming.batches import (
    IncrementalTable,
    make_idempotent_handler,
    running_counts_by_key,
    start,
)

# Every row is also counted under the 'rows' measure, so a group's max n_seen is its row count.
# Updates store row counts as running totals and distinct counts as deltas.
YEARLY_ACTIVITY = IncrementalTable(
    "yearly_activity",
    "year string, subreddit string, n_posts bigint, n_authors bigint",
    lambda df: df.groupBy("year", "subreddit").agg(
        F.max("n_posts").alias("n_posts"), F.sum("n_authors").alias("n_authors")
    ),
)
DAILY_ACTIVITY = IncrementalTable(
    "daily_activity",
    "subreddit string, day date, n_rows bigint, n_comments bigint, n_threads bigint",
    lambda df: df.groupBy("subreddit", "day").agg(
        F.max("n_rows").alias("n_rows"),
        F.sum("n_comments").alias("n_comments"),
        F.sum("n_threads").alias("n_threads"),
    ),
)

_YEARLY_PROFILE = Profile(
    "yearly", SUBMISSIONS, known_fields("subreddit", "author", "created_utc")
)


def track_yearly_activity(
    lines: DataFrame, dataset: Dataset, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain submission and distinct author counts in ``YEARLY_ACTIVITY`` from dump lines.

    Invalid lines pass through the aggregation as separate keys to avoid parsing the stream twice.
    They are written to the dataset's quarantine table in the same commit.
    """
    bad_line = f"IF(reason IS NULL, NULL, struct({', '.join(REJECT_COLUMNS[QUARANTINE_TABLE])})) AS bad"
    facts = parse_lines(lines.where(is_dump_of(SUBMISSIONS)), _YEARLY_PROFILE).select(
        utc_year().alias("year"),
        "subreddit",
        F.expr(bad_line),
        F.expr("explode(map('rows', '', 'author', author)) AS (measure, value)"),
    )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        counts = batch.groupBy(
            format_year("year").alias("year"), "subreddit", "bad"
        ).agg(
            F.expr("max(n_seen) AS n_posts"),
            F.expr("count_if(measure = 'author' AND is_new) AS n_authors"),
        )
        materialized = Saved(counts)
        YEARLY_ACTIVITY.upsert(txn, materialized.rows.where("bad IS NULL").drop("bad"))
        txn.append(
            QUARANTINE_TABLE, materialized.rows.where("bad IS NOT NULL").select("bad.*")
        )
        materialized.release()

    key_counts = running_counts_by_key(facts.where("value IS NOT NULL"), facts.columns)
    return start(
        key_counts, make_idempotent_handler(dataset, apply_batch), checkpoint, interval
    )


def track_daily_activity(
    comments: DataFrame, dataset: Dataset, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_ACTIVITY`` from a comment stream: rows, distinct comments and threads."""
    facts = comments.where(HAS_COMMUNITY_AND_TIME).select(
        "subreddit",
        utc_date().alias("day"),
        F.expr(
            "explode(map('rows', '', 'comment', id, 'thread', link_id)) AS (measure, value)"
        ),
    )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        counts = batch.groupBy("subreddit", "day").agg(
            F.expr("max(n_seen) AS n_rows"),
            F.expr("count_if(measure = 'comment' AND is_new) AS n_comments"),
            F.expr("count_if(measure = 'thread' AND is_new) AS n_threads"),
        )
        DAILY_ACTIVITY.upsert(txn, counts)

    key_counts = running_counts_by_key(facts.where("value IS NOT NULL"), facts.columns)
    return start(
        key_counts, make_idempotent_handler(dataset, apply_batch), checkpoint, interval
    )
