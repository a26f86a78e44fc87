"""Sessionize author activity from a stream of comments that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadloom.functions.text import is_known_author
from threadloom.store.dataset import Transaction, Dataset
from threadloom.streaming.batches import (
    IncrementalTable,
    make_idempotent_handler,
    running_counts_by_key,
    start,
)

# An inactivity gap longer than this starts a new session.
GAP_SECONDS = 1800


def join_sessions(spans: DataFrame) -> DataFrame:
    """Merge each author's spans (start_utc, end_utc, n_comments) into sessions.

    Spans are merged if they overlap or are at most ``GAP_SECONDS`` apart. Those that start in the
    same 30-minute bucket always share a session and are pre-aggregated before the shuffle. This
    limits the window to 48 rows per author per day, even for a continuously active bot.
    """
    agg_exprs = [
        F.expr("min(start_utc) AS start_utc"),
        F.expr("max(end_utc) AS end_utc"),
        F.expr("sum(n_comments) AS n_comments"),
    ]
    author_window = Window.partitionBy("author").orderBy("start_utc")
    prev_max_end = F.max("end_utc").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("author", F.floor(F.col("start_utc") / GAP_SECONDS))
        .agg(*agg_exprs)
        .withColumn("opens", F.try_subtract("start_utc", prev_max_end) > GAP_SECONDS)
        .withColumn("session", F.count_if("opens").over(author_window))
        .groupBy("author", "session")
        .agg(*agg_exprs)
        .drop("session")
    )


AUTHOR_SESSIONS = IncrementalTable(
    "author_sessions",
    "author string, start_utc bigint, end_utc bigint, n_comments bigint",
    join_sessions,
)


def track_author_sessions(
    comments: DataFrame, dataset: Dataset, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``AUTHOR_SESSIONS`` from a stream of comments.

    Redelivered comments are deduplicated, and a late-arriving comment can merge two stored sessions.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_spans_df = batch_df.where("is_new").selectExpr(
            "author",
            "created_utc AS start_utc",
            "created_utc AS end_utc",
            "1 AS n_comments",
        )
        AUTHOR_SESSIONS.upsert(txn, join_sessions(new_spans_df))

    valid_df = comments.where(is_known_author() & F.isnotnull("created_utc"))
    counts_df = running_counts_by_key(valid_df, ["author", "id", "created_utc"])
    return start(
        counts_df, make_idempotent_handler(dataset, process_batch), checkpoint, interval
    )
