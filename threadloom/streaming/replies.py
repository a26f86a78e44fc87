"""First-hour reply metrics per thread, from a stream-stream join of submissions and comments.

Either side may arrive arbitrarily late, so the join keeps both in state indefinitely. State is
keyed by thread and time bucket, so a batch reads only the keys it touches, even as history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadloom.store.dataset import Transaction, Dataset
from threadloom.streaming.batches import (
    IncrementalTable,
    make_idempotent_handler,
    start,
)

WINDOW_SECONDS = 3600

# Wider time buckets duplicate fewer submissions, but put more of a thread under the same join keys.
_WINDOWS_PER_PERIOD = 6

# Each update covers only the comments and delays not previously seen for a thread.
FIRST_HOUR_REPLIES = IncrementalTable(
    "first_hour_replies",
    "id string, created_utc bigint, n_replies bigint, first_reply_s bigint",
    lambda df: df.groupBy("id", "created_utc").agg(
        F.sum("n_replies").alias("n_replies"),
        F.min("first_reply_s").alias("first_reply_s"),
    ),
)


def track_first_hour_replies(
    submissions: DataFrame,
    comments: DataFrame,
    dataset: Dataset,
    checkpoint: str,
    interval: str | None = None,
    lanes: int = 4,
) -> StreamingQuery:
    """Maintain ``FIRST_HOUR_REPLIES``: distinct reply count and minimum delay per submission.

    Comments in the same thread and time bucket are salted across ``lanes`` join keys, with the
    submission replicated to each. ``lanes`` must not change for the lifetime of the checkpoint.
    """
    hour = f"created_utc DIV {WINDOW_SECONDS}"
    min_salt = f"({hour}) DIV {_WINDOWS_PER_PERIOD} * {lanes}"
    max_salt = f"({hour} + 1) DIV {_WINDOWS_PER_PERIOD} * {lanes} + {lanes - 1}"
    # Salt values (the lane column) are consecutive across time buckets. Only submissions in a
    # bucket's last hour are also replicated to the next bucket.
    salted_posts = (
        submissions.select("id", "created_utc")
        .dropna()
        .distinct()
        .selectExpr("*", f"explode(sequence({min_salt}, {max_salt})) AS lane")
    )
    salted_replies = comments.selectExpr(
        "link_id", "id", "created_utc", f"{min_salt} + pmod(hash(id), {lanes})"
    ).toDF("id", "reply", "time", "lane")
    # Each comment is counted once, but each of its versions may have a different delay.
    facts_expr = """inline(array(struct(reply, bigint(NULL) AS delay),
                            struct(string(NULL) AS reply, delay)))"""
    new_facts = (
        salted_posts.join(salted_replies.dropna(), ["id", "lane"])
        .withColumn("delay", F.try_subtract("time", "created_utc"))
        .where(f"delay BETWEEN 0 AND {WINDOW_SECONDS}")
        .selectExpr("id", "created_utc", facts_expr)
        .distinct()
    )
    on_batch = make_idempotent_handler(dataset, _apply_batch)
    # An availableNow job restarts often with both inputs in state, so avoid changelog replay.
    return start(
        new_facts, on_batch, checkpoint, interval, mode="append", snapshots=not interval
    )


def _apply_batch(change: Transaction, new_facts: DataFrame) -> None:
    updates = new_facts.groupBy("id", "created_utc").agg(
        F.count("reply").alias("n_replies"), F.min("delay").alias("first_reply_s")
    )
    FIRST_HOUR_REPLIES.upsert(change, updates)
