"""Maintain the latest record for each submission from a stream of repeated crawls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadloom.functions.paths import SUBMISSIONS, is_dump_of
from threadloom.ingest.records import REJECT_COLUMNS, parse_lines
from threadloom.ingest.releases import CRAWL_ORDER, latest_record
from threadloom.profiles import Profile, known_fields
from threadloom.runtime import Saved, run_concurrently
from threadloom.store.dataset import QUARANTINE_TABLE, Transaction, Dataset
from threadloom.streaming.batches import (
    IncrementalTable,
    make_idempotent_handler,
    start,
)

_VALUE_COLUMNS = ("subreddit", "author", "title", "score", "num_comments")
_CRAWL_PROFILE = Profile(
    "crawls", SUBMISSIONS, known_fields("id", *_VALUE_COLUMNS, "retrieved_on")
)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy("id").agg(
        latest_record([*_VALUE_COLUMNS, *CRAWL_ORDER]).alias("row"),
        F.sum("n_records").alias("n_records"),
    )
    return latest_df.select("id", "row.*", "n_records")


# Each row stores its crawl-order columns, so an older record can never overwrite a newer one.
LATEST_SUBMISSIONS = IncrementalTable(
    "latest_submissions",
    f"{_CRAWL_PROFILE.ddl}, file string, line_no bigint, n_records bigint",
    _get_latest_records,
)


def track_latest_versions(
    lines: DataFrame, dataset: Dataset, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of dump lines into ``LATEST_SUBMISSIONS``, quarantining invalid lines."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parsed = Saved(batch_df)
        valid_df = parsed.rows.where("reason IS NULL").withColumn("n_records", F.lit(1))
        invalid_df = parsed.rows.where("reason IS NOT NULL").select(
            *REJECT_COLUMNS[QUARANTINE_TABLE]
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(LATEST_SUBMISSIONS.upsert, txn, _get_latest_records(valid_df)),
            partial(txn.append, QUARANTINE_TABLE, invalid_df),
        )
        parsed.release()

    parsed_df = parse_lines(lines.where(is_dump_of(SUBMISSIONS)), _CRAWL_PROFILE)
    return start(
        parsed_df, make_idempotent_handler(dataset, process_batch), checkpoint, interval
    )
