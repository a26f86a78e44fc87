"""Export subsets of a dataset: monthly extracts and samples of complete threads."""

from __future__ import annotations

import math
import operator
from fractions import Fraction
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.dates import SECONDS_PER_DAY
from threadloom.functions.paths import COMMENTS, KINDS, SUBMISSIONS
from threadloom.operators.lookups import MONTH_COLUMNS
from threadloom.operators.ranking import running_totals
from threadloom.operators.skew import lookup_join
from threadloom.operators.versions import merge_versions
from threadloom.runtime import Saved, rebind_to_session, run_concurrently, clone_session
from threadloom.store.dataset import Dataset

WEEK_SECONDS = 7 * SECONDS_PER_DAY
# Limits on the number of predicates per scan and the number of subreddits per IN list.
_MAX_CONDITIONS, _MAX_LISTED_NAMES = 64, 32


def export_months(
    destination: Dataset,
    requests: DataFrame,
    submissions: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Export each requested subreddit month to its own partition; see ``get_extract_folder``.

    ``requests`` has request_id, subreddit, req_year, req_month and utc_offset_min. Both month
    bounds are exclusive. One join per table serves all requests, and a rerun atomically replaces
    all extracts. Returns each request's ``status`` (written or rejected) and row counts.
    """
    requests_df = with_month_bounds(requests)
    request_weeks_df = _explode_requests_by_week(requests_df)
    scan_filter = build_scan_filter(requests_df.where("valid"))
    join_key = F.expr(f"concat(created_utc DIV {WEEK_SECONDS}, ' ', subreddit)")
    # Each extract writes a file regardless of its size, so use all cores even for small inputs.
    spark_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    txn = destination.change()

    def export_table(kind: str, df: DataFrame) -> None:
        filtered_df = df.where(scan_filter).select(
            *MONTH_COLUMNS[kind], join_key.alias("slot")
        )
        extracts_df = (
            lookup_join(filtered_df, request_weeks_df, "slot")
            .where("created_utc > start AND created_utc < end")
            .select(*MONTH_COLUMNS[kind], "request_id")
            .hint("rebalance", "request_id")
        )
        session = clone_session(destination.spark, spark_conf)
        txn.replace(
            kind, rebind_to_session(extracts_df, session), partition_by=["request_id"]
        )

    run_concurrently(
        destination.spark,
        partial(export_table, SUBMISSIONS, submissions),
        partial(export_table, COMMENTS, comments),
    )
    txn.commit()
    for kind in KINDS:
        counts_df = txn.read(kind).groupBy("request_id").agg(F.count("*").alias(kind))
        requests_df = requests_df.join(counts_df, "request_id", "left")
    return requests_df.selectExpr(
        "request_id",
        "IF(valid, 'written', 'rejected') AS status",
        *(f"IF(valid, coalesce({kind}, 0), NULL) AS n_{kind}" for kind in KINDS),
    )


def with_month_bounds(requests: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and, for valid requests, the ``start`` and ``end`` of the month."""
    is_valid_month = F.col("req_year").between(1970, 9998) & F.col("req_month").between(
        1, 12
    )
    month_start = "IF(valid, make_date(req_year, req_month, 1), NULL)"
    offset_seconds = "60L * coalesce(utc_offset_min, 0)"
    return requests.withColumn(
        "valid", F.isnotnull("subreddit") & is_valid_month
    ).selectExpr(
        "*",
        f"unix_date({month_start}) * {SECONDS_PER_DAY}L - {offset_seconds} AS start",
        f"unix_date(add_months({month_start}, 1)) * {SECONDS_PER_DAY}L - {offset_seconds} AS end",
    )


def _explode_requests_by_week(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per overlapping week to enable an equi-join."""
    weeks = f"sequence(start DIV {WEEK_SECONDS}, end DIV {WEEK_SECONDS})"
    return requests.selectExpr("*", f"explode({weeks}) AS week").selectExpr(
        "request_id", "start", "end", "concat(week, ' ', subreddit) AS slot"
    )


def build_scan_filter(requests: DataFrame) -> Column:
    """Build a pushdown predicate that covers all requests (subreddit, start, end).

    Requests with similar start times share one time range. Each range filters subreddits with
    an IN list if there are few of them, and with a min/max name range otherwise.
    """
    subreddits = F.sort_array(F.collect_set("subreddit"))
    periods = requests.groupBy(F.expr(f"start DIV {4 * WEEK_SECONDS}")).agg(
        F.min("start"),
        F.max("end"),
        F.slice(subreddits, 1, _MAX_LISTED_NAMES + 1),
        F.max("subreddit"),
    )
    periods = sorted(periods.collect())
    predicates = [F.lit(False)]
    for group in batched(periods, math.ceil(len(periods) / _MAX_CONDITIONS) or 1):
        _, starts, ends, name_lists, max_names = zip(*group)
        names = sorted(set().union(*name_lists))
        subreddit = F.col("subreddit")
        is_complete = len(names) <= _MAX_LISTED_NAMES
        name_filter = (
            subreddit.isin(names)
            if is_complete
            else subreddit.between(names[0], max(max_names))
        )
        predicates.append(
            F.col("created_utc").between(min(starts), max(ends)) & name_filter
        )
    return reduce(operator.or_, predicates)


def get_extract_folder(destination: Dataset, request_id: int, kind: str) -> str | None:
    """Return the Parquet folder for a request and record kind. It exists only if it has rows."""
    folders = destination.snapshot().folders(kind)
    return f"{folders[0]}/request_id={request_id}" if folders else None


def select_thread_sample(submissions: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample exactly ``ceil(share * n)`` of each subreddit's ``n`` threads as (id, subreddit).

    Threads are ranked by a seeded hash of their id, and those with the lowest hashes are selected.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    fraction = Fraction(share).limit_denominator(10**6)
    hashed_df = merge_versions(submissions, "subreddit").withColumn(
        "ticket", F.xxhash64(F.lit(seed), "id")
    )
    bucket = F.shiftright("ticket", 52)
    ranked_df = running_totals(
        hashed_df, ["subreddit"], ["ticket", "id"], {"place": F.lit(1)}, bucket
    )
    is_sampled = (F.col("place") - 1) * fraction.denominator < F.col(
        "place_total"
    ) * fraction.numerator
    return ranked_df.where(is_sampled).select("id", "subreddit")


def sample_threads(
    destination: Dataset,
    submissions: DataFrame,
    comments: DataFrame,
    share: float = 0.1,
    seed: int = 0,
    profile: str = "full",
) -> DataFrame:
    """Write a deterministic sample of complete threads as a dataset with the source schema.

    Returns the sampled threads with ``n_comment_rows``, counted from the written output.
    """
    sampled_df = Saved(select_thread_sample(submissions, share, seed)).rows
    txn = destination.change()

    def write_sample(kind: str, df: DataFrame, join_key: str) -> None:
        matched_df = lookup_join(
            df, sampled_df.select(F.col("id").alias(join_key)), join_key, "left_semi"
        )
        txn.replace(kind, matched_df.select(*df.columns), profile)

    run_concurrently(
        destination.spark,
        partial(write_sample, SUBMISSIONS, submissions, "id"),
        partial(write_sample, COMMENTS, comments, "link_id"),
    )
    txn.commit()
    comment_counts_df = txn.read(COMMENTS).groupBy(F.col("link_id").alias("id")).count()
    return sampled_df.join(comment_counts_df, "id", "left").select(
        "id", "subreddit", F.coalesce("count", F.lit(0)).alias("n_comment_rows")
    )
