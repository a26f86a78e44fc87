"""Diff or upsert a newer release, which may contain re-crawled records, against a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.errors import ProfileMismatchError
from threadloom.functions.paths import COMMENTS, SUBMISSIONS
from threadloom.ingest.loading import append_history, append_to_ledger, describe_load
from threadloom.ingest.records import REJECT_COLUMNS, parse_lines, read_records
from threadloom.operators.skew import lookup_join
from threadloom.profiles import Profile, get_profile, known_fields
from threadloom.runtime import Saved, file_count_for, run_concurrently
from threadloom.sources.dumps import DumpsLike, as_dumps
from threadloom.store.dataset import Transaction, Dataset
from threadloom.store.layout import append_laid_out

# Ascending sort key for picking the latest record per id. A null crawl time counts as oldest.
CRAWL_ORDER = ("retrieved_on", "file", "line_no")

COMPARED_COLUMNS = {
    SUBMISSIONS: ("author", "score", "title", "selftext"),
    COMMENTS: ("author", "score", "body"),
}


def latest_record(columns: Sequence[Column | str]) -> Column:
    """Aggregate a group into a struct of ``columns`` from its latest record, preserving nulls."""
    return F.max_by(F.struct(*columns), F.struct(*CRAWL_ORDER))


def upsert_release(
    dataset: Dataset, dumps: DumpsLike, kind: str, profile: str | Profile = "full"
) -> None:
    """Upsert a release into a stored table in a single commit.

    The latest record for each id replaces all stored rows with that id, or is inserted. Other rows
    are unchanged. Rerunning the same release is idempotent for both the table and the quarantine.

    A semi join on id finds the folders with matching rows, and only those are rewritten. A
    clustered table keeps its layout. The run is recorded in the ledger and the history.
    """
    profile = get_profile(profile, kind)
    if not profile.prefixed_ids or "id" not in profile.columns:
        raise ProfileMismatchError(
            f"rows of profile {profile.name} need not have an id to merge by"
        )
    history_args = ["upsert", *describe_load(dumps, profile)]
    dumps = as_dumps(dataset.spark, dumps)
    dumps.require(kind)
    change = dataset.change()
    change.declare(profile.table, profile.ddl, profile.name)

    extra_fields = (
        [] if "retrieved_on" in profile.columns else known_fields("retrieved_on")
    )
    parsed = Saved(
        parse_lines(
            dumps.lines(), replace(profile, fields=[*profile.fields, *extra_fields])
        ),
        **{name: F.count_if(F.col("target") == name) for name in REJECT_COLUMNS},
    )
    valid_df = parsed.rows.where("reason IS NULL")
    latest_df = (
        valid_df.groupBy("id")
        .agg(latest_record(profile.columns).alias("row"))
        .select("row.*")
    )
    incoming_ids_df = valid_df.select("id").distinct()
    existing_df = change.read(profile.table)
    if change.table(profile.table).folders:
        matched_df = lookup_join(
            existing_df.select("id", "_metadata.file_path"),
            incoming_ids_df,
            "id",
            "left_semi",
        )
        existing_df = change.take_out(
            profile.table, change.folders_holding(profile.table, matched_df)
        )
    merged_df = latest_df.unionByName(
        lookup_join(existing_df, incoming_ids_df, "id", "left_anti")
    )
    write_table = partial(change.append, profile.table, merged_df, profile.name)
    if change.table(profile.table).cluster_by:
        n_files = file_count_for(
            existing_df.unionByName(valid_df.select(*profile.columns))
        )
        write_table = partial(
            append_laid_out, change, profile.table, merged_df, n_files
        )
    intact_files_df = dumps.files.join(
        parsed.rows.where("line_no IS NULL"), "file", "left_anti"
    )
    run_concurrently(
        dataset.spark,
        write_table,
        partial(append_to_ledger, change, intact_files_df, profile),
        *(
            partial(_append_new_rejects, change, name, parsed.rows)
            for name in REJECT_COLUMNS
            if parsed.measured[name]
        ),
    )
    append_history(change, history_args, profile.table)
    change.commit()
    parsed.release()


def diff_release(
    existing_df: DataFrame, lines_df: DataFrame, kind: str = SUBMISSIONS
) -> DataFrame:
    """Classify a release's latest record for each id as ``added``, ``changed`` or ``unchanged``.

    A record is unchanged if any stored row with that id has the same author, score and text. Both
    sides are reduced to SHA-256 digests of those columns first, so no text is shuffled.
    """
    compared_columns = COMPARED_COLUMNS[kind]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*compared_columns)), 256)).alias(
        "digest"
    )
    profile = Profile(
        "diff", kind, known_fields("id", "subreddit", "retrieved_on", *compared_columns)
    )
    latest_df = (
        read_records(lines_df, profile)
        .select("id", "subreddit", "score", digest, *CRAWL_ORDER)
        .groupBy("id")
        .agg(latest_record(["subreddit", "score", "digest"]).alias("row"))
        .select("id", "row.*")
    )
    existing_stats_df = existing_df.groupBy("id").agg(
        F.max("score").alias("old_score"), F.count("*").alias("n")
    )
    existing_digests_df = existing_df.select(
        "id", digest, F.lit(True).alias("equal")
    ).distinct()
    return (
        latest_df.join(existing_stats_df, "id", "left")
        .join(existing_digests_df, ["id", "digest"], "left")
        .selectExpr(
            "id",
            "subreddit",
            "IF(n IS NULL, 'added', IF(equal, 'unchanged', 'changed')) AS status",
            "old_score",
            "score AS new_score",
        )
    )


def _append_new_rejects(change: Transaction, name: str, parsed: DataFrame) -> None:
    rejects_df = parsed.where(F.col("target") == name).select(*REJECT_COLUMNS[name])
    if name in change.tables:
        rejects_df = rejects_df.join(change.read(name), rejects_df.columns, "left_anti")
    change.append(name, rejects_df)
