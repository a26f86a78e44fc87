"""Predefined queries over the file listing stored in a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.plans import ledger
from threadloom.plans.batches import DEFAULT_BATCH_SIZE, plan_batches
from threadloom.plans.selection import classify_files, match_files, resolve_lists
from threadloom.sources.tables import read_table

PATTERNS = (
    "dumps/main/*/*_submissions.zst",
    "dumps/*/vol??/harbor_talk_*",
    "dumps/extra/*/[a-m]*_comments.zst",
    "dumps/*.zst",
)


def discover_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path and size of each listed file that matches any of ``PATTERNS``."""
    listing_df = read_table(spark, data_dir, "dump_files")
    return match_files(listing_df, PATTERNS).select("file", "size_bytes")


def classify_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's community and kind, and whether loaders accept it."""
    return classify_files(read_table(spark, data_dir, "dump_files").select("file"))


def select_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every community list to dump files and flag the names in slice ``10:40:3``."""
    lists_df = read_table(spark, data_dir, "community_lists")
    return resolve_lists(
        lists_df, read_table(spark, data_dir, "dump_files"), part="10:40:3"
    )


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load batches and cumulative progress for the default batch size and for size 20."""
    return plan_batches(
        read_table(spark, data_dir, "dump_files"), DEFAULT_BATCH_SIZE, 20
    )


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as ``pending``, ``current``, ``changed``, ``gone`` or ``stray``."""
    listing_df = read_table(spark, data_dir, "dump_files")
    return ledger.reconcile_ledger(
        listing_df, read_table(spark, data_dir, "loaded_files")
    )
