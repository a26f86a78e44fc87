"""Compare a file listing with the ledger of loaded files, using the exact path as the join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.paths import is_dump


def mark_loaded(
    listing_df: DataFrame, ledger_df: DataFrame, failed_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``loaded`` flag, true for files in the ledger or unchanged since a failed load."""
    processed_df = ledger_df.select("file")
    if failed_df is not None:
        processed_df = processed_df.union(
            file_states(listing_df).intersect(failed_df).select("file")
        )
    flagged_df = listing_df.join(
        processed_df.distinct().withColumn("loaded", F.lit(True)), "file", "left"
    )
    return flagged_df.fillna({"loaded": False})


def file_states(listing_df: DataFrame) -> DataFrame:
    """Select the change detection columns: path, size and modification time (null if absent)."""
    modified_expr = (
        "modified_utc"
        if "modified_utc" in listing_df.columns
        else "bigint(NULL) AS modified_utc"
    )
    return listing_df.selectExpr("file", "size_bytes", modified_expr)


def reconcile_ledger(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Assign a ``status`` to every path in the listing or the ledger.

    The status is ``gone`` if no longer listed, ``changed`` if modified after its last load,
    ``current`` if loaded, ``pending`` if it is a dump not yet loaded, and otherwise ``stray``.
    """
    load_stats_df = ledger_df.groupBy("file").agg(
        F.count("*").alias("n_entries"), F.max("load_time").alias("last_load_time")
    )
    status = (
        F.when(F.isnull("size_bytes"), "gone")
        .when(F.col("modified_utc") > F.col("last_load_time"), "changed")
        .when(F.isnotnull("n_entries"), "current")
        .when(is_dump(), "pending")
        .otherwise("stray")
    )
    return listing_df.join(load_stats_df, "file", "full").select(
        "file",
        status.alias("status"),
        F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
        "last_load_time",
        "size_bytes",
        "modified_utc",
    )
