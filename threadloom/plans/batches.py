"""Split a file listing into batches for a resumable load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions.paths import COMMENTS, SUBMISSIONS, dump_kind, is_dump
from threadloom.operators.ranking import running_totals

DEFAULT_BATCH_SIZE = 10_000

# Batched loads process the kinds in this order, which is also alphabetical.
LOAD_ORDER = (COMMENTS, SUBMISSIONS)

_MAX_SIMPLE_SORT_FILES = 100_000


def plan_batches(listing: DataFrame, *batch_sizes: int | Column) -> DataFrame:
    """Plan a batched load of the dump files in ``listing``, once for each batch size.

    Files of each kind are sorted by path and split into batches numbered from 1. ``rank`` orders
    the files in a batch by descending size. ``cum_bytes`` and ``pct_done`` give the overall load
    progress after each file.
    """
    files = listing.where(is_dump()).select(
        "file", dump_kind().alias("kind"), "size_bytes"
    )
    with_totals = running_totals(
        files,
        group=[],
        order=["kind", "file"],
        values={
            "bytes": F.col("size_bytes"),
            **{kind: (F.col("kind") == kind).cast("int") for kind in LOAD_ORDER},
        },
    )
    sizes = F.array(
        *(F.lit(size).cast("bigint") for size in batch_sizes or [DEFAULT_BATCH_SIZE])
    )
    position_expr = f"IF(kind = '{COMMENTS}', {COMMENTS}, {SUBMISSIONS})"
    batched = with_totals.withColumn("batch_size", F.explode(sizes)).withColumn(
        "batch", F.expr(f"({position_expr} - 1) DIV batch_size + 1")
    )
    # Batches follow path order, so a batch's byte offset is the offset of its first path.
    batch_window = Window.partitionBy("batch_size", "kind", "batch")
    size_desc_window = batch_window.orderBy(F.desc("size_bytes"), F.desc("file"))
    batch_offset = F.min(F.col("bytes") - F.col("size_bytes")).over(batch_window)
    progress_cols = {
        "rank": F.row_number().over(size_desc_window).cast("bigint"),
        "cum_bytes": batch_offset + F.sum("size_bytes").over(size_desc_window),
    }
    return batched.withColumns(progress_cols).selectExpr(
        *"batch_size file kind batch rank size_bytes cum_bytes".split(),
        "try_divide(100D * cum_bytes, bytes_total) AS pct_done",
    )


def assign_batch_numbers(
    listing: DataFrame, batch_sizes: Mapping[str, int], n_files: int
) -> DataFrame:
    """Assign files to batches, returning only what a loader needs: file, size_bytes, kind, batch."""
    size_expr = (
        f"IF(kind = '{COMMENTS}', {batch_sizes[COMMENTS]}, {batch_sizes[SUBMISSIONS]})"
    )
    if n_files > _MAX_SIMPLE_SORT_FILES:
        return plan_batches(listing, F.expr(size_expr)).select(
            "file", "size_bytes", "kind", "batch"
        )
    batch_expr = f"(row_number() OVER (PARTITION BY kind ORDER BY file) - 1) DIV {size_expr} + 1 AS batch"
    return listing.select("file", "size_bytes", dump_kind().alias("kind")).selectExpr(
        "*", batch_expr
    )
