"""Measure data skipping by counting the Parquet row groups that each lookup must read.

Row groups are pruned using min/max statistics, read from file footers on the executors. Bloom
filters and the key directory can prune further, so for authors and ids the counts are upper bounds.

A *lookup* is identified by ``access`` and ``value``. It matches rows where ``field`` equals
``wanted`` and, unless ``start`` is null, the timestamp is strictly between ``start`` and ``end``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.errors import TableNotFoundError
from threadloom.filesystem import LOCAL_SCHEME
from threadloom.functions.paths import KINDS
from threadloom.operators.skew import lookup_join
from threadloom.runtime import (
    Saved,
    register_module_by_value,
    run_concurrently,
    create_small_dataframe,
)
from threadloom.sources.listing import locate
from threadloom.store.dataset import Dataset, Snapshot
from threadloom.store.extracts import WEEK_SECONDS, with_month_bounds
from threadloom.store.layout import LOOKUP_KEYS, optimize_layout

register_module_by_value(__name__)

_FIELDS = ("subreddit", *LOOKUP_KEYS)
# Each task compares roughly this many lookups against the same number of row groups.
_BLOCK_ROWS = 50_000
# Fallback min/max bounds for columns without statistics. No UTF-8 string starts with byte 0xFF.
_ANY_TEXT = (b"", b"\xff")
_ANY_TIME = (-(2**63), 2**63 - 1)

_EXTENTS = pa.schema(
    {"field": pa.string(), "low": pa.binary(), "high": pa.binary()}
    | {"first_utc": pa.int64(), "last_utc": pa.int64()}
)
_COUNTS = pa.schema(
    {"lookup": pa.int64(), "n_groups": pa.int64(), "n_read": pa.int64()}
)


def build_month_lookups(requests: DataFrame) -> DataFrame:
    """Build a lookup for each valid subreddit-month request, identified by its ``request_id``."""
    valid = with_month_bounds(requests).where("valid")
    id_cols = "'month' AS access", "string(request_id) AS value"
    return valid.selectExpr(
        *id_cols, "'subreddit' AS field", "subreddit AS wanted", "start", "end"
    )


def build_key_lookups(key: str, values: DataFrame) -> DataFrame:
    """Build a lookup on one of ``LOOKUP_KEYS`` per non-null value in a single-column DataFrame."""
    if key not in LOOKUP_KEYS:
        raise ValueError(f"key must be one of {', '.join(LOOKUP_KEYS)}")
    key_cols = f"'{key}' AS access", "value", f"'{key}' AS field", "value AS wanted"
    null_bounds = "bigint(NULL) AS start", "bigint(NULL) AS end"
    return values.toDF("value").dropna().selectExpr(*key_cols, *null_bounds)


def compare_layouts(dataset: Dataset, lookups: DataFrame) -> DataFrame:
    """Run ``optimize_layout`` and report the row groups each lookup reads before and after.

    Returns one row per distinct lookup and table containing its field: ``kind``, ``access``,
    ``value``, ``n_rows`` (matching rows), ``groups_before`` and ``groups_after`` (the table's total
    row groups), and ``read_before`` and ``read_after`` (row groups that cannot be skipped).
    """
    before = dataset.snapshot()
    optimize_layout(dataset)
    return compare_versions(before, dataset.snapshot(), lookups)


def compare_versions(
    before: Snapshot, after: Snapshot, lookups: DataFrame
) -> DataFrame:
    """Build the ``compare_layouts`` report for any two snapshots without modifying either.

    Matching rows are counted in ``after``.
    """
    kinds = [kind for kind in KINDS if kind in before.tables and kind in after.tables]
    if not kinds:
        raise TableNotFoundError(f"there are no record tables at {after.dataset.path}")
    distinct = lookups.select(
        "access", "value", "field", "wanted", "start", "end"
    ).distinct()
    with_ids = Saved(
        distinct.withColumn("lookup", F.monotonically_increasing_id()), n=F.count("*")
    )

    def build_report(kind: str) -> DataFrame:
        df = after.read(kind)
        result = table_lookups = with_ids.rows.where(F.col("field").isin(df.columns))
        for label, version in ("before", before), ("after", after):
            reads = _count_row_group_reads(
                table_lookups,
                with_ids.measured["n"],
                _read_row_group_stats(version, kind),
            )
            result = result.join(
                reads.toDF("lookup", f"groups_{label}", f"read_{label}"), "lookup"
            )
        return result.join(
            _count_matches(table_lookups, df), "lookup", "left"
        ).selectExpr(
            f"'{kind}' AS kind",
            "access",
            "value",
            "coalesce(n_rows, 0) AS n_rows",
            *"groups_before read_before groups_after read_after".split(),
        )

    reports = run_concurrently(
        after.dataset.spark, *(partial(build_report, kind) for kind in kinds)
    )
    return reduce(DataFrame.union, reports)


def _count_matches(lookups: DataFrame, rows: DataFrame) -> DataFrame:
    """Count matching rows per lookup in one equi-join, exploding month lookups into weekly bins."""
    join_key = F.concat_ws(" ", "field", "week", "wanted").alias("slot")
    weeks = f"explode_outer(sequence(start DIV {WEEK_SECONDS}, end DIV {WEEK_SECONDS})) AS week"
    keyed_lookups = lookups.selectExpr("*", weeks).select(
        join_key, "lookup", "start", "end"
    )
    fields = [name for name in _FIELDS if name in rows.columns]
    keyed_rows = (
        rows.unpivot("created_utc", fields, "field", "wanted")
        .where("wanted IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(field = 'subreddit', created_utc DIV {WEEK_SECONDS}, NULL) AS week",
        )
        .select(join_key, "created_utc")
    )
    in_time_range = "start IS NULL OR created_utc > start AND created_utc < end"
    matches = lookup_join(keyed_rows, keyed_lookups, "slot").where(in_time_range)
    return matches.groupBy("lookup").agg(F.count("*").alias("n_rows"))


def _read_row_group_stats(version: Snapshot, kind: str) -> Saved:
    """Read the min/max value per row group and field, along with the row group's time range."""
    spark = version.dataset.spark
    schema = from_arrow_schema(_EXTENTS)
    if not version.table(kind).folders:
        return Saved(create_small_dataframe(spark, [], schema), n=F.count("*"))
    file_path = F.regexp_replace("_metadata.file_path", LOCAL_SCHEME, "/").alias("file")
    files = version.read(kind).select(file_path).distinct()
    repartitioned = files.repartition(spark.sparkContext.defaultParallelism, "file")
    return Saved(repartitioned.mapInArrow(_read_footers, schema), n=F.count("*"))


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        fs, path = locate(unquote(file))
        footer, stats = pq.read_metadata(path, filesystem=fs), []
        for group in map(footer.row_group, range(footer.num_row_groups)):
            chunks = {
                c.path_in_schema: c for c in map(group.column, range(group.num_columns))
            }
            time_range = _get_min_max(chunks.get("created_utc"), _ANY_TIME)
            stats += (
                (name, *_get_min_max(chunks.get(name), _ANY_TEXT), *time_range)
                for name in _FIELDS
            )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_EXTENTS.names, s)) for s in stats], _EXTENTS
        )


def _get_min_max(chunk: pq.ColumnChunkMetaData | None, default_bounds: tuple) -> tuple:
    """Return a column chunk's min and max, or ``(None, None)`` if it is missing or all null."""
    if chunk is None:
        return None, None
    stats = chunk.statistics
    if stats is None:
        return default_bounds
    if stats.has_min_max:
        return stats.min_raw, stats.max_raw
    return (None, None) if stats.null_count == chunk.num_values else default_bounds


def _count_row_group_reads(
    lookups: DataFrame, n_lookups: int, extents: Saved
) -> DataFrame:
    """Count total and candidate row groups per lookup, splitting both inputs into blocks."""
    n_lookup_blocks, n_stats_blocks = (
        math.ceil(n / _BLOCK_ROWS) or 1 for n in (n_lookups, extents.measured["n"])
    )
    lookup_blocks = lookups.withColumn(
        "wanted", F.col("wanted").cast("binary")
    ).selectExpr(
        "*",
        f"pmod(hash(lookup), {n_lookup_blocks}) AS own",
        f"explode(sequence(0, {n_stats_blocks - 1})) AS other",
    )
    stats_blocks = extents.rows.selectExpr(
        "*",
        f"explode(sequence(0, {n_lookup_blocks - 1})) AS own",
        f"pmod(hash(*), {n_stats_blocks}) AS other",
    )
    block_keys = "field", "own", "other"
    cogrouped = lookup_blocks.groupBy(*block_keys).cogroup(
        stats_blocks.groupBy(*block_keys)
    )
    counts = cogrouped.applyInArrow(
        _count_overlapping_ranges, from_arrow_schema(_COUNTS)
    )
    return counts.groupBy("lookup").sum("n_groups", "n_read")


def _count_overlapping_ranges(lookups: pa.Table, extents: pa.Table) -> pa.Table:
    """Count the ranges containing each value as ``count(low <= value) - count(high < value)``."""
    periods = lookups.group_by(["start", "end"], use_threads=False)
    non_null = extents.filter(pc.field("low").is_valid())
    counts = []
    for period in periods.aggregate(
        [("lookup", "list"), ("wanted", "list")]
    ).to_pylist():
        candidates, values = non_null, np.array(period["wanted_list"], object)
        if period["start"] is not None:
            starts_before_end = pc.field("first_utc") < period["end"]
            candidates = non_null.filter(
                starts_before_end & (pc.field("last_utc") > period["start"])
            )
        lows, highs = (
            np.sort(candidates[bound].to_numpy()) for bound in ("low", "high")
        )
        n_read = lows.searchsorted(values, "right") - highs.searchsorted(values, "left")
        columns = [period["lookup_list"], np.full(len(values), len(extents)), n_read]
        counts.append(pa.record_batch(columns, _COUNTS))
    return pa.Table.from_batches(counts, _COUNTS)
