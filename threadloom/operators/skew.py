"""Salted joins for data that is heavily skewed toward one thread, parent, author or file.

Spark's skew join optimization skips joins where one side comes directly from an aggregation. That
is the common case here: a large table is joined to a lookup just aggregated to one row per key.
"""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom.runtime import (
    MIB,
    estimated_bytes,
    get_shuffle_partitions,
    create_small_dataframe,
)

# Session config key: inputs below this many bytes cannot overload a task and skip skew handling.
MIN_SKEWED_BYTES = "spark.threadloom.skew.minBytes"

_SAMPLE_BYTES_PER_PARTITION = 64 << 10

HotKeys = dict[Any, int]


def _fits_single_partition(df: DataFrame) -> bool:
    """Return True if the estimated size of ``df`` is too small for skew to matter."""
    min_bytes = int(df.sparkSession.conf.get(MIN_SKEWED_BYTES, str(16 * MIB)))
    return estimated_bytes(df) < min_bytes


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Map each hot value of ``key``, including null, to the number of salt buckets it needs.

    A key is hot if it would fill more than half a shuffle partition, so there are at most twice
    as many hot keys as partitions. Detection uses a sample, which affects balance but not results.
    """
    if _fits_single_partition(df):
        return {}
    size_bytes = estimated_bytes(df)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0, max(1e-4, n_partitions * _SAMPLE_BYTES_PER_PARTITION / max(size_bytes, 1))
    )
    key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("n"), F.grouping(key).alias("is_total"))
        .orderBy(F.desc("is_total"), F.desc("n"))
        .take(2 * n_partitions + 1)
    )
    buckets_per_key = {
        row[0]: math.ceil(2 * n_partitions * row.n / key_counts[0].n)
        for row in key_counts[1:]
    }
    # Salt buckets are hash-partitioned, so double their number to even out collisions.
    return {value: 2 * count for value, count in buckets_per_key.items() if count > 1}


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has one or a few rows per ``key``.

    Hot keys are salted to spread their rows across tasks, and their lookup rows are replicated
    for each salt value. ``how`` is inner, left, left_semi or left_anti. If ``df`` is expensive to
    compute, pass the ``hot`` keys of its source table.
    """
    if hot is None and not _fits_single_partition(df) and not will_be_broadcast(lookup):
        hot = find_hot_keys(df, key)
    if not hot:
        return df.join(lookup, key, how)
    schema = StructType().add("_hot", df.schema[key].dataType).add("_pieces", "integer")
    bucket_counts = F.broadcast(
        create_small_dataframe(df.sparkSession, list(hot.items()), schema)
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined = side.join(bucket_counts, F.col(key).eqNullSafe(F.col("_hot")), "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_hot", "_pieces")

    # Hashing the input partition id spreads identical rows too, and is stable across task retries.
    # Identify records by id and timestamp only, so that the other columns can still be pruned.
    hash_cols = [name for name in ("id", "created_utc") if name in df.columns] or ["*"]
    hash_expr = f"hash(spark_partition_id(), {', '.join(hash_cols)})"
    salted = add_salt(df, f"IF(_pieces IS NULL, 0, pmod({hash_expr}, _pieces))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def will_be_broadcast(lookup: DataFrame) -> bool:
    """Return True if ``lookup`` fits the auto-broadcast threshold, making join skew harmless."""
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(lookup) <= sql_conf.autoBroadcastJoinThreshold()
