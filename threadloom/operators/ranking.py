"""Ranks and running totals within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.runtime import Saved


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Only candidate rows are shuffled to a group's task. Spark's window group limit optimization
    handles this for ``k`` up to the configured threshold. Above it, each group is first split
    into 256 hash buckets and reduced to the top ``k`` rows per bucket.
    """

    def select_top_k(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(df, *group, F.pmod(F.hash(*df.columns), F.lit(256)))
    return select_top_k(df, *group).withColumn("rank", F.col("rank").cast("bigint"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    )[value_col]


def partition_by_range(
    df: DataFrame, order: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order`` into partitions of similar size."""
    # Break ties by input partition id so that large runs of identical rows are split too.
    tagged = df.withColumn("_source", F.spark_partition_id())
    return tagged.repartitionByRange(
        *([n_partitions] if n_partitions else []), *order, "_source"
    ).drop("_source")


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    bucket: Column | None = None,
) -> DataFrame:
    """Compute inclusive running totals per group without shuffling a whole group to one task.

    For each name in ``values``, adds the running total as ``<name>`` and the group total as
    ``<name>_total``. Groups are split into range buckets, each summed independently and offset by
    the totals of the preceding buckets. ``bucket`` must be non-decreasing in ``order``. By default,
    bucket boundaries are sampled and the rows materialized so all readers see the same buckets.
    """
    if bucket is None:
        partitioned = partition_by_range(df, [*group, *order])
        df = Saved(partitioned.withColumn("_band", F.spark_partition_id())).rows
    else:
        df = df.withColumn("_band", bucket)
    # A struct key makes the join null-safe, so groups with null keys are preserved.
    join_key = F.struct(*group, "_band").alias("_key")
    bucket_totals = df.groupBy(*group, "_band").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_totals.select(
        join_key,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )
    running_window = (
        Window.partitionBy("_key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(f"_{name}") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        df.select("*", join_key)
        .join(offsets, "_key")
        .withColumns(totals)
        .drop("_band", "_key", *(f"_{name}" for name in values))
    )
