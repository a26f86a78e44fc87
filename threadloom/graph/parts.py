"""Fixed arc partitioning for iterative algorithms, so that only node values are shuffled.

Arcs are partitioned by ``dst``, so a node's incoming arcs can be aggregated without a shuffle.
Arcs into a hub would skew that partition and are partitioned by ``src`` instead (the hybrid cut
of Chen et al., 2015). A node's value is sent once to each partition that needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.runtime import get_shuffle_partitions


class PartitionedArcs:
    """Arcs (src, dst, ...), shuffled once and cached until the ``with`` block ends."""

    def __init__(self, arcs: DataFrame, hubs: Collection[int]):
        self._n_parts = get_shuffle_partitions(arcs.sparkSession)
        self._hubs = list(hubs)
        partition_key = F.when(F.col("dst").isin(self._hubs), F.col("src")).otherwise(
            F.col("dst")
        )
        partition_id = F.pmod(F.hash(partition_key), F.lit(self._n_parts))
        self._arcs = self._deal(arcs.withColumn("part", partition_id)).persist()
        self._routes: dict[str, DataFrame] = {}

    def __enter__(self) -> PartitionedArcs:
        return self

    def __exit__(self, *_: object) -> None:
        for cached in *self._routes.values(), self._arcs:
            cached.unpersist()

    def with_values(self, **node_values: DataFrame) -> DataFrame:
        """Join node values (one row per ``node``) to the arcs on ``src``, ``dst`` or both."""
        arcs = self._arcs
        for endpoint, df in node_values.items():
            if endpoint not in self._routes:
                routing_table = self._arcs.select("part", endpoint).distinct()
                self._routes[endpoint] = routing_table.repartition(endpoint).persist()
            lookup = df.withColumnRenamed("node", endpoint).hint("shuffle_hash")
            replicated = self._deal(self._routes[endpoint].join(lookup, endpoint))
            arcs = arcs.join(replicated.hint("shuffle_hash"), ["part", endpoint])
        return arcs

    def per_dst(
        self, arcs: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate ``with_values`` output. ``aggregate`` must group by ``part`` and ``dst``."""
        if not self._hubs:
            return aggregate(arcs)
        dst_is_hub = F.col("dst").isin(self._hubs)
        hub_arcs = arcs.where(dst_is_hub).withColumn("part", F.lit(-1))
        return aggregate(arcs.where(~dst_is_hub)).union(aggregate(hub_arcs))

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_parts, "part")
