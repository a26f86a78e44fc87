"""Cluster near-duplicate documents using LSH banding over HyperMinHash sketches.

Documents with identical shingle sets are collapsed into one node. Nodes that match on a band of
registers share a bucket. Candidate pairs from a bucket are filtered by estimated similarity, then
verified on their full shingle sets. Only connectivity matters, so most pairs are never generated:

1. Compare each member with the *pivot* (smallest set) of its best-matching bucket, then with any
   of its other pivots that are still in different components. This resolves a cluster of near
   duplicates of any size with about one comparison per member.
2. In buckets that still span components, prune members with too many unique shingles to reach the
   similarity threshold. This eliminates texts that only share boilerplate.
3. Compare the remaining cross-component pairs exhaustively, in tiles of bounded size. Each tile
   verifies its pairs and merges components incrementally, so it emits fewer edges than members.

No pair that shares a bucket is missed because of capping or sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.llm.arrays import lengths_to_offsets, flatten, concat_ranges, unflatten
from threadloom.llm.components import connected_components
from threadloom.llm.corpus import (
    ROW_KEY,
    decode_doc_id,
    select_keyed_texts,
    map_texts,
    row_key,
)
from threadloom.llm.hyperminhash import (
    N_REGISTERS,
    band_keys,
    band_width,
    estimate_jaccard,
    shingle_sets,
    sketch,
)
from threadloom.operators.skew import HotKeys, find_hot_keys, lookup_join
from threadloom.runtime import Saved

_SKETCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in (*ROW_KEY, "size")}
    | {"fingerprint": pa.binary(), "bands": pa.list_(pa.int64())}
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"node": pa.int64(), "size": pa.int64(), "bands": pa.list_(pa.int64())}
    | {"registers": pa.binary(), "shingles": pa.list_(pa.int64())}
)
_PAIR_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "estimate": pa.float64()}
)
_EDGE_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})
# When sizing tiles, a set counts as one row per this many shingles.
_SHINGLES_PER_ROW = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. ``miss_rate`` is the probability that a pair exactly at the
    threshold shares no bucket. ``tile_rows`` limits the number of sets on each side of a tile and
    does not affect results.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 1e-5
    tile_rows: int = 1024

    @property
    def least_estimate(self) -> float:
        """Minimum estimate for a pair to be verified: five standard errors below the threshold."""
        threshold = self.percent / 100
        return (
            threshold
            - 5 * math.sqrt(threshold * (1 - threshold) / N_REGISTERS)
            - 1 / N_REGISTERS
        )

    def links(
        self, n_shared: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * n_shared >= self.percent * (size_sum - n_shared)


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace, and A-Z are lowercased. The component ID is the smallest
    doc_id in the connected component, and that document is marked as kept.

    A text shorter than one shingle produces a single shingle; null or blank texts produce none and
    never match. Long texts are not truncated. Each row is evaluated on its own text, so duplicate
    rows get identical results. Null doc_ids sort last.
    """
    component_id = decode_doc_id("first.id").alias("component_id")
    return _assign_components(docs, likeness).select(
        decode_doc_id().alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id,
        F.expr("id = first.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all columns, even if that row is duplicated."""
    representatives = _assign_components(docs, likeness).where(
        "id = first.id AND version = first.version"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), *row_key())
    return (
        keyed_docs.join(representatives, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key, its ``size``, and the smallest key in its component as ``first``."""
    texts = select_keyed_texts(docs)
    key_struct = F.struct(*ROW_KEY)
    sketched = map_texts(
        texts, partial(_compute_text_sketches, likeness), _SKETCH_SCHEMA
    )
    sketches = Saved(sketched.withColumn("node", F.monotonically_increasing_id()))
    by_fingerprint = sketches.rows.where("size > 0").groupBy("fingerprint")
    shared_cols = (F.any_value(name).alias(name) for name in ("size", "bands"))
    distinct_sets = by_fingerprint.agg(
        F.min("node").alias("node"), F.min(key_struct).alias("first"), *shared_cols
    )
    nodes = Saved.freeing_shuffles(distinct_sets)
    labels = _find_components(nodes.rows, texts, likeness)

    labeled = _with_component(nodes.rows, labels, "node")
    representatives = labeled.groupBy("component").agg(F.min("first").alias("first"))
    hot_keys = find_hot_keys(labels.rows, "component")
    lookup = lookup_join(
        labeled.select("fingerprint", "component"),
        representatives,
        "component",
        hot=hot_keys,
    )
    keys = sketches.rows.select(*ROW_KEY, "size", "fingerprint")
    joined = lookup_join(keys, lookup, "fingerprint", "left")
    result = Saved(
        joined.select(*ROW_KEY, "size", F.coalesce("first", key_struct).alias("first"))
    )
    for intermediate in sketches, nodes, labels:
        intermediate.release()
    return result.rows


def _find_components(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> Saved:
    """Return the ``component`` label of every ``node`` with at least one edge."""
    members = _find_candidate_buckets(nodes)
    candidate_keys = nodes.select("node", "first.*").join(
        members.rows, "node", "left_semi"
    )
    candidate_texts = texts.join(candidate_keys, ROW_KEY).dropDuplicates(ROW_KEY)
    sets = Saved.freeing_shuffles(
        map_texts(
            candidate_texts,
            partial(_compute_text_sketches, likeness),
            _SHINGLE_SET_SCHEMA,
        )
    )

    pivot_pairs = (
        members.rows.selectExpr("pivot AS src", "node AS dst")
        .where("src != dst")
        .distinct()
    )
    candidate_pairs = Saved(
        _filter_by_estimated_similarity(pivot_pairs, sets.rows, likeness)
    )
    best_pairs = candidate_pairs.rows.groupBy("dst").agg(
        F.max_by("src", "estimate").alias("src")
    )
    labels = _verify_and_merge_pairs(None, best_pairs, sets.rows, likeness)
    labels = _verify_and_merge_pairs(
        labels,
        _filter_cross_component_pairs(candidate_pairs.rows, labels),
        sets.rows,
        likeness,
    )

    unresolved = Saved(
        _filter_multi_component_buckets(members.rows, labels), n=F.count("*")
    )
    if unresolved.measured["n"]:
        matchable = Saved.freeing_shuffles(
            _prune_unmatchable_members(unresolved.rows, sets.rows, likeness)
        )
        labels = _merge_components(
            labels, _find_edges_by_tile(matchable.rows, sets.rows, likeness)
        )
        matchable.release()
    for intermediate in members, sets, candidate_pairs, unresolved:
        intermediate.release()
    return labels


def _find_candidate_buckets(nodes: DataFrame) -> Saved:
    """Return (bucket, node, size, pivot, least_size) for buckets with more than one member."""
    entries = nodes.select(F.explode("bands").alias("bucket"), "node", "size")
    # Rank pivots by one global ordering so that a cluster's buckets share only a few pivots.
    rank = F.shiftleft("size", 32) + F.hash("node")
    bucket_stats = entries.groupBy("bucket").agg(
        F.min_by("node", rank).alias("pivot"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n"),
    )
    # Once materialized, both join sides are plain scans, so Spark can split skewed partitions.
    buckets = Saved.freeing_shuffles(bucket_stats.where("n > 1").drop("n"))
    members = Saved.freeing_shuffles(entries.join(buckets.rows, "bucket"))
    buckets.release()
    return members


def _with_component(
    df: DataFrame, labels: Saved, node_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the ``component`` label for ``node_col``. Isolated nodes use their own ID."""
    joined = lookup_join(
        df, labels.rows.toDF(node_col, "component"), node_col, "left", hot_keys or {}
    )
    return joined.withColumn("component", F.coalesce("component", node_col))


def _filter_cross_component_pairs(pairs: DataFrame, labels: Saved) -> DataFrame:
    src_labeled = _with_component(pairs, labels, "src", find_hot_keys(pairs, "src"))
    labeled = _with_component(
        src_labeled.withColumnRenamed("component", "other"), labels, "dst"
    )
    return labeled.where("component != other")


def _join_endpoints(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Add ``src_<column>`` and ``dst_<column>``. Only ``src``, the pivot, can be a hot key."""
    src, dst = (
        sets.selectExpr(
            f"node AS {side}", *(f"{name} AS {side}_{name}" for name in columns)
        )
        for side in ("src", "dst")
    )
    return lookup_join(pairs.select("src", "dst"), src, "src").join(dst, "dst")


def _filter_by_estimated_similarity(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def estimate_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = (_unpack_sketches(batch, f"{side}_") for side in ("src", "dst"))
            yield pa.record_batch(
                [batch["src"], batch["dst"], estimate_jaccard(*src, *dst)], _PAIR_SCHEMA
            )

    sketch_pairs = _join_endpoints(pairs, sets, "registers", "size")
    estimates = sketch_pairs.mapInArrow(
        estimate_similarity, from_arrow_schema(_PAIR_SCHEMA)
    )
    return estimates.where(F.col("estimate") >= likeness.least_estimate)


def _verify_and_merge_pairs(
    labels: Saved | None, pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> Saved:
    """Verify pairs by exact Jaccard similarity and merge the components they connect."""
    candidates = Saved(pairs.select("src", "dst"), n=F.count("*"))
    if labels and not candidates.measured["n"]:
        candidates.release()
        return labels
    overlaps = _join_endpoints(candidates.rows, sets, "shingles", "size").selectExpr(
        "src",
        "dst",
        "bigint(size(array_intersect(src_shingles, dst_shingles))) AS shared",
        "src_size + dst_size AS sizes",
    )
    verified_pairs = overlaps.where(likeness.links(F.col("shared"), F.col("sizes")))
    merged_labels = _merge_components(labels, verified_pairs)
    candidates.release()
    return merged_labels


def _merge_components(labels: Saved | None, verified_pairs: DataFrame) -> Saved:
    """Update component labels with new (src, dst) edges, releasing any superseded labels."""
    edges = Saved.freeing_shuffles(verified_pairs.select("src", "dst"), n=F.count("*"))
    merged_labels = labels
    if labels is None:
        merged_labels = connected_components(edges.rows, edges.measured["n"])
    elif edges.measured["n"]:
        existing_edges = labels.rows.selectExpr("component AS src", "node AS dst")
        n_edges = edges.measured["n"] + existing_edges.count()
        merged_labels = connected_components(edges.rows.union(existing_edges), n_edges)
        labels.release()
    edges.release()
    return merged_labels


def _filter_multi_component_buckets(members: DataFrame, labels: Saved) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Two-member buckets are skipped because the pivot comparison has already resolved them.
    """
    labeled = _with_component(members, labels, "node")
    is_mixed = F.expr("min(component) < max(component) AND count(*) > 2 AS mixed")
    mixed_buckets = (
        labeled.groupBy("bucket").agg(is_mixed).where("mixed").select("bucket")
    )
    return lookup_join(
        labeled, mixed_buckets, "bucket", "left_semi", find_hot_keys(members, "bucket")
    )


def _prune_unmatchable_members(
    members: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members that could meet the threshold if one set contained all their shared shingles."""
    member_sets = sets.join(members.select("node").distinct(), "node")
    unique_counts = (
        member_sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n_sets"))
        .where("n_sets = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    n_shared = F.col("size") - F.zeroifnull("n_private")
    min_union_size = F.col("size") + F.greatest("least_size", n_shared) - n_shared
    matchable = members.join(unique_counts, "node", "left").where(
        100 * n_shared >= likeness.percent * min_union_size
    )
    row_weight = F.ceil(F.col("size") / _SHINGLES_PER_ROW).alias("room")
    return matchable.select(
        "bucket", "node", "component", n_shared.alias("n_shared"), row_weight
    )


def _find_edges_by_tile(
    members: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified (src, dst) edges that connect all mergeable components in each bucket.

    A bucket's members are hash-partitioned into blocks, with its largest component in the last
    blocks. A tile is a pair of blocks; pairs entirely within the largest component are skipped.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("room").alias("room")
    )
    block_counts = (
        component_sizes.groupBy("bucket")
        .agg(
            F.expr("max(struct(room, component)).component AS largest"),
            F.expr(f"ceil((sum(room) - max(room)) / {likeness.tile_rows}) AS n_outer"),
            F.expr(f"ceil(max(room) / {likeness.tile_rows}) AS n_inner"),
        )
        .where("n_outer > 0")
    )
    block_expr = """IF(component = largest, n_outer + pmod(hash(node), n_inner),
                  pmod(hash(node), n_outer))"""
    partner_expr = (
        "explode(sequence(0, n_outer + IF(component = largest, 0, n_inner) - 1))"
    )
    tiled = (
        lookup_join(members, block_counts, "bucket")
        .join(sets, "node")
        .selectExpr("*", f"{block_expr} AS block", f"{partner_expr} AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile.combine_chunks().to_batches()[0], likeness)

    return tiled.groupBy("bucket", "low", "high").applyInArrow(
        find_edges, from_arrow_schema(_EDGE_SCHEMA)
    )


def _find_tile_edges(tile: pa.RecordBatch, likeness: SimilarityConfig) -> pa.Table:
    """Merge matching components within a tile and return one edge per merge.

    Skips pairs that have too many unique shingles to match or that collide in an earlier band.
    """
    node, block, n_shared = (
        tile[name].to_numpy() for name in ("node", "block", "n_shared")
    )
    bucket, low, high = (tile[name][0].as_py() for name in ("bucket", "low", "high"))
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    earlier_bands = bands[:, : np.argmax(bands[0] == bucket)]
    registers, sizes = _unpack_sketches(tile)
    shingles = tile["shingles"].flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(sizes)
    component = tile["component"].to_numpy().copy()
    is_pending = block == high
    edges = []
    for i in np.flatnonzero(block == low):
        is_pending[i] = False
        can_match = likeness.links(np.minimum(n_shared[i], n_shared), sizes[i] + sizes)
        candidates = np.flatnonzero(
            is_pending & can_match & (component != component[i])
        )
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[i]).all(axis=1)
        ]
        if not len(candidates):
            continue
        estimates = estimate_jaccard(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= likeness.least_estimate]
        overlaps = _count_shared_shingles(shingles, offsets, i, candidates)
        candidates = candidates[likeness.links(overlaps, sizes[i] + sizes[candidates])]
        matched_components, first_idx = np.unique(
            component[candidates], return_index=True
        )
        component[np.isin(component, matched_components)] = component[i]
        edges += ({"src": node[i], "dst": dst} for dst in node[candidates[first_idx]])
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, src_idx: int, dst_indices: np.ndarray
) -> np.ndarray:
    """Count the shingles set ``src_idx`` shares with each of ``dst_indices``. Sets are sorted."""
    src_shingles = shingles[offsets[src_idx] : offsets[src_idx + 1]]
    sizes = offsets[dst_indices + 1] - offsets[dst_indices]
    dst_shingles = shingles[concat_ranges(offsets[dst_indices], sizes)]
    match_idx = np.flatnonzero(
        src_shingles.take(np.searchsorted(src_shingles, dst_shingles), mode="clip")
        == dst_shingles
    )
    return np.diff(np.searchsorted(match_idx, lengths_to_offsets(sizes)))


def _unpack_sketches(
    batch: pa.RecordBatch, prefix: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    data, _ = flatten(batch[f"{prefix}registers"])
    return (
        data.view(np.uint16).reshape(-1, N_REGISTERS),
        batch[f"{prefix}size"].to_numpy(),
    )


def _compute_text_sketches(
    likeness: SimilarityConfig, docs: pa.RecordBatch
) -> Iterator[dict]:
    """Compute all shingle and sketch columns for a batch; callers select the ones they need."""
    hashes, offsets = shingle_sets(docs["data"], likeness.shingle_words)
    registers = sketch(hashes, offsets)
    row_offsets = np.arange(len(docs) + 1)
    keys = band_keys(registers, band_width(likeness.percent / 100, likeness.miss_rate))
    yield dict(zip(docs.schema.names, docs.columns)) | {
        "size": np.diff(offsets),
        "shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
        "fingerprint": [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ],
        "registers": unflatten(registers.tobytes(), row_offsets * registers[0].nbytes),
        "bands": pa.ListArray.from_arrays(row_offsets * keys.shape[1], keys.ravel()),
    }
