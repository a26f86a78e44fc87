"""Exact k-core decomposition of the undirected reply network.

A node's degree is an upper bound on its core number, as is the h-index of its neighbours' bounds.
Iterating the h-index converges to the core numbers (Lü et al., 2016), but takes hundreds of steps
because each decrease triggers the next. These cascades occur among nodes with similar bounds, so
each pass partitions the nodes into blocks of consecutive bounds and iterates each block to
convergence in one task. Once no bound drops below k during a pass, the nodes at k or above form
the k-core. The bound k is then final, and later passes skip its nodes.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom.graph.network import AuthorGraph
from threadloom.graph.parts import PartitionedArcs
from threadloom.runtime import Saved, register_module_by_value, create_small_dataframe

register_module_by_value(__name__)

_BLOCKS = (
    StructType().add("bound", "long").add("first", "integer").add("pieces", "integer")
)
# The longest cascades occur among equal bounds, so those nodes share a block of up to this many
# times the normal size.
_EQUAL_BOUND_BLOCKS = 8
# Number of neighbour messages a task sorts per batch, which keeps its working arrays small.
_SLICE_OFFERS = 250_000


def core_numbers(graph: AuthorGraph, block_arcs: int = 2_000_000) -> DataFrame:
    """Compute each author's ``degree`` and ``core_number``.

    A block has up to ``block_arcs`` arcs, or about eight times that if its bounds are all equal.
    """
    bounds = graph.nodes.selectExpr("node", "degree", "degree AS bound")
    prev_checkpoint = None
    prev_counts = {}
    with PartitionedArcs(graph.arcs.select("src", "dst"), graph.hubs) as arcs:
        for iteration in count():
            # No bound exceeds its degree, so n arcs yield fewer than sqrt(2n) distinct bounds.
            sizes = bounds.groupBy("bound").agg(F.count("*"), F.sum("degree")).collect()
            counts = {bound: n_nodes for bound, n_nodes, _ in sizes}
            changed_bounds, prev_counts = (
                _find_changed_bounds(prev_counts, counts),
                counts,
            )
            unconverged = {
                bound: n_arcs for bound, _, n_arcs in sizes if bound in changed_bounds
            }
            if not unconverged:
                break
            blocks = create_small_dataframe(
                graph.session, _plan_blocks(unconverged, block_arcs), _BLOCKS
            )
            block = F.expr(f"first + pmod(hash(node, {iteration}), pieces)")
            assigned = bounds.join(F.broadcast(blocks), "bound", "left").withColumn(
                "block", block
            )
            checkpoint = Saved(_refine_bounds(arcs, assigned))
            if prev_checkpoint:
                prev_checkpoint.release()
            bounds, prev_checkpoint = checkpoint.rows, checkpoint
    cores = graph.nodes.select("node", "author").join(
        bounds.hint("shuffle_hash"), "node"
    )
    return graph.hand_back(cores.selectExpr("author", "degree", "bound AS core_number"))


def _find_changed_bounds(before: dict[int, int], after: dict[int, int]) -> set[int]:
    """Return the bounds k for which the number of nodes at k or above has changed."""
    deltas = Counter(after)
    changed_bounds = set()
    cumulative_delta = 0
    deltas.subtract(before)
    for bound in sorted(deltas, reverse=True):
        if cumulative_delta := cumulative_delta + deltas[bound]:
            changed_bounds.add(bound)
    return changed_bounds


def _plan_blocks(
    arcs_by_bound: dict[int, int], block_arcs: int
) -> list[tuple[int, int, int]]:
    """Return (bound, first block, block count) for each bound. No block spans a power of two."""
    plan = []
    first_block = 0
    n_blocks = 0
    size = 0
    level = 0
    for bound, n_arcs in sorted(arcs_by_bound.items(), reverse=True):
        if size + n_arcs > block_arcs or bound.bit_length() != level:
            first_block = first_block + n_blocks
            size = 0
            level = bound.bit_length()
        n_blocks = math.ceil(n_arcs / (_EQUAL_BOUND_BLOCKS * block_arcs))
        size = size + n_arcs
        plan.append((bound, first_block, n_blocks))
    return plan


def _refine_bounds(arcs: PartitionedArcs, nodes: DataFrame) -> DataFrame:
    """Run one pass over the nodes assigned to a ``block``, leaving other bounds unchanged."""
    joined = arcs.with_values(
        dst=nodes.where("block IS NOT NULL").select("node", "bound", "block"),
        src=nodes.selectExpr("node", "bound AS src_bound", "block AS src_block"),
    )
    blocks = arcs.per_dst(joined, _aggregate_neighbour_bounds).groupBy("block")
    refined = blocks.applyInArrow(
        _converge_block, "node bigint, degree bigint, bound bigint"
    )
    return refined.union(nodes.where("block IS NULL").select(*refined.columns))


def _aggregate_neighbour_bounds(arcs: DataFrame) -> DataFrame:
    # Neighbours outside the block stay fixed, so count them per bound to keep hub rows small.
    group_cols = ["part", "dst", "bound", "block"]
    neighbour_counts = arcs.groupBy(
        *group_cols,
        F.expr("IF(src_block = block, src, NULL) AS neighbour"),
        F.expr("int(least(src_bound, bound)) AS offered"),
    ).agg(F.expr("int(count(*)) AS weight"))
    messages = F.expr("collect_list(struct(neighbour, offered, weight)) AS offers")
    return (
        neighbour_counts.groupBy(*group_cols)
        .agg(messages)
        .selectExpr("block", "dst AS node", "bound", "offers")
    )


def _converge_block(block: pa.Table) -> pa.Table:
    """Lower a block's bounds until convergence, recomputing only neighbours of updated nodes."""
    nodes = block["node"].combine_chunks()
    messages = pc.list_flatten(block["offers"])
    lengths = pc.list_value_length(block["offers"]).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    neighbour, neighbour_bound, weight = messages.flatten()
    neighbour = pc.index_in(neighbour, nodes).fill_null(-1).to_numpy()
    neighbour_bound = neighbour_bound.to_numpy()
    weight = weight.to_numpy()

    bound = block["bound"].to_numpy().copy()
    active = np.arange(len(nodes))
    while len(active):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths[active]) // _SLICE_OFFERS)) + 1
        )
        affected = []
        for batch in np.split(active, split_points):
            batch_offsets = np.cumsum(lengths[batch]) - lengths[batch]
            segment_ids = np.repeat(np.arange(len(batch)), lengths[batch])
            rows = (
                np.arange(len(segment_ids))
                + (offsets[batch] - batch_offsets)[segment_ids]
            )
            src = neighbour[rows]
            values = np.where(src >= 0, bound[src], neighbour_bound[rows])
            new_bound = np.minimum(
                bound[batch],
                _h_indexes(values, weight[rows], segment_ids, batch_offsets),
            )
            is_stale = (
                (new_bound < bound[batch])[segment_ids]
                & (values > new_bound[segment_ids])
                & (src >= 0)
            )
            affected.append(np.unique(src[is_stale]))
            bound[batch] = new_bound
        active = np.unique(np.concatenate(affected))
    degree = np.add.reduceat(weight, offsets, dtype=np.int64)
    return pa.table({"node": nodes, "degree": degree, "bound": bound})


def _h_indexes(
    values: np.ndarray,
    weights: np.ndarray,
    segment_ids: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each segment's h-index: the largest h where values >= h have total weight >= h."""
    order = np.lexsort((-values, segment_ids))
    cum_weights = np.cumsum(weights[order])
    segment_cum_weights = (
        cum_weights - (cum_weights - weights[order])[offsets][segment_ids]
    )
    return np.maximum.reduceat(np.minimum(values[order], segment_cum_weights), offsets)
