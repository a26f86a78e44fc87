"""Vectorized routines that traverse one bounded chunk of the reply graph inside a task.

Replies almost never cross threads, so Spark sorts the edges by thread and time and splits them
into chunks. These routines resolve the edges within a chunk, leaving only cross-chunk edges for
joins. Results never depend on the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadloom.operators.ranking import partition_by_range
from threadloom.runtime import register_module_by_value

register_module_by_value(__name__)

DEFAULT_CHUNK_ROWS = 1_000_000


def map_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    chunk_rows: int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to the ``columns`` of consecutive chunks of at most ``chunk_rows`` rows.

    Callers that know the row count can set ``n_tasks`` to launch only as many tasks as needed.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= chunk_rows:
                table = pa.Table.from_batches(buffer)
                yield from func(table[:chunk_rows]).to_batches()
                buffer = table[chunk_rows:].to_batches()
        if sum(map(len, buffer)):
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    # Sort by all columns so that a retried task produces identical chunks.
    partitioned = (
        df.repartition(1) if n_tasks == 1 else partition_by_range(df, order_by, n_tasks)
    )
    ordered = partitioned.sortWithinPartitions(*order_by, *columns)
    return ordered.select(*columns).mapInArrow(process_partition, schema)


ANCESTOR_SCHEMA = "id string, parent_id string, chunk string, target string, steps bigint, open boolean"


def climb(comments: pa.Table) -> pa.Table:
    """Find the furthest ancestor of each comment (id, parent_id) using only this chunk's edges.

    ``target`` is the id reached after ``steps`` hops, or null if the path enters a cycle. ``open``
    is true if that id is not in the chunk, so the path may continue in another one. Additional
    columns are passed through after those of ``ANCESTOR_SCHEMA``.
    """
    ids = comments["id"].combine_chunks()
    parent_ids = comments["parent_id"].combine_chunks()
    parent_idx = _find_indices(parent_ids, ids)
    has_parent = parent_idx >= 0
    ancestor = np.where(has_parent, parent_idx, np.arange(len(ids)))
    steps = has_parent.astype(np.int64)
    active = np.flatnonzero(has_parent)
    for _ in range(len(ids).bit_length()):
        active = active[has_parent[ancestor[active]]]
        steps[active] += steps[ancestor[active]]
        ancestor[active] = ancestor[ancestor[active]]
    is_cyclic = has_parent[ancestor]
    is_open = (
        parent_ids.is_valid().to_numpy(zero_copy_only=False)[ancestor] & ~is_cyclic
    )
    return pa.table(
        {
            "id": ids,
            "parent_id": parent_ids,
            "chunk": pa.repeat(ids[0], len(ids)),
            "target": pc.coalesce(parent_ids, ids).take(
                pa.array(ancestor, mask=is_cyclic)
            ),
            "steps": pa.array(steps + is_open, mask=is_cyclic),
            "open": is_open,
            **{name: comments[name] for name in comments.column_names[2:]},
        }
    )


SUBTREE_SCHEMA = "id string, n_children bigint, n_descendants bigint, height bigint"


def sum_subtrees(comments: pa.Table, from_outside: pa.Table) -> pa.Table:
    """Compute subtree metrics for each comment in an acyclic chunk.

    ``from_outside`` holds the same metrics for each comment's child subtrees in other chunks.
    """
    ids = comments["id"].combine_chunks()
    ancestor = _find_indices(comments["parent_id"], ids)
    external_metrics = from_outside.take(
        pc.index_in(ids, from_outside["id"].combine_chunks())
    )
    n_children, size, height = (
        external_metrics[name].fill_null(0).to_numpy().copy()
        for name in ("n_children", "n_descendants", "height")
    )
    size += 1
    active = np.flatnonzero(ancestor >= 0)
    np.add.at(n_children, ancestor[active], 1)
    # Pointer doubling: each comment holds the totals for nodes fewer than `span` levels below it
    # and propagates them to its ancestor `span` levels up, which doubles the span.
    span = 1
    while len(active):
        np.add.at(size, ancestor[active], size[active])
        np.maximum.at(height, ancestor[active], height[active] + span)
        ancestor[active] = ancestor[ancestor[active]]
        active = active[ancestor[active] >= 0]
        span = 2 * span
    return pa.table(
        {
            "id": ids,
            "n_children": n_children,
            "n_descendants": size - 1,
            "height": height,
        }
    )


def place(nodes: pa.Table) -> pa.Table:
    """Compute each node's ``root``, ``depth`` and preorder ``position``.

    ``nodes`` (id, parent, rank) must contain entire trees. Siblings are visited in ``rank`` order.
    """
    ids = nodes["id"].combine_chunks()
    parent = _find_indices(nodes["parent"], ids)
    is_child = parent >= 0
    size = np.ones_like(parent)
    ancestor = parent.copy()
    active = np.flatnonzero(is_child)
    while len(active):
        np.add.at(size, ancestor[active], size[active])
        ancestor[active] = ancestor[ancestor[active]]
        active = active[ancestor[active] >= 0]

    # A node's offset from its parent is one plus the subtree sizes of its preceding siblings.
    order = np.lexsort((nodes["rank"].to_numpy(), parent))
    offsets = np.cumsum(size[order]) - size[order]
    position = np.zeros_like(parent)
    depth = is_child.astype(np.int64)
    position[order] = (
        1 + offsets - offsets[np.searchsorted(parent[order], parent[order])]
    )
    position[~is_child] = 0
    root = np.where(is_child, parent, np.arange(len(ids)))
    active = np.flatnonzero(is_child)
    while len(active := active[is_child[root[active]]]):
        position[active] += position[root[active]]
        depth[active] += depth[root[active]]
        root[active] = root[root[active]]
    return pa.table(
        {"id": ids, "root": ids.take(root), "depth": depth, "position": position}
    )


COMPONENT_SCHEMA = "node string, label string, n_edges bigint"


def connect(edges: pa.Table) -> pa.Table:
    """Label each node of a chunk's edges (src, dst) with the smallest node in its component."""
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(_find_indices(endpoints, nodes), 2)
    n_edges = np.bincount(src, minlength=len(nodes))
    label = np.arange(len(nodes))
    while len(src):
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := label[label], label):
            label = compressed
        unmerged = label[src] != label[dst]
        src = label[src[unmerged]]
        dst = label[dst[unmerged]]
    return pa.table({"node": nodes, "label": nodes.take(label), "n_edges": n_edges})


def _find_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return np.array(pc.index_in(values, value_set).fill_null(-1), dtype=np.int64)
