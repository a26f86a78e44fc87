"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.graph.chunks import DEFAULT_CHUNK_ROWS, connect, map_chunks
from threadloom.operators.skew import lookup_join
from threadloom.runtime import Saved


def connected_components(
    edges_df: DataFrame, n_edges: int, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> Saved:
    """Label each ``node`` with the smallest node id in its ``component``.

    Components are first computed within each chunk of edges (src, dst). A node in several chunks
    links their labels, forming a smaller graph that is solved recursively. ``n_edges`` may be an
    estimate.
    """
    schema = "node bigint, label bigint, n_edges bigint"
    n_chunks = math.ceil(n_edges / chunk_rows)
    chunk_labels_df = map_chunks(
        edges_df, ["dst"], ["src", "dst"], connect, schema, chunk_rows, n_chunks or 1
    )
    # A node has at most one label per chunk.
    labels_df = chunk_labels_df.groupBy("node").agg(
        F.sort_array(F.collect_set("label")).alias("labels")
    )
    nodes = Saved(
        labels_df.selectExpr("node", "labels[0] AS component", "labels"),
        n_ties=F.expr("sum(size(labels) - 1)"),
    )
    if not nodes.measured["n_ties"]:
        nodes.rows = nodes.rows.drop("labels")
        return nodes
    label_edges_df = nodes.rows.selectExpr(
        "component AS src", "explode(labels) AS dst"
    ).where("src != dst")
    label_roots = connected_components(
        label_edges_df.distinct(), nodes.measured["n_ties"], chunk_rows
    )
    joined_df = lookup_join(
        nodes.rows, label_roots.rows.toDF("component", "root"), "component", "left"
    )
    result = Saved(
        joined_df.selectExpr("node", "coalesce(root, component) AS component")
    )
    label_roots.release()
    nodes.release()
    return result
