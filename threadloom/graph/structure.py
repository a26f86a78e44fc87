"""Triangle counts and shortest-path distances in the undirected reply network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.graph.network import AuthorGraph
from threadloom.operators.skew import lookup_join
from threadloom.runtime import Saved


def count_triangles(graph: AuthorGraph) -> DataFrame:
    """Compute each author's ``degree``, triangle count and local ``clustering`` coefficient.

    Edges are oriented towards their higher-degree endpoint, so no node has more than sqrt(2E)
    out-neighbours and hubs have very few. Each triangle is then found exactly once by intersecting
    the adjacency lists of an edge's endpoints (Schank and Wagner, 2005).
    """
    arcs = graph.arcs.select("src", "dst").where("src < dst")
    for endpoint in ("src", "dst"):
        arcs = graph.along(
            arcs,
            graph.nodes.selectExpr("node", f"degree AS {endpoint}_degree"),
            endpoint,
        )
    adjacency = Saved(
        arcs.groupBy(F.expr("IF(src_degree <= dst_degree, src, dst) AS node")).agg(
            F.expr("collect_list(IF(src_degree <= dst_degree, dst, src)) AS above")
        )
    ).rows
    edges = adjacency.where("size(above) > 1").selectExpr(
        "node AS src", "above AS own", "explode(above) AS dst"
    )
    partial_counts_sql = """inline(concat(
        transform(array(src, dst), node -> struct(node, size(thirds) AS n)),
        transform(thirds, node -> struct(node, 1 AS n))))"""
    counts = (
        lookup_join(
            edges, adjacency.withColumnRenamed("node", "dst"), "dst", hot=graph.hubs
        )
        .selectExpr("src", "dst", "array_intersect(own, above) AS thirds")
        .selectExpr(partial_counts_sql)
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    return graph.hand_back(
        graph.nodes.join(counts, "node", "left").selectExpr(
            "author",
            "degree",
            "coalesce(n, 0) AS n_triangles",
            "IF(n > 0, 2 * n / (degree * (degree - 1)), 0) AS clustering",
        )
    )


def reach(graph: AuthorGraph, sources: DataFrame) -> DataFrame:
    """Compute the ``hops`` from each reachable author to their ``nearest_source``.

    ``sources`` must have an ``author`` column; ties go to the smaller name. This is a multi-source
    breadth-first search. A node's neighbours can only be in the same or an adjacent level, so each
    step reads only the last two levels.
    """
    source_nodes = graph.nodes.join(
        sources.select("author").distinct(), "author", "left_semi"
    )
    level = source_nodes.selectExpr("node", "0L AS hops", "author AS nearest_source")
    levels = []
    while True:
        checkpoint = Saved(level, size=F.count("*"))
        levels.append(checkpoint.rows)
        if not checkpoint.measured["size"]:
            break
        frontier = checkpoint.rows.withColumnRenamed("node", "src")
        candidates = lookup_join(
            graph.arcs, frontier, "src", hot=graph.hubs
        ).selectExpr("dst AS node", "hops + 1 AS hops", "nearest_source")
        level = (
            reduce(DataFrame.union, [*levels[-2:], candidates])
            .groupBy("node")
            .agg(
                F.min("hops").alias("hops"),
                F.min("nearest_source").alias("nearest_source"),
            )
            .where(F.col("hops") == len(levels))
        )
    reached = graph.nodes.join(reduce(DataFrame.union, levels), "node")
    return graph.hand_back(reached.select("author", "hops", "nearest_source"))
