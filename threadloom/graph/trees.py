"""Comment reply graph: edges, depths, subtree sizes and connected components.

Handles reply chains of any length, missing parents and cycles. See ``chunks`` for the approach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.graph import chunks
from threadloom.graph.chunks import DEFAULT_CHUNK_ROWS, map_chunks
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.operators.versions import merge_versions
from threadloom.runtime import Saved

# Sorting by these columns tends to co-locate related nodes. It affects performance, not results.
_LOCALITY_COLUMNS = ("link_id", "created_utc")


def reply_edges(comments: DataFrame) -> DataFrame:
    """Return the distinct edges from parent (``src``) to comment (``dst``)."""
    return comments.selectExpr("parent_id AS src", "id AS dst").dropna().distinct()


def reply_depths(
    submissions: DataFrame, comments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Return the ``root_id`` (topmost ancestor) and ``depth`` for each comment id.

    ``status`` is ``rooted`` if the root is a stored submission, ``cycle`` if the parent chain
    contains a cycle, and ``broken`` otherwise.
    """
    ancestors = _find_chunk_ancestors(comments, chunk_rows)
    targets = ancestors.select("target").distinct()
    entry_nodes = ancestors.join(targets.toDF("id"), "id", "left_semi")
    entry_nodes = _resolve_cross_chunk_paths(
        entry_nodes.select("id", "target", "steps", "open")
    )
    paths = entry_nodes.selectExpr(
        "id AS target", "target AS root_id", "steps AS further", "open"
    )
    roots = targets.join(paths, "target", "left").selectExpr(
        "target",
        "CASE WHEN open IS NULL THEN target WHEN NOT open THEN root_id END AS root_id",
        "coalesce(further, 0) AS further",
    )
    posts = submissions.selectExpr("id AS root_id", "true AS is_post").distinct()
    roots = lookup_join(
        roots, posts, "root_id", "left", find_hot_keys(paths, "root_id")
    )
    return lookup_join(
        ancestors.select("id", "target", "steps"), roots, "target", "left"
    ).selectExpr(
        "id",
        "root_id",
        "IF(root_id IS NULL, NULL, steps + further) AS depth",
        "IF(root_id IS NULL, 'cycle', IF(is_post, 'rooted', 'broken')) AS status",
    )


def find_roots(nodes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Return each node's id, parent_id, created_utc and ``root_id`` (null in or below a cycle).

    Ids must be unique, and each parent_id must be null or reference another row's id.
    ``link_id`` is used to partition the nodes into chunks.
    """
    columns = ["id", "parent_id", "created_utc"]
    schema = f"{chunks.ANCESTOR_SCHEMA}, created_utc "
    schema += nodes.schema["created_utc"].dataType.simpleString()
    ancestors = map_chunks(
        nodes, _LOCALITY_COLUMNS, columns, chunks.climb, schema, chunk_rows
    )
    ancestors = Saved(ancestors.drop("chunk")).rows
    pending = Saved(ancestors.where("open").select(*columns, "target"))
    entry_nodes = ancestors.join(
        pending.rows.selectExpr("target AS id").distinct(), "id", "left_semi"
    )
    entry_nodes = _resolve_cross_chunk_paths(
        entry_nodes.select("id", "target", "steps", "open")
    )
    roots = entry_nodes.selectExpr("id AS target", "IF(open, NULL, target) AS root_id")
    resolved = Saved(
        lookup_join(pending.rows, roots, "target").select(*columns, "root_id")
    )
    pending.release()
    return resolved.rows.union(ancestors.where("NOT open").select(*columns, "target"))


def compute_subtree_sizes(
    comments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Return the direct reply count, descendant count and subtree height for each comment id.

    Comments in a cycle and their descendants are excluded.
    """
    ancestors = _find_chunk_ancestors(comments, chunk_rows)
    cross_chunk_stats = (
        ancestors.where("open")
        .groupBy(F.col("target").alias("id"))
        .agg(
            F.expr("count_if(steps = 1) AS n_children"),
            F.expr("count(*) AS n_descendants"),
            F.expr("max(steps) AS height"),
        )
    )
    entry_nodes = _resolve_cross_chunk_paths(
        ancestors.drop("parent_id").join(cross_chunk_stats, "id")
    )
    cyclic = entry_nodes.where("open OR target IS NULL").selectExpr("id AS target")
    acyclic = lookup_join(
        ancestors.where("target IS NOT NULL"), cyclic, "target", "left_anti"
    )
    return (
        acyclic.select("chunk", "id", "parent_id")
        .groupBy("chunk")
        .cogroup(entry_nodes.groupBy("chunk"))
        .applyInArrow(chunks.sum_subtrees, chunks.SUBTREE_SCHEMA)
    )


def find_components(
    submissions: DataFrame, comments: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Return one row per connected component of the reply graph, keyed by its smallest node id.

    Components are first labeled within each chunk. Nodes shared between chunks link those
    labels, forming a much smaller graph that is contracted iteratively in the same way.
    """
    edges = (
        comments.where("parent_id IS NOT NULL AND id IS NOT NULL")
        .groupBy(F.col("parent_id").alias("src"), F.col("id").alias("dst"))
        .agg(
            F.expr("max(xxhash64(link_id)) AS link_id"),
            F.max("created_utc").alias("created_utc"),
        )
    )

    def label_components(edges: DataFrame, sort_columns: tuple[str, ...]) -> DataFrame:
        return map_chunks(
            edges,
            sort_columns,
            ["src", "dst"],
            chunks.connect,
            chunks.COMPONENT_SCHEMA,
            chunk_rows,
        )

    # A hash prefix randomizes the label order, so even long paths contract in few iterations.
    hashed_label = F.expr("concat(hash(label), ' ', label)")
    labeled_nodes = label_components(edges, _LOCALITY_COLUMNS).withColumn(
        "label", hashed_label
    )
    labels = F.expr("sort_array(collect_set(label)) AS labels")
    agg_exprs = [
        F.expr("min(component_id) AS component_id"),
        F.expr("sum(n_nodes) AS n_nodes"),
        F.expr("sum(n_edges) AS n_edges"),
        F.expr("count_if(has_submission) > 0 AS has_submission"),
    ]
    posts = submissions.selectExpr("id AS node", "true AS has_submission")
    nodes = (
        labeled_nodes.unionByName(posts, allowMissingColumns=True)
        .groupBy("node")
        .agg(labels, *agg_exprs[2:])
        .where("size(labels) > 0")
        .selectExpr("*", "node AS component_id", "1 AS n_nodes")
    )
    state = None
    n_unmerged = F.expr("count_if(size(labels) > 1)")
    while True:
        prev_state = state
        state = Saved(nodes.groupBy("labels").agg(*agg_exprs), ties=n_unmerged)
        if prev_state:
            prev_state.release()
        components = state.rows.selectExpr("labels[0] AS node", "*")
        if not state.measured["ties"]:
            return components.drop("node", "labels")
        label_edges = components.selectExpr(
            "node AS src", "explode(labels) AS dst"
        ).where("src != dst")
        nodes = (
            label_components(label_edges, ("src", "dst"))
            .drop("n_edges")
            .unionByName(components.drop("labels"), allowMissingColumns=True)
            .groupBy("node")
            .agg(labels, *agg_exprs)
            .withColumn("labels", F.expr("IF(size(labels) = 0, array(node), labels)"))
        )


def _find_chunk_ancestors(comments: DataFrame, chunk_rows: int) -> DataFrame:
    merged = merge_versions(
        comments.where("id IS NOT NULL"), "parent_id", *_LOCALITY_COLUMNS
    )
    columns = ["id", "parent_id"]
    ancestors = map_chunks(
        merged,
        _LOCALITY_COLUMNS,
        columns,
        chunks.climb,
        chunks.ANCESTOR_SCHEMA,
        chunk_rows,
    )
    return Saved(ancestors).rows


def _resolve_cross_chunk_paths(entry_nodes: DataFrame) -> DataFrame:
    """Resolve the ancestor paths of nodes referenced from other chunks, using pointer doubling.

    Each iteration extends every open path with its target's path, so a chain spanning ``n`` chunks
    takes ``log n`` iterations. Any subtree metrics in ``entry_nodes`` are propagated to ancestors.
    Every iteration resolves at least one path while resolvable paths remain, so those still
    ``open`` at convergence lead to a cycle.
    """
    state = Saved(entry_nodes, n_open=F.count_if("open"))
    prev_n_open = None
    while state.measured["n_open"] not in (0, prev_n_open):
        paths = state_df = state.rows
        if "height" in state_df.columns:
            descendant_stats = (
                state_df.where("open")
                .groupBy(F.col("target").alias("id"))
                .agg(
                    F.expr("sum(n_descendants) AS more"),
                    F.expr("max(steps + height) AS deepest"),
                )
            )
            subtree_updates = {
                "n_descendants": F.expr("n_descendants + coalesce(more, 0)"),
                "height": F.greatest("height", "deepest"),
            }
            paths = state_df.join(descendant_stats, "id", "left").withColumns(
                subtree_updates
            )
        next_hops = state_df.selectExpr(
            "id AS target", "struct(target, steps, open) AS next"
        )
        path_updates = {
            "target": F.expr("IF(open AND next IS NOT NULL, next.target, target)"),
            "steps": F.expr("IF(open AND next IS NOT NULL, steps + next.steps, steps)"),
            "open": F.expr("open AND next.open IS TRUE"),
        }
        joined = lookup_join(
            paths, next_hops, "target", "left", find_hot_keys(state_df, "target")
        )
        updated = joined.withColumns(path_updates).select(*state_df.columns)
        prev_state = state
        state = Saved(updated, n_open=F.count_if("open"))
        prev_n_open = prev_state.measured["n_open"]
        prev_state.release()
    return state.rows
