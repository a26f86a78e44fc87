"""Preorder traversal of reply trees of any size and shape.

Trees that fit in one task are hashed into buckets and ordered locally, which takes one shuffle.

A larger tree is converted to its Euler tour, a linked list that visits each node once before its
first child and once after each child. Pointer doubling ranks that list in log(size) joins. No visit
is referenced twice, so neither a node with millions of replies nor a long chain creates a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.graph.chunks import DEFAULT_CHUNK_ROWS, place
from threadloom.operators.ranking import running_totals
from threadloom.runtime import Saved, get_shuffle_partitions


def compute_preorder(
    nodes: DataFrame,
    sibling_order: Sequence[Column | str],
    partition_col: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Compute the preorder of a forest (id, parent), visiting siblings in ``sibling_order``.

    Ids must be unique, a ``parent`` must be null or another row's id, and there must be no cycle.
    Returns each ``id`` with its ``root`` and its zero-based ``depth`` and ``position`` in the tree.

    ``partition_col`` names a column that is constant within each tree. If it is set, ids must be
    strings or numbers, and only partitions with over ``chunk_rows`` nodes use the Euler tour.
    Neither parameter affects the result.
    """
    if partition_col is None:
        return _order_by_euler_tour(nodes, sibling_order)
    key = F.xxhash64(partition_col)
    sizes = nodes.groupBy(key.alias("key")).count()
    n_nodes, large_keys = sizes.selectExpr(
        "zeroifnull(sum(count))", f"collect_list(IF(count > {chunk_rows}, key, NULL))"
    ).first()
    n_buckets = max(
        4 * n_nodes // chunk_rows, get_shuffle_partitions(nodes.sparkSession)
    )
    small_trees = nodes.where(~key.isin(large_keys)).withColumn(
        "_bucket", F.pmod(key, F.lit(n_buckets))
    )
    positions = _order_in_buckets(small_trees, sibling_order)
    if large_keys:
        positions = positions.union(
            _order_by_euler_tour(nodes.where(key.isin(large_keys)), sibling_order)
        )
    return positions


def _order_in_buckets(
    nodes: DataFrame, sibling_order: Sequence[Column | str]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*sibling_order))
    buckets = nodes.select("_bucket", "id", "parent", rank.alias("rank")).groupBy(
        "_bucket"
    )
    id_type = nodes.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, root {id_type}, depth bigint, position bigint"
    return Saved(buckets.applyInArrow(place, schema)).rows


def _order_by_euler_tour(
    nodes: DataFrame, sibling_order: Sequence[Column | str]
) -> DataFrame:
    checkpoints = [_checkpoint_tour(_build_euler_tour(nodes, sibling_order))]
    while checkpoints[-1].measured["n_open"]:
        checkpoints.append(_checkpoint_tour(_double_pointers(checkpoints[-1].rows)))
    newly_resolved = "advanced AND previous IS NULL AND stop.visit = 0"
    positions = reduce(
        DataFrame.union,
        (checkpoint.rows.where(newly_resolved) for checkpoint in checkpoints),
    )
    result = Saved(positions.selectExpr("stop.node AS id", "root", "depth", "position"))
    for checkpoint in checkpoints:
        checkpoint.release()
    return result.rows


def _checkpoint_tour(tour: DataFrame) -> Saved:
    return Saved(
        tour, n_open=F.expr("count_if(previous IS NOT NULL AND stop.visit = 0)")
    )


def _build_euler_tour(
    nodes: DataFrame, sibling_order: Sequence[Column | str]
) -> DataFrame:
    """Return one row per visit with its ``previous`` pointer and its depth and position deltas."""
    children = nodes.where("parent IS NOT NULL")
    ranked = running_totals(children, ["parent"], sibling_order, {"rank": F.lit(1)})
    child_counts = children.groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("n_children")
    )

    def make_visit(node: str, index: str) -> Column:
        return F.expr(f"named_struct('node', {node}, 'visit', CAST({index} AS BIGINT))")

    def make_step(visit: Column, previous: Column, depth: int, position: int) -> Column:
        deltas = {"depth": depth, "position": position}
        delta_cols = (
            F.lit(delta).cast("bigint").alias(name) for name, delta in deltas.items()
        )
        return F.struct(visit.alias("stop"), previous.alias("previous"), *delta_cols)

    down = make_step(make_visit("id", "0"), make_visit("parent", "rank - 1"), 1, 1)
    up = make_step(
        make_visit("parent", "rank"), make_visit("id", "coalesce(n_children, 0)"), -1, 0
    )
    start = make_step(make_visit("id", "0"), F.lit(None), 0, 0)
    roots = nodes.where("parent IS NULL").select(
        F.inline(F.array(start)), F.expr("id AS root")
    )
    steps = ranked.join(child_counts, "id", "left").select(F.inline(F.array(down, up)))
    return steps.unionByName(roots, allowMissingColumns=True).withColumn(
        "advanced", F.lit(True)
    )


def _double_pointers(tour: DataFrame) -> DataFrame:
    """Run one round of pointer doubling on the unresolved visits.

    A visit whose root is resolved is retained only while another still references it, so small
    trees drop out early.
    """
    unresolved = tour.where("previous IS NOT NULL")
    pairs = unresolved.join(
        tour.selectExpr("stop AS previous", "struct(*) AS earlier"), "previous"
    )
    explode_pair_sql = """inline(array(
        struct(stop, earlier.previous, depth + earlier.depth AS depth,
               position + earlier.position AS position, earlier.root, true AS advanced),
        struct(earlier.stop, earlier.previous, earlier.depth, earlier.position, earlier.root,
               false AS advanced)))"""
    return pairs.selectExpr(explode_pair_sql).where("advanced OR previous IS NULL")
