"""Community detection on the author network using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring group with the highest modularity gain; each group is then collapsed
into a node and the process repeats on the smaller graph. Updates are synchronous, so each step
skips a hash-selected subset of nodes to keep neighbours from repeatedly swapping labels. All sums
are over integers, which makes runs deterministic.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.graph.network import AuthorGraph, create_graph_session
from threadloom.graph.parts import PartitionedArcs
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.runtime import Saved, rebind_to_session, clone_session


def detect_author_groups(graph: AuthorGraph, tolerance: float = 1e-3) -> DataFrame:
    """Assign each author a ``group_id``, the smallest author name in their community.

    Local moving and coarsening continue while modularity improves by more than ``tolerance``.
    """
    total = graph.total_strength or 1
    session = _without_broadcasts(graph.session)
    arcs = rebind_to_session(graph.arcs.select("src", "dst", "weight"), session)
    authors = rebind_to_session(graph.nodes, session)
    nodes = Saved(
        authors.selectExpr("node", "strength", "0L AS inside"), q=_modularity(total)
    )
    levels, to_release = [], []
    for level in count():
        labels = _run_local_moving(arcs, nodes.rows, total, tolerance, seed=level)
        merged = Saved(_merge_groups(arcs, labels.rows), n_arcs=F.count("*"))
        arcs = merged.read_in(create_graph_session(session, merged.measured["n_arcs"]))
        groups = arcs.groupBy(F.expr("src AS node")).agg(
            F.expr("sum(weight) AS strength"),
            F.expr("sum(IF(src = dst, weight, 0)) AS inside"),
        )
        prev_nodes = nodes
        nodes = Saved(groups, q=_modularity(total))
        for checkpoint in prev_nodes, *to_release:
            checkpoint.release()
        gain = nodes.measured["q"] - prev_nodes.measured["q"]
        to_release = [merged]
        (levels if gain > 0 else to_release).append(labels)
        if gain <= tolerance:
            break

    members = authors.select("author", "node")
    if levels:
        # Start at the coarsest level to join the small tables first.
        final_labels, *finer_levels = (
            checkpoint.rows.select("node", "label") for checkpoint in reversed(levels)
        )
        for labels in finer_levels:
            final_labels = lookup_join(
                labels, final_labels.toDF("label", "top"), "label"
            ).select("node", "top")
        labelled = members.join(final_labels.toDF("node", "top"), "node")
        members = labelled.selectExpr("author", "top AS node")
    members = Saved(members).rows
    for checkpoint in nodes, *levels, *to_release:
        checkpoint.release()
    group_ids = members.groupBy("node").agg(F.min("author").alias("group_id"))
    return graph.hand_back(
        lookup_join(members, group_ids, "node").select("author", "group_id")
    )


def _without_broadcasts(spark: SparkSession) -> SparkSession:
    """Clone the session with automatic broadcast joins disabled.

    Broadcasting would collect all labels on the driver at every step.
    """
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def _modularity(total: int) -> Column:
    return F.expr(
        f"coalesce(sum(inside) / {total} - sum(pow(strength / {total}, 2)), 0)"
    )


def _run_local_moving(
    arcs: DataFrame, nodes: DataFrame, total: int, tolerance: float, seed: int
) -> Saved:
    """Assign a group ``label`` to each node of one level, starting from singleton groups."""
    hubs = find_hot_keys(arcs, "src")
    # A zero-weight self-loop makes each node's own group a candidate even with no neighbour in it.
    candidates = lookup_join(
        arcs.where("src != dst").union(nodes.selectExpr("node", "node", "0L")),
        nodes.selectExpr("node AS dst", "strength").hint("shuffle_hash"),
        "dst",
        hot=hubs,
    )
    with PartitionedArcs(candidates, hubs) as partitioned_arcs:
        return _move_until_converged(partitioned_arcs, nodes, total, tolerance, seed)


def _choose_labels(offers: DataFrame, allowed: str, total: int) -> DataFrame:
    """Return each node's best ``allowed`` label and its modularity ``share`` before the move."""
    gain = f"ties - strength / {total} * (volume - IF(own, strength, 0))"
    share = F.expr(
        f"max(IF(own, ties / {total} - strength / {total} * volume / {total}, NULL))"
    )
    best_candidate = (
        f"max(IF({allowed}, struct({gain} AS gain, own, label), NULL)) AS best"
    )
    return (
        offers.groupBy("part", "dst", "strength", "label", "volume")
        .agg(F.expr("sum(weight) AS ties"), F.expr("bool_or(src = dst) AS own"))
        .groupBy("dst", "part", "strength")
        .agg(F.expr(best_candidate), share.cast("decimal(20, 18)").alias("share"))
        .selectExpr("dst AS node", "strength", "best.label", "best.own", "share")
    )


def _move_until_converged(
    offers: PartitionedArcs, nodes: DataFrame, total: int, tolerance: float, seed: int
) -> Saved:
    """Move nodes until modularity converges. Each step measures the modularity of its input."""
    states: list[Saved] = []
    for step in count():
        if not states:
            # Two singletons would swap labels, so at first only allow moves to higher strength.
            groups = nodes.selectExpr("node", "node AS label", "strength AS volume")
            allowed = "volume > strength OR volume = strength AND label <= dst"
        else:
            current = states[-1].rows
            volumes = current.groupBy("label").agg(F.expr("sum(strength) AS volume"))
            groups = lookup_join(current.select("node", "label"), volumes, "label")
            allowed = f"own OR pmod(hash(dst, {seed}, {step}), 4) > 0"
        choose_labels = partial(_choose_labels, allowed=allowed, total=total)
        labels = offers.per_dst(offers.with_values(src=groups), choose_labels)
        states.append(
            Saved(labels, n_moved=F.expr("count_if(NOT own)"), q_before=F.sum("share"))
        )
        if len(states) > 3:
            states.pop(0).release()
        prev_metrics = states[max(0, len(states) - 2)].measured
        metrics = states[-1].measured
        gain = metrics["q_before"] - prev_metrics["q_before"] if step else 1
        if not metrics["n_moved"] or gain <= tolerance:
            break
    # The latest labels' modularity is known only if no node moved. Otherwise, use the better of
    # the previous two states.
    best = states.pop(-1 if not metrics["n_moved"] else -2 if gain >= 0 else 0)
    for state in states:
        state.release()
    return best


def _merge_groups(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate arcs between groups. Arcs within a group become a self-loop."""
    hubs = find_hot_keys(arcs, "src")
    for endpoint in ("src", "dst"):
        relabelled = lookup_join(
            arcs, labels.selectExpr(f"node AS {endpoint}", "label"), endpoint, hot=hubs
        )
        arcs = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
