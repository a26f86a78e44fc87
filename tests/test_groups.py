"""Test distributed execution of author group detection, using synthetic authors and replies."""

from unittest.mock import Mock

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.test_graph import make_graph
from threadloom.graph import groups

EDGES = [
    (f"{group}{i}", f"{group}{j}") for group in "ab" for i in range(5) for j in range(i)
]
EDGES += [("a0", "b0")]
EXPECTED = [(author, f"{author[0]}0") for author in brute_force.build_adjacency(EDGES)]


def test_group_detection_does_not_broadcast(spark, monkeypatch):
    plans, original_saved = [], groups.Saved

    def record_plan(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_saved(df, **metrics)

    monkeypatch.setattr(groups, "Saved", record_plan)
    assert_same_rows(groups.detect_author_groups(make_graph(spark, EDGES)), EXPECTED)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_salting_hubs_does_not_change_groups(spark, monkeypatch):
    graph = make_graph(spark, EDGES)
    for setting in (
        "shuffle.partitions",
        "adaptive.coalescePartitions.initialPartitionNum",
    ):
        graph.session.conf.set(f"spark.sql.{setting}", "3")
    hubs = {
        row.node: 3 for row in graph.nodes.where("author IN ('a0', 'b0')").collect()
    }
    monkeypatch.setattr(groups, "find_hot_keys", Mock(return_value=hubs))
    assert_same_rows(groups.detect_author_groups(graph), EXPECTED)
