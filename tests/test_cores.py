"""Tests for k-core decomposition of multi-block graphs. All authors and replies are synthetic."""

import random
from unittest.mock import Mock

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.test_graph import make_graph
from threadloom.graph import cores
from threadloom.graph.network import create_graph_session
from threadloom.graph.parts import PartitionedArcs


def assert_core_numbers_match(spark, edges, block_arcs):
    result_df = cores.core_numbers(make_graph(spark, edges), block_arcs)
    adjacency = brute_force.build_adjacency(edges)
    expected = [
        (a, len(adjacency[a]), k)
        for a, k in brute_force.core_numbers(adjacency).items()
    ]
    assert_same_rows(result_df, expected)


def test_cascading_updates_with_equal_bounds_converge_within_two_passes(
    spark, monkeypatch
):
    edges = [(f"path{n}", f"path{n + 1}") for n in range(40)]
    edges += [
        (f"t{t}_{i}", f"t{t}_{j}") for t in range(9) for i in range(4) for j in range(i)
    ]
    monkeypatch.setattr(cores, "Saved", saved_spy := Mock(wraps=cores.Saved))
    assert_core_numbers_match(spark, edges, block_arcs=80)
    assert saved_spy.call_count <= 2


def test_block_and_slice_sizes_do_not_affect_results(spark, monkeypatch):
    rng = random.Random(1)
    edges = {
        (rng.randrange(n), n) for n in range(1, 70) for _ in range(rng.randint(1, 9))
    }
    monkeypatch.setattr(cores, "_SLICE_OFFERS", 16)
    assert_core_numbers_match(
        spark, [(f"a{i}", f"a{j}") for i, j in edges], block_arcs=12
    )


def test_bound_converges_when_no_node_drops_below_it():
    assert cores._find_changed_bounds({}, {1: 4, 3: 2}) == {1, 3}
    assert cores._find_changed_bounds(
        {1: 4, 3: 5, 4: 6, 9: 10}, {1: 4, 2: 1, 3: 5, 4: 5, 9: 10}
    ) == {3, 4}


def test_only_node_values_are_shuffled_after_partitioning_arcs(spark):
    session = create_graph_session(spark, 100_000)
    arcs_df = session.range(900).selectExpr("id DIV 30 AS src", "id % 30 AS dst")
    values_df = session.range(30).selectExpr("id AS node", "2 * id AS value")
    with PartitionedArcs(arcs_df, hubs=()) as partitioned_arcs:
        sums_df = (
            partitioned_arcs.with_values(src=values_df)
            .groupBy("part", "dst")
            .sum("value")
            .drop("part")
        )
        assert_same_rows(sums_df, [(node, 870) for node in range(30)])
        plan = sums_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
