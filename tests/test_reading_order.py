"""Test preorder traversal (reading order) on synthetic trees of various sizes."""

import random
from unittest.mock import Mock

from tests.comparing import assert_same_rows
from tests.samples import make_df, write_tables
from threadloom.graph import tours, trees
from threadloom.store.queries import export_thread_transcripts


def test_deep_thread_is_ordered_in_one_pass(spark, tmp_path, monkeypatch):
    chain = [
        {"id": f"c{n}", "parent_id": f"c{n - 1}" if n else "p"} for n in range(300)
    ]
    table_dir = write_tables(
        tmp_path, {"forum_submissions": [{"id": "p"}], "forum_comments": chain}
    )
    monkeypatch.setattr(tours, "Saved", saved_spy := Mock(wraps=tours.Saved))
    result = export_thread_transcripts(spark, table_dir).select(
        "id", "root_id", "position", "depth"
    )
    expected = [(f"c{n}", "p", n + 1, n + 1) for n in range(300)]
    assert_same_rows(result, [("p", "p", 0, 0), *expected])
    assert saved_spy.call_count == 1


def test_preorder_handles_trees_larger_than_chunk_size(spark):
    rng, nodes = random.Random(2), []
    for tree, size in (None, 40), ("a", 1), ("a", 9), ("b", 20), ("c", 21):
        root_id = len(nodes)
        for id in range(root_id, root_id + size):
            nodes.append(
                (id, rng.randrange(root_id, id) if id > root_id else None, tree, id % 3)
            )

    def iter_descendants(parent, depth):
        for _, id in sorted(
            (time, id) for id, parent_id, _, time in nodes if parent_id == parent
        ):
            yield id, depth
            yield from iter_descendants(id, depth + 1)

    expected = [
        (id, root, depth, position)
        for root in (id for id, parent, *_ in nodes if parent is None)
        for position, (id, depth) in enumerate([(root, 0), *iter_descendants(root, 1)])
    ]
    forest = make_df(spark, "id bigint, parent bigint, tree string, time bigint", nodes)
    assert_same_rows(
        tours.compute_preorder(forest, ["time", "id"], "tree", chunk_rows=20), expected
    )


def test_roots_and_cycles_are_detected_across_chunks(spark):
    edges = [(f"deep{n}", f"deep{n - 1}" if n else None, "deep0") for n in range(20)]
    edges += [(f"ring{n}", f"ring{(n + 1) % 8}", None) for n in range(8)]
    edges += [("self", "self", None), ("under", "self", None), ("tail", "ring3", None)]
    nodes = [(id, parent, str(n % 3), n) for n, (id, parent, _) in enumerate(edges)]
    schema = "id string, parent_id string, link_id string, created_utc bigint"
    result = trees.find_roots(make_df(spark, schema, nodes), chunk_rows=4)
    assert_same_rows(
        result, [(id, parent, n, root) for n, (id, parent, root) in enumerate(edges)]
    )
