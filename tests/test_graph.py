"""Test graph algorithms against pure Python reference implementations."""

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import make_df, read_rows, write_tables
from threadloom.graph import queries, queries_sql, trees
from threadloom.graph.cores import core_numbers
from threadloom.graph.groups import detect_author_groups
from threadloom.graph.network import AuthorGraph
from threadloom.graph.pagerank import pagerank
from threadloom.graph.structure import reach
from threadloom.sources.tables import read_forum, read_table


def read_reply_counts(table_dir):
    return brute_force.count_replies(
        read_rows(table_dir, "forum_submissions"),
        read_rows(table_dir, "forum_comments"),
    )


def make_graph(spark, edges):
    """Build an AuthorGraph with one reply per edge."""
    authors = brute_force.build_adjacency(edges)
    posts = [{"id": f"t3_{author}", "author": author} for author in authors]
    comments = [
        {"id": f"t1_{n}", "author": a, "parent_id": f"t3_{b}"}
        for n, (a, b) in enumerate(edges)
    ]
    return AuthorGraph(
        make_df(spark, "forum_submissions", posts),
        make_df(spark, "forum_comments", comments),
    )


def expected_components(table_dir):
    edges = {
        (row["parent_id"], row["id"]) for row in read_rows(table_dir, "forum_comments")
    }
    edges = {edge for edge in edges if None not in edge}
    components = brute_force.connected_components(edges)
    n_edges = Counter(components[src] for src, _ in edges)
    with_post = {
        components.get(row["id"]) for row in read_rows(table_dir, "forum_submissions")
    }
    return [
        (id, n, n_edges[id], id in with_post)
        for id, n in Counter(components.values()).items()
    ]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write long reply chains and cycles with thread IDs and timestamps unrelated to the edges."""
    rng = random.Random(3)
    edges = [(f"deep{n}", f"deep{n - 1}" if n else "t3_a") for n in range(150)]
    edges += [(f"ring{n}", f"ring{(n + 1) % 32}") for n in range(32)]
    edges += [("alone", None), ("lost", "gone"), ("self", "self")]
    for n in range(150):
        edges.append((f"leaf{n}", rng.choice(edges)[0]))
    edges += [("leaf0", "a second parent"), ("deep9", None)]
    comments = [
        {"id": id, "parent_id": parent, "link_id": str(rng.randrange(9))}
        for id, parent in edges
    ]
    tables = {
        "forum_submissions": [{"id": "t3_a"}, {"id": "alone"}],
        "forum_comments": comments,
    }
    return write_tables(tmp_path_factory.mktemp("tangled"), tables)


def test_reply_depths_are_independent_of_chunking(spark, tangled_dir):
    depths = trees.reply_depths(*read_forum(spark, tangled_dir), chunk_rows=25)
    assert_matches_sql(depths, queries_sql.REPLY_DEPTHS, tangled_dir)


def test_subtree_sizes_are_independent_of_chunking(spark, tangled_dir):
    sizes = trees.compute_subtree_sizes(
        read_forum(spark, tangled_dir)[1], chunk_rows=25
    )
    assert_matches_sql(sizes, queries_sql.REPLY_SUBTREE_SIZES, tangled_dir)


def test_components_are_independent_of_chunking(spark, tangled_dir):
    components = trees.find_components(*read_forum(spark, tangled_dir), chunk_rows=25)
    assert_same_rows(components, expected_components(tangled_dir))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_components_match_reference(spark, request, tables):
    table_dir = request.getfixturevalue(tables)
    assert_same_rows(
        queries.reply_graph_components(spark, table_dir), expected_components(table_dir)
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def network(request, spark):
    """Return (graph, reference reply counts, table directory). Hubs are salted for odd_dir."""
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    table_dir = request.getfixturevalue(request.param)
    graph = AuthorGraph(*read_forum(spark, table_dir))
    if request.param == "odd_dir":
        graph.hubs = {graph.nodes.where("author = 'bot'").first().node: 3}
    return graph, read_reply_counts(table_dir), table_dir


def test_pagerank_converges_to_reference(network):
    graph, replies, _ = network
    assert dict(pagerank(graph).collect()) == pytest.approx(
        brute_force.pagerank(replies), rel=2e-7
    )


def test_core_numbers_match_reference(network):
    graph, replies, _ = network
    adjacency = brute_force.build_adjacency(replies)
    expected = [
        (a, len(adjacency[a]), k)
        for a, k in brute_force.core_numbers(adjacency).items()
    ]
    assert_same_rows(core_numbers(graph), expected)


def test_reach_matches_reference(spark, network):
    graph, replies, table_dir = network
    sources = [row["author"] for row in read_rows(table_dir, "study_authors")]
    expected = brute_force.shortest_distances(
        brute_force.build_adjacency(replies), sources
    )
    result = reach(graph, read_table(spark, table_dir, "study_authors"))
    assert_same_rows(
        result, [(author, *nearest) for author, nearest in expected.items()]
    )


def test_group_modularity_exceeds_home_community_baseline(network):
    graph, replies, table_dir = network
    groups = dict(detect_author_groups(graph).collect())
    components = brute_force.connected_components(replies)
    assert groups.keys() == components.keys()
    assert all(
        group <= author and groups[group] == group for author, group in groups.items()
    )
    assert all(
        components[group] == components[author] for author, group in groups.items()
    )

    comments = brute_force.merge(read_rows(table_dir, "forum_comments")).values()
    counts = Counter(
        (c["author"], c["subreddit"]) for c in comments if c["subreddit"] is not None
    )
    home_communities = dict(
        sorted(counts, key=lambda pair: (-counts[pair], pair[1]), reverse=True)
    )
    baseline = brute_force.modularity(
        replies, {a: home_communities.get(a, (a,)) for a in groups}
    )
    assert brute_force.modularity(replies, groups) > baseline


def test_groups_match_cliques_regardless_of_edge_order(spark):
    edges = [
        (f"{group}{i}", f"{group}{j}")
        for group in "abc"
        for i in range(6)
        for j in range(i)
    ]
    edges += [("a0", "b0"), ("b1", "c1"), ("p0", "p1")]
    expected = [
        (author, f"{author[0]}0") for author in brute_force.build_adjacency(edges)
    ]
    for ordered_edges in (edges, edges[::-1]):
        assert_same_rows(
            detect_author_groups(make_graph(spark, ordered_edges)), expected
        )


def test_pagerank_and_core_numbers_on_stars_paths_and_cycles(spark):
    edges = [(f"fan{n}", "star") for n in range(60)]
    edges += [(f"path{n}", f"path{n + 1}") for n in range(8)] + [("path8", "loop0")]
    edges += [(f"loop{n}", f"loop{(n + 1) % 3}") for n in range(3)]
    graph = make_graph(spark, edges)
    adjacency = brute_force.build_adjacency(edges)
    assert dict(pagerank(graph).collect()) == pytest.approx(
        brute_force.pagerank(Counter(edges)), rel=2e-7
    )
    cores = core_numbers(graph, block_arcs=10).select("author", "core_number")
    assert_same_rows(cores, brute_force.core_numbers(adjacency).items())


def test_empty_graph_returns_empty_results(spark, empty_dir):
    graph = AuthorGraph(*read_forum(spark, empty_dir))
    sources = read_table(spark, empty_dir, "study_authors")
    for result in (
        pagerank(graph),
        core_numbers(graph),
        detect_author_groups(graph),
        reach(graph, sources),
    ):
        assert result.count() == 0
