from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, edited, make_edge_case_corpus, generate_text
from threadloom.llm import near_duplicates
from threadloom.llm.components import connected_components
from threadloom.llm.hyperminhash import estimate_jaccard, sketch
from threadloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def test_clusters_match_all_pairs_comparison(spark):
    rng = Random(5)
    words = generate_text(rng, 400, 10**6).split()
    long_text = generate_text(rng, 30_000)
    # Only adjacent sliding windows are near duplicates, so no single pivot matches the whole chain.
    texts = [" ".join(words[i : i + 60]) for i in rng.sample(range(0, 280, 7), 40)]
    at_threshold = " ".join(words[340:360])
    below_threshold = " ".join(words[370:390])
    texts += [
        at_threshold,
        at_threshold.rsplit(" ", 4)[0],
        below_threshold,
        below_threshold.rsplit(" ", 5)[0],
    ]
    rows = [
        *make_edge_case_corpus(),
        *enumerate([*texts, long_text, edited(rng, long_text, 100)], 600),
    ]
    clusters_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_rows=4)
    )
    assert_same_rows(clusters_df, plain.near_duplicates(rows))


def test_tile_emits_one_edge_per_component_merge():
    words = generate_text(Random(1), 100, 10**6).split()
    similar_texts = [" ".join([*words, f"ending{n}"]) for n in range(200)]
    # The last text passes the sketch-based estimate but fails the exact Jaccard check.
    texts = pa.array([*similar_texts, " ".join(words[:74])], pa.binary())
    [sketches] = near_duplicates._compute_text_sketches(
        SimilarityConfig(), pa.record_batch({"data": texts})
    )
    nodes = np.arange(201)
    zeros = np.zeros(201, np.int64)
    tile_cols = {
        "node": nodes,
        "component": nodes,
        "block": zeros,
        "low": zeros,
        "high": zeros,
    }
    bucket_cols = {
        "bucket": zeros + sketches["bands"][0][0].as_py(),
        "n_shared": sketches["size"],
    }
    edges = near_duplicates._find_tile_edges(
        pa.record_batch(sketches | tile_cols | bucket_cols), SimilarityConfig()
    )
    assert edges.to_pydict() == {"src": [0] * 199, "dst": list(range(1, 200))}


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(Random(0), 50)
    rows = [(2, text, "a"), (2, text, "a"), (3, f"{text} more", "b"), (None, text, "c")]
    docs = documents(spark, [*rows, (4, None, "d"), (5, "", None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select(docs.columns[:3]), [rows[0], (4, None, "d"), (5, "", None)]
    )


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared", [0, 2000, 3500])
def test_jaccard_estimates_are_unbiased(shared):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (200, 8000 - shared), np.uint64
    )
    offsets = np.arange(201) * 4000
    sizes = np.full(200, 4000)
    left, right = (
        sketch(np.sort(h).ravel(), offsets)
        for h in (hashes[:, :4000], hashes[:, -4000:])
    )
    estimates = estimate_jaccard(left, sizes, right, sizes)
    assert estimates.mean() == pytest.approx(shared / (8000 - shared), abs=0.005)
    assert estimates.mean() < (left == right).mean()


def test_connected_components_across_chunks(spark):
    path = Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50, 70))]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    expected = [(node, 0) for node in path] + [
        (node, 50) for node in (99, *range(50, 70))
    ]
    assert_same_rows(
        connected_components(edges_df, len(edges), chunk_rows=20).rows, expected
    )
