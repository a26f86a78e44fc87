"""Weighted PageRank of the reply network.

Given the damped transition matrix ``A``, ranks are proportional to the solution of ``x = 1 + A x``;
dangling nodes (authors who reply to nobody) only change the scale. If an estimate's residual is at
most ``e`` at every node, each of its values has a relative error of at most ``e``.

Each pass propagates the residual along the arcs several times in one job, then takes the linear
combination of those Krylov vectors that minimizes the residual (restarted GMRES; Saad and Schultz,
1986). This takes about a quarter as many steps as summing them directly.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.graph.network import AuthorGraph
from threadloom.runtime import Saved

_STEPS_PER_PASS = 12

# Restarted GMRES can stagnate on unusual graphs. After this many passes, fall back to plain
# summation, which always converges.
_ACCELERATED_PASSES = 8


def pagerank(
    graph: AuthorGraph, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each author's ``pagerank`` to within a relative error of twice ``tolerance``."""
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    out_weights = graph.nodes.selectExpr("node", "n_replies AS given")
    transitions = graph.along(
        graph.arcs.where("n_replies > 0"), out_weights
    ).selectExpr("src", "dst", f"{damping}D * n_replies / given AS share")
    # Self-loops carry each node's own columns through a step, which avoids a second join.
    arcs = Saved(transitions.union(graph.nodes.selectExpr("node", "node", "0D"))).rows

    krylov_cols = [f"push{step}" for step in range(_STEPS_PER_PASS + 1)]
    column_shifts = [("value", "value"), *zip(krylov_cols, krylov_cols[1:])]
    step_aggs = [
        *(
            F.expr(f"sum({source}) FILTER (WHERE src = dst) AS {target}")
            for target, source in column_shifts
        ),
        F.expr(f"sum(share * {krylov_cols[-1]}) AS {krylov_cols[-1]}"),
    ]
    # Adding a Krylov vector to the estimate reduces the residual by that vector minus the next.
    residual_deltas = [
        f"({col} - {next_col})" for col, next_col in zip(krylov_cols, krylov_cols[1:])
    ]
    vectors = [*residual_deltas, krylov_cols[-1]]
    gram_indices = list(combinations_with_replacement(range(len(vectors)), 2))
    products_sql = ", ".join(
        f"sum({vectors[i]} * {vectors[j]})" for i, j in gram_indices
    )
    inner_products = F.expr(f"array({products_sql})")

    estimate = graph.nodes.selectExpr("node", "0D AS value", "1D AS residual")
    prev_checkpoint = None
    for iteration in count():
        state = estimate.selectExpr(
            "node",
            "value",
            *(f"0D AS {col}" for col in krylov_cols[:-1]),
            f"residual AS {krylov_cols[-1]}",
        )
        for _ in range(_STEPS_PER_PASS):
            state = (
                graph.along(arcs, state).groupBy(F.expr("dst AS node")).agg(*step_aggs)
            )
        checkpoint = Saved(state, products=inner_products)
        if prev_checkpoint:
            prev_checkpoint.release()
        prev_checkpoint = checkpoint
        correction = np.zeros(_STEPS_PER_PASS)
        if iteration < _ACCELERATED_PASSES and graph.total_strength:
            correction = _solve_least_squares(
                dict(zip(gram_indices, checkpoint.measured["products"]))
            )
        estimate = checkpoint.rows.selectExpr(
            "node",
            f"value + {_weighted_sum_sql(krylov_cols, 1 + correction)} AS value",
            f"{krylov_cols[-1]} - ({_weighted_sum_sql(residual_deltas, correction)}) AS residual",
        )
        error, total = estimate.selectExpr("max(abs(residual))", "sum(value)").first()
        if error is None or error <= tolerance:
            ranks = estimate.select(
                "node", (F.col("value") / F.lit(total)).alias("pagerank")
            )
            return graph.hand_back(
                graph.nodes.join(ranks, "node").select("author", "pagerank")
            )


def _solve_least_squares(inner_products: dict[tuple[int, int], float]) -> np.ndarray:
    """Fit the last vector as a linear combination of the others, given their inner products."""
    gram = np.zeros((_STEPS_PER_PASS + 1,) * 2)
    for (i, j), product in inner_products.items():
        gram[i, j] = gram[j, i] = product
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1
    scaled = gram[:-1, :-1] / np.outer(norms, norms)
    return np.linalg.lstsq(scaled, gram[:-1, -1] / norms, rcond=1e-13)[0] / norms


def _weighted_sum_sql(terms: list[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e}D * {term}" for term, weight in zip(terms, weights)
    )
