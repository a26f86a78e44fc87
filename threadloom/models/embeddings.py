"""Low-dimensional community embeddings, learned from the authors who comment in each community."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.audiences import memberships
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.runtime import Saved

# Coordinates are integers below this bound, so sums are exact regardless of aggregation order.
_SCALE = 1 << 20


def community_embeddings(
    comments: DataFrame,
    dimensions: int = 16,
    min_members: int = 10,
    steps: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each community with at least ``min_members`` members.

    Community vectors are initialized randomly. Each step sets every author's vector to the mean of
    their communities, then every community's to the mean of its members. Communities with shared
    audiences cluster long before all vectors converge (power iteration embedding; Lin and Cohen,
    2010). The cost is linear in the number of memberships: community pairs are never generated.
    """
    members = Saved(memberships(comments)).rows
    hot_subreddits = find_hot_keys(members, "subreddit")
    hot_authors = find_hot_keys(members, "author")
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    means = [F.expr(f"sum({dim}) DIV count(*) AS {dim}") for dim in dim_cols]
    n_authors = F.count("*").alias("n_authors")
    has_min_members = F.col("n_authors") >= min_members

    vectors = members.groupBy("subreddit").agg(n_authors).where(has_min_members)
    vectors = vectors.selectExpr(
        "*",
        *(
            f"pmod(xxhash64({seed}, '{dim}', subreddit), {_SCALE}) AS {dim}"
            for dim in dim_cols
        ),
    )
    for _ in range(steps):
        author_vectors = (
            lookup_join(members, vectors, "subreddit", hot=hot_subreddits)
            .groupBy("author")
            .agg(*means)
        )
        member_vectors = lookup_join(members, author_vectors, "author", hot=hot_authors)
        vectors = (
            member_vectors.groupBy("subreddit")
            .agg(n_authors, *means)
            .where(has_min_members)
        )

    saved = Saved(vectors, **{dim: F.avg(dim) for dim in dim_cols})
    # Center on the approximate mean; the 0.5 offset rules out zero vectors when normalizing.
    centered = [f"({dim} - {int(saved.measured[dim] or 0)}.5D)" for dim in dim_cols]
    norm = "sqrt(" + " + ".join(f"{coord} * {coord}" for coord in centered) + ")"
    return saved.rows.withColumn("length", F.expr(norm)).selectExpr(
        "subreddit",
        "n_authors",
        "array("
        + ", ".join(f"{coord} / length" for coord in centered)
        + ") AS embedding",
    )
