"""Commenter overlap and similarity between communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import is_known_author
from threadloom.operators.ranking import running_totals, top_per_group
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.runtime import Saved


def memberships(comments: DataFrame) -> DataFrame:
    """Return the distinct (subreddit, author) pairs for comments by known authors."""
    valid_comments = comments.where(F.isnotnull("subreddit") & is_known_author())
    return valid_comments.select("subreddit", "author").distinct()


def community_overlap(
    comments: DataFrame, min_shared: int = 3, tile_size: int = 256
) -> DataFrame:
    """Return the exact set of community pairs with at least ``min_shared`` members in common.

    This is a set-similarity join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Authors
    are ordered by ``reach``, the number of communities they belong to. A community's last
    ``min_shared - 1`` members form its suffix (``aside``) and the rest form its prefix. Any pair
    that meets the threshold must share a prefix member, so only prefixes generate candidates and a
    bot that comments everywhere generates none. Suffix members are then verified individually.
    """
    members = Saved(memberships(comments)).rows
    author_reach = (
        members.groupBy("author").agg(F.count("*").alias("reach")).where("reach > 1")
    )
    shared_members = Saved(lookup_join(members, author_reach, "author")).rows
    top_members = top_per_group(
        shared_members,
        ["subreddit"],
        [F.desc("reach"), F.desc("author")],
        max(1, min_shared - 1),
    ).where(F.col("rank") < min_shared)
    suffixes = top_members.groupBy("subreddit").agg(
        F.min(F.struct("reach", "author")).alias("cut"),
        F.collect_list("author").alias("aside"),
    )
    communities = Saved(
        members.groupBy("subreddit")
        .agg(F.count("*").alias("n"))
        .join(suffixes, "subreddit", "left")
    ).rows
    suffix_members = communities.select("subreddit", F.explode("aside").alias("author"))
    prefix_members = shared_members.join(
        suffix_members, ["subreddit", "author"], "left_anti"
    )
    pairs = candidates = Saved(_count_candidates(prefix_members, tile_size)).rows
    for side in "ab":
        side_stats = communities.toDF(
            *(f"{column}_{side}" for column in communities.columns)
        )
        hot_keys = find_hot_keys(candidates, f"subreddit_{side}")
        pairs = lookup_join(pairs, side_stats, f"subreddit_{side}", hot=hot_keys)

    # Members below both cutoffs are already counted. Any other shared member is in the suffix of
    # the side with the lower cutoff, so only that suffix needs to be looked up in the other side.
    suffix_probes = pairs.selectExpr(
        *"subreddit_a subreddit_b n_a n_b n_kept".split(),
        "IF(cut_a < cut_b, subreddit_b, subreddit_a) AS subreddit",
        "explode_outer(IF(cut_a < cut_b, aside_a, aside_b)) AS author",
    )
    return (
        suffix_probes.join(shared_members, ["subreddit", "author"], "left")
        .groupBy("subreddit_a", "subreddit_b")
        .agg(
            F.expr("max(n_kept) + count(reach) AS n_shared"),
            F.max("n_a").alias("n_a"),
            F.max("n_b").alias("n_b"),
        )
        .where(F.col("n_shared") >= min_shared)
        .withColumn("jaccard", F.expr("n_shared / (n_a + n_b - n_shared)"))
    )


def similar_audiences(
    comments: DataFrame, min_percent: int = 10, tile_size: int = 256
) -> DataFrame:
    """Return the exact set of community pairs with Jaccard similarity of at least ``min_percent``%.

    A relative threshold prunes better than a fixed count: the prefix filter excludes that fraction
    of each community's members, highest reach first, and only communities of comparable size can
    match. The output schema is the same as for ``community_overlap``.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    members = Saved(memberships(comments)).rows
    author_reach = members.groupBy("author").agg(F.count("*").alias("reach"))
    ranked = running_totals(
        lookup_join(members, author_reach, "author"),
        ["subreddit"],
        ["reach", "author"],
        {"n": F.lit(1)},
    )
    prefix_members = ranked.where(
        f"reach > 1 AND 100 * (n_total - n + 1) >= {min_percent} * n_total"
    )
    pairs = Saved(_count_candidates(prefix_members, tile_size)).rows
    sizes = members.groupBy("subreddit").count()
    for side in "ab":
        pairs = lookup_join(
            pairs, sizes.toDF(f"subreddit_{side}", f"n_{side}"), f"subreddit_{side}"
        )
    # Verify candidates by looking up each member of the smaller community in the larger one.
    return (
        pairs.where(f"100 * least(n_a, n_b) >= {min_percent} * greatest(n_a, n_b)")
        .withColumn("subreddit", F.expr("IF(n_a < n_b, subreddit_a, subreddit_b)"))
        .join(members, "subreddit")
        .withColumn("subreddit", F.expr("IF(n_a < n_b, subreddit_b, subreddit_a)"))
        .join(members, ["subreddit", "author"], "left_semi")
        .groupBy("subreddit_a", "subreddit_b")
        .agg(
            F.count("*").alias("n_shared"),
            F.max("n_a").alias("n_a"),
            F.max("n_b").alias("n_b"),
        )
        .where(f"100 * n_shared >= {min_percent} * (n_a + n_b - n_shared)")
        .withColumn("jaccard", F.expr("n_shared / (n_a + n_b - n_shared)"))
    )


def _count_candidates(prefix_members: DataFrame, tile_size: int) -> DataFrame:
    """Count the prefix members shared by each pair of communities.

    Each author's communities are hashed into tiles of about ``tile_size``. Every tile pair is a
    unit of work, which spreads high-reach authors across many tasks to avoid skew. Community pairs
    are partially aggregated before the shuffle instead of being shuffled individually.
    """
    tiles = (
        prefix_members.withColumn("n_tiles", F.ceil(F.col("reach") / tile_size))
        .groupBy(
            "author", "n_tiles", F.expr("pmod(xxhash64(subreddit), n_tiles) AS tile")
        )
        .agg(F.collect_list("subreddit").alias("names"))
    )
    tile_pairs = (
        tiles.selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS other")
        .groupBy("author", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(
            F.expr("any_value(names) FILTER (WHERE tile <= other) AS lower"),
            F.expr("any_value(names) FILTER (WHERE tile > other) AS upper"),
            F.expr("bool_or(tile = other) AS within"),
        )
    )
    return (
        tile_pairs.selectExpr("*", "posexplode(lower) AS (place, one)")
        .selectExpr("one", "explode(IF(within, slice(lower, 1, place), upper)) AS two")
        .selectExpr(
            "least(one, two) AS subreddit_a", "greatest(one, two) AS subreddit_b"
        )
        .groupBy("subreddit_a", "subreddit_b")
        .agg(F.count("*").alias("n_kept"))
    )
