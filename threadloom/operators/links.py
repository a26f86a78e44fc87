"""Domain and URL metrics for link submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import is_web_url, extract_domain
from threadloom.operators.activity import HAS_COMMUNITY_AND_TIME
from threadloom.operators.ranking import top_per_group
from threadloom.operators.versions import merge_versions


def domain_ranking(submissions: DataFrame, k: int = 10) -> DataFrame:
    """Return each community's ``k`` most linked domains, with their mean score."""
    counts = (
        submissions.where("NOT is_self AND subreddit IS NOT NULL")
        .groupBy("subreddit", extract_domain().alias("domain"))
        .agg(F.count("*").alias("n_posts"), F.avg("score").alias("avgscore"))
        .where("domain != ''")
    )
    ranked = top_per_group(counts, ["subreddit"], [F.desc("n_posts"), "domain"], k)
    return ranked.select("subreddit", "rank", "domain", "n_posts", "avgscore")


def link_spread(submissions: DataFrame) -> DataFrame:
    """Find URLs posted in multiple communities, with the first one and the delay to the second."""
    # Each URL has one row per community plus a subtotal row, whose null subreddit sorts first.
    # Only the top three rows are needed: the subtotal and the two earliest communities.
    url_stats = (
        merge_versions(submissions, "subreddit", "created_utc", "is_self", "url")
        .where(HAS_COMMUNITY_AND_TIME)
        .where(~F.col("is_self") & is_web_url())
        .groupBy("url", "subreddit")
        .agg(F.count("*").alias("n"), F.min("created_utc").alias("since"))
        .groupingSets([["url", "subreddit"], ["url"]], "url", "subreddit")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("places"),
            F.min("since").alias("since"),
        )
    )
    return (
        top_per_group(url_stats, ["url"], ["since", "subreddit"], 3)
        .groupBy("url")
        .agg(
            F.expr("max(n) AS n_posts"),
            F.expr("max(places) AS n_subreddits"),
            F.expr("max(subreddit) FILTER (WHERE rank = 2) AS first_subreddit"),
            F.expr("min(since) AS first_utc"),
            F.expr("try_subtract(max(since), min(since)) AS spread_s"),
        )
        .where("n_subreddits > 1")
    )
