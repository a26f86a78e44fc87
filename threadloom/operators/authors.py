"""Author activity, retention and migration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions.dates import epoch_day, utc_year, format_year
from threadloom.functions.text import is_known_author
from threadloom.operators.activity import HAS_COMMUNITY_AND_TIME
from threadloom.operators.ranking import most_frequent, top_per_group
from threadloom.operators.skew import lookup_join
from threadloom.operators.versions import union_with_kind
from threadloom.runtime import Saved


def author_scores(comments: DataFrame) -> DataFrame:
    """Return each author's ``count`` and mean score per community, highest mean first in each."""
    return (
        comments.groupBy("subreddit", "author")
        .agg(F.count("*").alias("count"), F.avg("score").alias("avgscore"))
        .orderBy(F.asc_nulls_last("subreddit"), F.desc_nulls_last("avgscore"), "author")
    )


def top_authors(comments: DataFrame, subreddit: str, k: int = 10) -> DataFrame:
    """Return a community's top ``k`` commenters by count, including unknown and null authors."""
    return (
        comments.where(F.col("subreddit") == subreddit)
        .groupBy("author")
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("author"))
        .limit(k)
    )


def top_authors_per_community(comments: DataFrame, k: int = 10) -> DataFrame:
    """Return each community's top ``k`` known commenters by count, with mean score and share."""
    # The community subtotal row has a null author. It ranks first and is retained with the top
    # authors, which avoids a second scan and a join.
    counts = (
        comments.where(F.isnotnull("subreddit") & is_known_author())
        .groupingSets([["subreddit", "author"], ["subreddit"]], "subreddit", "author")
        .agg(F.count("*").alias("n_comments"), F.avg("score").alias("avgscore"))
    )
    ranked = top_per_group(
        counts, ["subreddit"], [F.desc("n_comments"), "author"], k + 1
    )
    total = F.max("n_comments").over(Window.partitionBy("subreddit"))
    return (
        ranked.withColumn("share", F.col("n_comments") / total)
        .where("rank > 1")
        .selectExpr(
            "subreddit", "rank - 1 AS rank", "author", "n_comments", "avgscore", "share"
        )
    )


def author_profiles(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Summarise each known author's volume, reach, score, active period and main community."""
    activity = union_with_kind(
        submissions, comments, "author", "subreddit", "created_utc", "score"
    )
    # Grouping sets aggregate each author's rows per community and per day in a single scan.
    subtotals = (
        activity.where(is_known_author())
        .withColumn("day", epoch_day())
        .groupingSets(
            [["author", "subreddit"], ["author", "day"]], "author", "subreddit", "day"
        )
        .agg(
            F.expr("grouping(day) = 1 AS by_community"),
            F.expr("count(*) AS n"),
            F.expr("count_if(kind = 'submissions') AS n_posts"),
            F.expr("try_sum(score) AS score"),
            F.expr("min(created_utc) AS first_utc"),
            F.expr("max(created_utc) AS last_utc"),
        )
    )
    return subtotals.groupBy("author").agg(
        F.expr("sum(n_posts) FILTER (WHERE by_community) AS n_posts"),
        F.expr("sum(n - n_posts) FILTER (WHERE by_community) AS n_comments"),
        F.expr("count(subreddit) AS n_subreddits"),
        F.expr("count(day) AS n_active_days"),
        F.expr("try_sum(score) FILTER (WHERE by_community) AS score_sum"),
        F.expr("min(first_utc) AS first_utc"),
        F.expr("max(last_utc) AS last_utc"),
        most_frequent("subreddit", "n").alias("main_subreddit"),
    )


def author_retention(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute author retention by community, first-year cohort and ``years_after``."""
    activity = union_with_kind(
        submissions, comments, "subreddit", "author", "created_utc"
    )
    active_counts = (
        activity.where(HAS_COMMUNITY_AND_TIME)
        .where(is_known_author())
        .groupBy("subreddit", "author")
        .agg(F.collect_set(utc_year()).alias("years"))
        .selectExpr("subreddit", "array_min(years) AS cohort", "explode(years) AS year")
        .groupBy("subreddit", "cohort", F.expr("bigint(year - cohort) AS years_after"))
        .agg(F.count("*").alias("n_active"))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("subreddit", "cohort"))
    return active_counts.withColumn("cohort_size", cohort_size).withColumns(
        {"cohort": format_year("cohort"), "retention": F.expr("n_active / cohort_size")}
    )


def author_migration(comments: DataFrame) -> DataFrame:
    """Count authors whose main community changes year over year, per year and direction.

    ``share`` is relative to all authors whose main community was ``from_subreddit`` the year before.
    """
    main_communities = (
        comments.where(HAS_COMMUNITY_AND_TIME)
        .where(is_known_author())
        .groupBy("author", utc_year().alias("year"), "subreddit")
        .count()
        .groupBy("author", "year")
        .agg(most_frequent("subreddit", "count").alias("from_subreddit"))
    )
    next_year_window = Window.partitionBy("author").orderBy("year").rangeBetween(1, 1)
    flows = Saved(
        main_communities.withColumn(
            "to_subreddit", F.max("from_subreddit").over(next_year_window)
        )
        .groupBy("year", "from_subreddit", "to_subreddit")
        .agg(F.count("*").alias("n_authors"))
    ).rows.withColumn("origin", F.concat_ws(" ", "year", "from_subreddit"))
    origin_totals = flows.groupBy("origin").agg(F.sum("n_authors").alias("n_residents"))
    return lookup_join(
        flows.where("from_subreddit != to_subreddit"), origin_totals, "origin"
    ).select(
        format_year("year + 1").alias("year"),
        "from_subreddit",
        "to_subreddit",
        "n_authors",
        F.expr("n_authors / n_residents AS share"),
    )


def participation_inequality(comments: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top 1% share of known authors' comments per community.

    Authors are grouped by comment count. N comments produce at most sqrt(2N) distinct counts,
    which keeps the window partition small even for large communities.
    """
    histogram = (
        comments.where(F.isnotnull("subreddit") & is_known_author())
        .groupBy("subreddit", "author")
        .agg(F.count("*").alias("each"))
        .groupBy("subreddit", "each")
        .agg(F.count("*").alias("authors"))
    )
    community_window = Window.partitionBy("subreddit")
    ranked = histogram.withColumns(
        {
            "n": F.sum("authors").over(community_window),
            "above": F.sum("authors").over(community_window.orderBy(F.desc("each")))
            - F.col("authors"),
        }
    )
    # Sum pairwise differences: add each count once per lower count, subtract it once per higher.
    pairwise_diff_sum = (
        "sum(CAST(each * authors AS decimal(18)) * (n - authors - 2 * above))"
    )
    n_top_authors = "greatest(0, least(authors, (n + 99) DIV 100 - above))"
    return ranked.groupBy("subreddit").agg(
        F.expr("max(n) AS n_authors"),
        F.expr("sum(each * authors) AS n_comments"),
        F.expr(f"double({pairwise_diff_sum}) / max(n) / sum(each * authors) AS gini"),
        F.expr(f"sum(each * {n_top_authors}) / sum(each * authors) AS top_share"),
    )
