"""Row lookups by community, time, author and id.

Predicates compare stored columns with literals, so they are pushed down to the Parquet scan and
benefit from ``optimize_layout``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.dates import month_bounds
from threadloom.functions.paths import COMMENTS, SUBMISSIONS
from threadloom.operators.ranking import running_totals
from threadloom.operators.skew import find_hot_keys, lookup_join, will_be_broadcast
from threadloom.operators.versions import union_with_kind

# Columns included in monthly extracts.
MONTH_COLUMNS = {
    SUBMISSIONS: (
        "subreddit",
        "author",
        "created_utc",
        "score",
        "title",
        "selftext",
        "id",
    ),
    COMMENTS: (
        "subreddit",
        "author",
        "created_utc",
        "score",
        "body",
        "id",
        "parent_id",
        "link_id",
    ),
}


def preview(
    submissions: DataFrame, n: int = 10, order_by: str | None = None
) -> DataFrame:
    """Return ``n`` arbitrary submissions, or the first ``n`` sorted by ``order_by``."""
    df = submissions.orderBy(order_by) if order_by else submissions
    return df.select("subreddit", "title", "author", "created_utc").limit(n)


def filter_by_month(
    df: DataFrame, subreddit: str, year: int, month: int, zone: str = "UTC"
) -> DataFrame:
    """Filter to one community and month. Both bounds are exclusive, omitting its first second."""
    start, end = month_bounds(year, month, zone)
    created_utc = F.col("created_utc")
    return df.where(
        (F.col("subreddit") == subreddit) & (created_utc > start) & (created_utc < end)
    )


def comments_in_month(
    comments: DataFrame, subreddit: str, year: int, month: int, zone: str = "UTC"
) -> DataFrame:
    """Apply ``filter_by_month`` and select the comment extract columns."""
    return filter_by_month(comments, subreddit, year, month, zone).select(
        *MONTH_COLUMNS[COMMENTS]
    )


def submissions_in_month(
    submissions: DataFrame, subreddit: str, year: int, month: int, zone: str = "UTC"
) -> DataFrame:
    """Apply ``filter_by_month`` and select the submission extract columns."""
    return filter_by_month(submissions, subreddit, year, month, zone).select(
        *MONTH_COLUMNS[SUBMISSIONS]
    )


def filter_by_time_range(df: DataFrame, start: int, end: int) -> DataFrame:
    """Filter to the half-open interval ``[start, end)``, so adjacent ranges do not overlap."""
    return df.where((F.col("created_utc") >= start) & (F.col("created_utc") < end))


def activity_in_time_range(
    submissions: DataFrame, comments: DataFrame, start: int, end: int
) -> DataFrame:
    """Apply ``filter_by_time_range`` to submissions and comments across all communities."""
    activity = union_with_kind(
        submissions, comments, "subreddit", "id", "author", "created_utc", "score"
    )
    return filter_by_time_range(activity, start, end)


def filter_by_author(
    df: DataFrame, author: str, subreddit: str | None = None
) -> DataFrame:
    """Return one author's rows in chronological order, optionally limited to one community."""
    if subreddit is not None:
        df = df.where(F.col("subreddit") == subreddit)
    return df.where(F.col("author") == author).orderBy(
        F.asc_nulls_last("created_utc"), "id"
    )


def filter_by_ids(
    df: DataFrame, ids: DataFrame | Iterable[str], key: str = "id"
) -> DataFrame:
    """Return rows whose ``key`` is in a short list or the ``id`` column of a table of any size.

    Use ``link_id`` as the key to fetch whole threads, or ``parent_id`` to fetch direct replies.
    """
    if not isinstance(ids, DataFrame):
        return df.where(F.col(key).isin(list(ids)))
    distinct_ids = ids.select(F.col("id").alias(key)).distinct()
    return lookup_join(df, distinct_ids, key, "left_semi").select(*df.columns)


def lookup_by_keys(df: DataFrame, ids_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``filter_by_ids`` per key, returning a row once per matching key, named in ``access``.

    Keys that share a broadcastable id table are looked up in one scan. A large table requires a
    shuffle, whose tasks would hold every row once per key, so each key is joined separately instead.
    """
    keys_by_table, matches = defaultdict(list), []
    for key, ids in ids_by_key.items():
        keys_by_table[ids].append(key)
    for ids, keys in keys_by_table.items():
        if len(keys) > 1 and will_be_broadcast(ids):
            unpivoted = df.unpivot(df.columns, keys, "access", "_value")
            matches.append(filter_by_ids(unpivoted, ids, "_value").drop("_value"))
        else:
            matches += (
                filter_by_ids(df, ids, key).withColumn("access", F.lit(key))
                for key in keys
            )
    return reduce(DataFrame.union, matches)


def fetch_by_ids(
    submissions: DataFrame, comments: DataFrame, ids: DataFrame
) -> DataFrame:
    """Apply ``filter_by_ids`` to both tables. ``text`` is the submission title or comment body."""
    activity = union_with_kind(
        submissions.withColumnRenamed("title", "text"),
        comments.withColumnRenamed("body", "text"),
        *"id subreddit author created_utc score text".split(),
    )
    return filter_by_ids(activity, ids)


def author_timelines(
    submissions: DataFrame, comments: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return the given authors' activity, numbered chronologically per author as ``seq``.

    ``authors`` has ``author`` and ``subreddit`` columns. A null ``subreddit`` matches any community.
    """
    sort_columns = ["created_utc", "id", "kind", "subreddit", "score"]
    activity = union_with_kind(
        submissions, comments, "author", "subreddit", "id", "created_utc", "score"
    )
    scopes = authors.groupBy("author").agg(
        F.bool_or(F.isnull("subreddit")).alias("everywhere")
    )
    # Composite (author, subreddit) join key. The length prefix prevents collisions.
    join_key = F.expr("concat(length(author), ' ', author, subreddit) AS place")
    requested_keys = authors.select(join_key, F.lit(True).alias("here")).distinct()
    author_activity = lookup_join(activity, scopes, "author").select("*", join_key)
    hot_keys = find_hot_keys(activity.select(join_key), "place")
    matched = lookup_join(
        author_activity, requested_keys, "place", "left", hot_keys
    ).where("everywhere OR here")
    sort_order = [F.asc_nulls_last(column) for column in sort_columns]
    numbered = running_totals(
        matched.select("author", *sort_columns),
        ["author"],
        sort_order,
        {"seq": F.lit(1)},
    )
    return numbered.select(
        "author", "seq", "kind", "subreddit", "id", "created_utc", "score"
    )
