"""Export threads as human-readable transcripts, with each reply listed under its parent."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.paths import COMMENTS, SUBMISSIONS
from threadloom.graph.tours import compute_preorder
from threadloom.graph.trees import find_roots
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.operators.versions import (
    union_with_kind,
    merge_versions,
    parent_candidates,
)
from threadloom.runtime import Saved
from threadloom.store.dataset import Dataset
from threadloom.store.reading import open_forum

log = logging.getLogger(__name__)

TRANSCRIPTS_TABLE = "transcripts"
CYCLIC_COMMENTS_TABLE = "comments_in_cycles"


def export_transcripts(dataset: Dataset, destination: Dataset) -> DataFrame:
    """Overwrite the destination's ``transcripts`` table, sorted by ``root_id`` and ``position``.

    Versions of the same id are merged. Each submission and each orphaned comment is the root of a
    transcript; sibling replies are ordered by time, then id. Comments in or descended from a
    parent cycle are excluded and written to ``comments_in_cycles``.
    """
    submissions, comments = open_forum(dataset)
    nodes = find_roots(_link_items(submissions, comments))
    txn = destination.change()
    rootless = nodes.where("root_id IS NULL").select(_id_from_key("id").alias("id"))
    cyclic = txn.replace(CYCLIC_COMMENTS_TABLE, rootless)
    if cyclic.n_rows:
        log.warning(
            "%d comment(s) on or below a cycle left out; see %s",
            cyclic.n_rows,
            CYCLIC_COMMENTS_TABLE,
        )

    forest = nodes.where("root_id IS NOT NULL").withColumnRenamed("parent_id", "parent")
    positions = compute_preorder(
        forest, [F.asc_nulls_last("created_utc"), "id"], "root_id"
    ).select(
        _kind_from_key("id").alias("kind"),
        _id_from_key("id").alias("id"),
        _id_from_key("root").alias("root_id"),
        _kind_from_key("root").alias("root_kind"),
        "position",
        "depth",
    )
    content_cols = ["author", "created_utc", "score", "text", "selftext"]
    items = union_with_kind(
        submissions.withColumn("text", F.col("title")),
        comments.withColumns({"text": F.col("body"), "selftext": F.lit(None)}),
        "id",
        *content_cols,
    )
    merged = items.groupBy("kind", "id").agg(
        *(F.max(name).alias(name) for name in content_cols)
    )
    joined = positions.join(merged.hint("merge"), ["kind", "id"])
    ordered = joined.orderBy("root_id", "root_kind", "position")
    txn.replace(TRANSCRIPTS_TABLE, ordered, options={"compression": "zstd"})
    txn.commit()
    return txn.read(TRANSCRIPTS_TABLE)


def _link_items(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row per item, with node keys in ``id`` and ``parent_id`` (null if not found)."""
    links = merge_versions(comments, "parent_id", "link_id", "created_utc")
    parents = parent_candidates(submissions, comments)
    hot_keys = find_hot_keys(comments, "parent_id")
    parent = F.when(F.isnotnull("parent_kind"), _key(F.col("parent_kind"), "parent_id"))
    replies = lookup_join(
        links, parents.hint("merge"), "parent_id", "left", hot_keys
    ).select(
        _key(F.lit(COMMENTS), "id").alias("id"),
        parent.alias("parent_id"),
        "link_id",
        "created_utc",
    )
    threads = submissions.selectExpr("id AS link_id").distinct()
    posts = threads.withColumn("id", _key(F.lit(SUBMISSIONS), "link_id"))
    return replies.unionByName(posts, allowMissingColumns=True)


def _key(kind: Column, id_column: str) -> Column:
    """Prefix the id with its kind's initial, since a submission and a comment may share an id."""
    return F.concat_ws(":", F.substring(kind, 1, 1), id_column)


def _kind_from_key(key: str) -> Column:
    return F.when(F.col(key).startswith(COMMENTS[0]), COMMENTS).otherwise(SUBMISSIONS)


def _id_from_key(key: str) -> Column:
    return F.expr(f"IF(length({key}) > 1, substr({key}, 3), NULL)")
