"""The author reply network.

A reply is an edge from a comment's author to its parent's author, if both are known and differ.
"""

from __future__ import annotations

from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.text import is_known_author
from threadloom.operators.skew import HotKeys, find_hot_keys, lookup_join
from threadloom.operators.threads import merged_replies
from threadloom.runtime import Saved, rebind_to_session, clone_session

# Arcs per task: enough to justify the task overhead, and few enough to join in memory.
_MIN_TASK_ARCS = 25_000
_MAX_TASK_ARCS = 4_000_000


def aggregate_author_pairs(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row per author pair ``a`` < ``b`` with at least one reply between them.

    ``forth`` aggregates the replies from a to b and ``back`` those from b to a. Both are structs
    of ``n_replies``, ``first_utc`` and ``last_utc``.
    """
    replies = merged_replies(
        submissions, comments, ["author", "created_utc"], ["author"]
    )
    directions = {"forth": "author < parent_author", "back": "author > parent_author"}
    aggregations = (
        F.expr(
            f"""struct(count_if({condition}) AS n_replies,
                       min(created_utc) FILTER (WHERE {condition}) AS first_utc,
                       max(created_utc) FILTER (WHERE {condition}) AS last_utc) AS {name}"""
        )
        for name, condition in directions.items()
    )
    return (
        replies.where(is_known_author() & is_known_author("parent_author"))
        .where("author != parent_author")
        .groupBy(
            F.least("author", "parent_author").alias("a"),
            F.greatest("author", "parent_author").alias("b"),
        )
        .agg(*aggregations)
    )


def build_reply_network(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row per directed author edge, with the reverse reply count in ``n_back``."""
    directions = """inline(array(
        struct(a AS src_author, b AS dst_author, forth AS own, back.n_replies AS n_back),
        struct(b AS src_author, a AS dst_author, back AS own, forth.n_replies AS n_back)))"""
    return (
        aggregate_author_pairs(submissions, comments)
        .selectExpr(directions)
        .select("src_author", "dst_author", "own.*", "n_back")
        .where("n_replies > 0")
    )


class AuthorGraph:
    """The reply network, materialized for iterative graph algorithms.

    ``nodes`` holds each ``author``'s numeric id ``node``, ``degree``, ``n_replies`` (replies sent)
    and ``strength`` (replies sent plus received). ``arcs`` holds every edge in both directions:
    ``src``, ``dst``, ``n_replies`` (from src to dst) and ``weight`` (replies in both directions).
    Build it once and reuse it across algorithms.
    """

    def __init__(self, submissions: DataFrame, comments: DataFrame):
        self._home = comments.sparkSession
        pairs = aggregate_author_pairs(submissions, comments)
        # Hash authors to node ids to avoid a join. On a collision, retry with another seed.
        for seed in count():
            hashed_pairs = pairs.selectExpr(
                "a",
                "b",
                f"xxhash64({seed}, a) AS node_a",
                f"xxhash64({seed}, b) AS node_b",
                "forth.n_replies AS forth",
                "back.n_replies AS back",
            )
            checkpoint = Saved(hashed_pairs, n_pairs=F.count("*"))
            self.session = create_graph_session(
                self._home, 2 * checkpoint.measured["n_pairs"]
            )
            arcs = checkpoint.read_in(self.session).selectExpr(
                """inline(array(
                    struct(a AS author, node_a AS src, node_b AS dst, forth AS n_replies),
                    struct(b AS author, node_b AS src, node_a AS dst, back AS n_replies)))""",
                "forth + back AS weight",
            )
            nodes = arcs.groupBy(F.col("src").alias("node")).agg(
                F.expr("min(author) AS author"),
                F.expr("min(author) != max(author) AS clash"),
                F.expr("count(*) AS degree"),
                F.expr("sum(n_replies) AS n_replies"),
                F.expr("sum(weight) AS strength"),
            )
            checkpoint = Saved(
                nodes, clashes=F.count_if("clash"), strength=F.sum("strength")
            )
            if not checkpoint.measured["clashes"]:
                break
        self.arcs = arcs.drop("author")
        self.nodes = checkpoint.rows.drop("clash")
        self.total_strength = checkpoint.measured["strength"] or 0

    @cached_property
    def hubs(self) -> HotKeys:
        """The hot keys: nodes with too many arcs for one task."""
        return find_hot_keys(self.arcs, "src")

    def along(
        self, arcs: DataFrame, node_values: DataFrame, endpoint: str = "src"
    ) -> DataFrame:
        """Join ``node_values`` (one row per ``node``) to the arcs on the given ``endpoint``."""
        lookup = node_values.withColumnRenamed("node", endpoint).hint("shuffle_hash")
        return lookup_join(arcs, lookup, endpoint, hot=self.hubs)

    def hand_back(self, result: DataFrame) -> DataFrame:
        """Rebind a result to the SparkSession of the input DataFrames."""
        return rebind_to_session(result, self._home)


def create_graph_session(spark: SparkSession, n_arcs: int) -> SparkSession:
    """Create a session tuned for iterating over a graph of known size.

    Partitions are sized up front and hubs are salted, so adaptive query execution gains nothing
    by replanning after every stage. Generated code is reused across iterations.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        1, n_arcs // _MAX_TASK_ARCS, min(n_cores, n_arcs // _MIN_TASK_ARCS)
    )
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
    }
    return clone_session(spark, settings)
