"""Detect accounts that repeatedly co-occur, a possible sign of coordinated behaviour.

Time is bucketed into slots the length of the maximum allowed gap. A *visit* aggregates an author's
comments in one slot of a thread, and can only co-occur with visits in the same or an adjacent slot.
The join key is the *cell*, a range of consecutive slots in a thread, so only visits at a cell
boundary need to be replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import is_known_author
from threadloom.operators.ranking import top_per_group
from threadloom.operators.skew import find_hot_keys, lookup_join
from threadloom.operators.versions import merge_versions
from threadloom.runtime import Saved

_PAIR_COLUMNS = ["author_a", "author_b"]
_UNDIRECTED_PAIR_EXPRS = [
    "least(author, other) AS author_a",
    "greatest(author, other) AS author_b",
]

# Larger cells replicate fewer visits but compare more pairs that are too far apart to match.
_CELL_SLOTS = 8
_THREAD_OF_CELL = "substring(cell, instr(cell, ' ') + 1)"

# Threads with at most this many visits yield too few pairs to justify the prefix filter's joins.
_HOT_THREAD_THRESHOLD = 256


def coordinated_authors(
    comments: DataFrame, within_seconds: int = 300, min_threads: int = 2
) -> DataFrame:
    """Return the exact set of known author pairs that co-occur in at least ``min_threads`` threads.

    Two authors co-occur in a thread if they comment there at most ``within_seconds`` apart.
    ``n_met`` counts those threads, ``n_shared`` counts all threads where both comment, and ``share``
    is their ratio. Comment versions are merged first; comments without a thread or timestamp are
    ignored.
    """
    visits = _with_thread_size(_aggregate_visits(comments, max(within_seconds, 1)))
    cold_visits = visits.rows.where("size IS NULL")
    hot_visits = Saved(
        _mark_busiest_threads(visits.rows.where("size IS NOT NULL"), min_threads - 1)
    )
    prefix_visits = cold_visits.unionByName(
        hot_visits.rows.where("NOT aside").drop("aside")
    )
    candidates = Saved(_count_cooccurrences(prefix_visits, within_seconds))
    pair_counts = candidates.rows.union(
        _add_deferred_cooccurrences(candidates.rows, hot_visits.rows, within_seconds)
    )
    qualifying_pairs = pair_counts.where(F.col("n_met") >= min_threads)
    pairs = Saved(
        qualifying_pairs.groupBy(_PAIR_COLUMNS).agg(F.max("n_met").alias("n_met"))
    )
    hot_visits.release()
    candidates.release()
    shared_counts = _count_shared_threads(pairs.rows, visits.rows)
    visits.release()
    pairs.release()
    return shared_counts.selectExpr("*", "n_met / n_shared AS share")


def _aggregate_visits(comments: DataFrame, slot_seconds: int) -> DataFrame:
    merged = merge_versions(comments, "author", "link_id", "created_utc")
    slot_expr = f"created_utc DIV {slot_seconds} - IF(created_utc % {slot_seconds} < 0, 1, 0) AS slot"
    return (
        merged.where(is_known_author())
        .dropna(subset=["link_id", "created_utc"])
        .groupBy("author", "link_id", F.expr(slot_expr))
        .agg(F.min("created_utc").alias("came"), F.max("created_utc").alias("went"))
    )


def _with_thread_size(visits: DataFrame) -> Saved:
    """Add ``size``: the visit count for hot threads, or null for other threads."""
    saved_visits = Saved(visits)
    thread_sizes = saved_visits.rows.groupBy("link_id").agg(F.count("*").alias("size"))
    # Materialise the lookup so Spark knows its size when choosing a broadcast or shuffle join.
    hot_threads = Saved(thread_sizes.where(F.col("size") > _HOT_THREAD_THRESHOLD))
    visits_with_size = Saved(
        lookup_join(saved_visits.rows, hot_threads.rows, "link_id", "left")
    )
    saved_visits.release()
    hot_threads.release()
    return visits_with_size


def _mark_busiest_threads(visits: DataFrame, n_threads: int) -> DataFrame:
    """Flag visits to each author's ``n_threads`` busiest threads as deferred (``aside``).

    This is a prefix filter. All authors use the same thread ordering, so a pair that co-occurs in
    more than ``n_threads`` threads also co-occurs in one that neither author deferred. The busiest
    threads overall generate no candidate pairs.
    """
    if n_threads < 1:
        return visits.withColumn("aside", F.lit(False))
    author_threads = visits.select("author", "link_id", "size").distinct()
    busiest = top_per_group(
        author_threads, ["author"], [F.desc("size"), "link_id"], n_threads
    )
    busiest_by_author = busiest.groupBy("author").agg(
        F.collect_list("link_id").alias("busiest")
    )
    is_deferred = F.array_contains("busiest", F.col("link_id")).alias("aside")
    return lookup_join(visits, busiest_by_author, "author").select(
        *visits.columns, is_deferred
    )


def _explode_to_cells(visits: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Explode each visit into one row per cell from ``slot - before`` to ``slot + after``."""
    cell_range = f"sequence((slot - {before}) DIV {_CELL_SLOTS}, (slot + {after}) DIV {_CELL_SLOTS})"
    exploded = visits.selectExpr("*", f"explode({cell_range}) AS run")
    return exploded.selectExpr(
        "concat_ws(' ', run, link_id) AS cell", "author", "came", "went"
    )


def _find_cooccurrences(
    visit_pairs: DataFrame, within_seconds: int, *columns: str
) -> DataFrame:
    """Return distinct ``columns`` and ``link_id`` where visits ``a`` and ``b`` co-occur."""
    gap = F.expr("greatest(a.came - b.went, b.came - a.went)")
    cooccurrences = visit_pairs.where(gap <= within_seconds)
    return cooccurrences.selectExpr(
        *columns, f"{_THREAD_OF_CELL} AS link_id"
    ).distinct()


def _count_cooccurrences(visits: DataFrame, within_seconds: int) -> DataFrame:
    """Count the threads in which each author pair co-occurs, as ``n_met``."""
    # Both sides of the self-join are identical, so Spark reuses a single shuffle.
    cell_visits = _explode_to_cells(visits, after=1)
    visit_pairs = lookup_join(cell_visits.alias("a"), cell_visits.alias("b"), "cell")
    pair_exprs = "a.author AS author_a", "b.author AS author_b"
    cooccurrences = _find_cooccurrences(
        visit_pairs.where("a.author < b.author"), within_seconds, *pair_exprs
    )
    return cooccurrences.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("n_met"))


def _add_deferred_cooccurrences(
    candidates: DataFrame, visits: DataFrame, within_seconds: int
) -> DataFrame:
    """Return candidate pairs that also co-occur in deferred threads, adding those to ``n_met``.

    The author whose deferred threads extend further down the ordering has deferred every shared
    thread that either author did, so only that author's deferred visits are checked. Ties go to
    the author with fewer deferred visits.
    """
    deferred = visits.where("aside")
    cutoff = F.max(F.struct(-F.col("size"), "link_id"))
    ranks = deferred.groupBy("author").agg(F.struct(cutoff, -F.count("*")))
    pairs = Saved(_orient_pairs_by_rank(candidates, ranks)).rows
    other_visits = _explode_to_cells(deferred, before=1, after=1).withColumnRenamed(
        "author", "other"
    )
    probes = lookup_join(pairs, other_visits.alias("b"), "other")
    visit_pairs = probes.join(_explode_to_cells(visits).alias("a"), ["author", "cell"])
    cooccurrences = _find_cooccurrences(
        visit_pairs, within_seconds, *_UNDIRECTED_PAIR_EXPRS, "n_met"
    )
    return cooccurrences.groupBy(_PAIR_COLUMNS).agg(
        F.expr("max(n_met) + count(*) AS n_met")
    )


def _orient_pairs_by_rank(pairs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Orient pairs as (``author``, ``other``) by ascending rank. Both must appear in ``ranks``."""
    ranked = pairs
    for column in _PAIR_COLUMNS:
        hot_keys = find_hot_keys(pairs, column)
        ranked = lookup_join(
            ranked, ranks.toDF(column, f"rank_{column}"), column, hot=hot_keys
        )
    return ranked.selectExpr(
        "IF(rank_author_a <= rank_author_b, author_a, author_b) AS author",
        "IF(rank_author_a <= rank_author_b, author_b, author_a) AS other",
        "n_met",
    )


def _count_shared_threads(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``n_shared``, checking only the less active author's threads to limit bot fan-out."""
    paired_authors = Saved(
        pairs.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("author")).distinct()
    ).rows
    author_visits = lookup_join(visits, paired_authors, "author", "left_semi").select(
        "author", "link_id"
    )
    author_threads = Saved(author_visits.distinct()).rows
    directed_pairs = _orient_pairs_by_rank(
        pairs, author_threads.groupBy("author").count()
    )
    # Each pair is repeated for every thread checked, so use a surrogate key to reduce shuffle size.
    pairs_with_id = Saved(
        directed_pairs.withColumn("pair", F.monotonically_increasing_id())
    ).rows
    probes = lookup_join(pairs_with_id, author_threads, "author").select(
        "pair", "other", "link_id"
    )
    shared_threads = probes.join(
        author_threads.toDF("other", "link_id"), ["other", "link_id"], "left_semi"
    )
    counts = shared_threads.groupBy("pair").agg(F.count("*").alias("n_shared"))
    return pairs_with_id.join(counts, "pair").selectExpr(
        *_UNDIRECTED_PAIR_EXPRS, "n_met", "n_shared"
    )
