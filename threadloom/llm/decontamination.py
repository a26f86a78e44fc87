"""Detect benchmark contamination in a corpus using its positional index.

Each benchmark item is split into sliding word windows, and only the posting lists for the items'
terms are fetched. Within each segment, a window's rarest term provides the candidate positions.
These are intersected with the other posting lists, shifted by term offset, from rare to common.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode,
    find_segment_indices,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from threadloom.llm.corpus import (
    ROW_KEY,
    decode_doc_id,
    merged_spans,
    text_bytes,
    exclude_rows,
)
from threadloom.llm.postings import DIRECTORY_TERM, PositionalIndex, decode_positions
from threadloom.llm.words import ALPHANUMERIC_RULE
from threadloom.runtime import MIB, Saved

_CANDIDATE_BATCH_SIZE = 1 << 20

_MATCH_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "ordinal": pa.int32(),
        "id": pa.int64(),
        "version": pa.int64(),
    }
    | {
        "item_id": pa.string(),
        "exact": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class PhraseSearch:
    """Configuration for phrase and proximity search.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A proximity match contains a window's words in order, with up to ``slop`` intervening words.
    The benchmark is broadcast and searched one block at a time, with about ``block_bytes`` of
    text per block. The block size does not affect results.
    """

    window_words: int = 10
    slop: int = 2
    block_bytes: int = 4 * MIB


class _Windows(NamedTuple):
    """The windows of a benchmark block. Each ``terms`` row holds term IDs, padded with -1."""

    vocabulary: pa.Array
    item_ids: pa.Array
    item: np.ndarray
    terms: np.ndarray


def find_matches(
    index: PositionalIndex, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Find occurrences of the benchmark items (item_id, text) in the index.

    Returns ``doc_id``, ``item_id``, ``exact``, ``start`` and ``end``. Spans are word offsets;
    overlapping or adjacent spans with the same item and match type are merged. Item IDs are cast
    to strings, with null mapped to the empty string. Items without words never match.
    """
    matches = _search(index, benchmark, config)
    return matches.select(
        decode_doc_id().alias("doc_id"), "item_id", "exact", "start", "end"
    )


def contamination_report(
    index: PositionalIndex, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the benchmark overlap for each indexed row.

    ``spans`` covers the words in exact window matches, ``n_hit`` counts those words, and ``items``
    lists the sorted IDs of the matching items. ``near_items`` lists items with only proximity
    matches, which do not mark a document as ``contaminated``.

    Null texts have no words, and long texts are not truncated. Rows are identified by index
    position, so IDs may be null or duplicated. Benchmark rows sharing an item_id form one item.
    """
    exact = F.col("exact")
    items = F.sort_array(F.collect_set(F.when(exact, F.col("item_id"))))
    spans = merged_spans(F.when(exact, F.col("start")), F.when(exact, F.col("end")))
    near_items = F.array_except(F.sort_array(F.collect_set("item_id")), items)
    aggregations = {"spans": spans, "items": items, "near_items": near_items}
    matches_by_doc = _search(index, benchmark, config).groupBy("segment", "ordinal")
    hits = matches_by_doc.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        index.documents()
        .join(hits, ["segment", "ordinal"], "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in aggregations})
        .select(decode_doc_id().alias("doc_id"), "n_words", *aggregations)
        .withColumn(
            "n_hit",
            F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows that contain an exact match of any benchmark window, preserving all columns."""
    config = PhraseSearch(window_words, slop=0)
    matches = _search(PositionalIndex.build(docs), benchmark, config)
    return exclude_rows(docs, matches.select(ROW_KEY).distinct())


def _search(
    index: PositionalIndex, benchmark: DataFrame, config: PhraseSearch
) -> DataFrame:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    distinct_items = benchmark.select(item_id, text_bytes().alias("data")).distinct()
    items = Saved(distinct_items, n_bytes=F.sum(F.length("data") + F.length("item_id")))
    n_blocks = max(1, math.ceil((items.measured["n_bytes"] or 0) / config.block_bytes))
    block_expr = F.pmod(F.xxhash64("item_id", "data"), F.lit(n_blocks))
    block_matches = [
        _search_block(index, items.rows.where(block_expr == block_id).toArrow(), config)
        for block_id in range(n_blocks)
    ]
    items.release()
    return reduce(DataFrame.union, block_matches)


def _search_block(
    index: PositionalIndex, items: pa.Table, config: PhraseSearch
) -> DataFrame:
    spark = index.rows.sparkSession
    windows = _build_windows(items, config.window_words)
    terms = pa.table(
        {"term": pa.concat_arrays([windows.vocabulary, pa.array([DIRECTORY_TERM])])}
    )
    postings = index.rows.join(
        F.broadcast(spark.createDataFrame(terms)), "term", "left_semi"
    )
    broadcast_windows = spark.sparkContext.broadcast(windows._asdict())

    def search_segment(segment_postings: pa.Table) -> pa.Table:
        return _search_segment(
            segment_postings, _Windows(**broadcast_windows.value), config.slop
        )

    matches = postings.groupBy("segment").applyInArrow(
        search_segment, from_arrow_schema(_MATCH_SCHEMA)
    )
    saved_matches = Saved.freeing_shuffles(matches)
    broadcast_windows.unpersist()
    return saved_matches.rows


def _build_windows(items: pa.Table, width: int) -> _Windows:
    words, offsets = ALPHANUMERIC_RULE.split(items["data"].combine_chunks())
    term_ids, vocabulary = dictionary_encode(words)
    item_codes, item_ids = dictionary_encode(items["item_id"].combine_chunks())
    n_windows = np.maximum(np.diff(offsets) - width + 1, np.diff(offsets) > 0)
    positions = concat_ranges(offsets[:-1], n_windows)[:, None] + np.arange(width)
    in_bounds = positions < np.repeat(offsets[1:], n_windows)[:, None]
    terms = np.where(in_bounds, term_ids[np.where(in_bounds, positions, 0)], -1)
    unique_windows = np.unique(
        np.column_stack([np.repeat(item_codes, n_windows), terms]), axis=0
    )
    return _Windows(vocabulary, item_ids, unique_windows[:, 0], unique_windows[:, 1:])


def _search_segment(postings: pa.Table, windows: _Windows, slop: int) -> pa.Table:
    documents = postings["documents"].combine_chunks().flatten()
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    term_ids = (
        pc.index_in(postings["term"], windows.vocabulary)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )
    positions, lengths = decode_positions(postings["gaps"].combine_chunks())
    window_idx, start, end = _intersect_postings(
        np.repeat(term_ids, lengths), positions, windows, slop
    )

    ordinal = find_segment_indices(doc_offsets, start)
    is_exact = end - start == (windows.terms >= 0).sum(axis=1)[window_idx]
    # Group by (document, item, match type) so that all spans can be merged with a single sort.
    group_key = (
        ordinal * len(windows.item_ids) + windows.item[window_idx]
    ) * 2 + is_exact
    order = np.flatnonzero(end <= doc_offsets[ordinal + 1])
    order = order[np.lexsort((start[order], group_key[order]))]
    group_starts, group_sizes = find_runs(group_key[order])
    group_offset = np.repeat(group_starts, group_sizes) << 32
    max_end = np.maximum.accumulate(end[order] + group_offset)
    run_starts, run_lengths = find_runs(
        lengths_to_offsets((start[order] + group_offset)[1:] > max_end[:-1])[
            : len(order)
        ]
    )
    first_idx = order[run_starts]
    merged_end = (max_end - group_offset)[run_starts + run_lengths - 1]
    matches = {
        "segment": np.full(len(first_idx), postings["segment"][0].as_py()),
        "ordinal": ordinal[first_idx],
        **{name: documents.field(name).take(ordinal[first_idx]) for name in ROW_KEY},
        "item_id": windows.item_ids.take(windows.item[window_idx[first_idx]]),
        "exact": is_exact[first_idx],
        "start": start[first_idx] - doc_offsets[ordinal[first_idx]],
        "end": merged_end - doc_offsets[ordinal[first_idx]],
    }
    return pa.Table.from_pydict(matches, _MATCH_SCHEMA)


def _intersect_postings(
    term_ids: np.ndarray, positions: np.ndarray, windows: _Windows, slop: int
) -> np.ndarray:
    """Return a (3, n) array with the window index, start and end of each match in a segment."""
    # Pack all posting lists into one sorted array, bounded by sentinels that can never match.
    postings = np.concatenate(
        [[-(2**62)], np.sort(term_ids << 32 | positions), [2**62]]
    )
    lengths = np.bincount(term_ids, minlength=len(windows.vocabulary))
    frequency = np.append(lengths, len(postings)).astype(np.int32)[windows.terms]
    candidates = np.flatnonzero(frequency.all(axis=1))
    terms = windows.terms[candidates].astype(np.int64)
    by_rarity = np.argsort(frequency[candidates])
    rarest_terms = terms[np.arange(len(terms)), by_rarity[:, 0]]
    matches = [np.empty((3, 0), np.int64)]
    for batch in slices_by_weight(lengths[rarest_terms], _CANDIDATE_BATCH_SIZE):
        sizes = lengths[rarest_terms[batch]]
        window_idx = np.repeat(np.arange(batch.start, batch.stop), sizes)
        anchor_pos = (
            postings[
                concat_ranges(
                    lengths_to_offsets(lengths)[rarest_terms[batch]] + 1, sizes
                )
            ]
            & 0xFFFFFFFF
        )
        for offsets in by_rarity.T[1:]:
            query_terms = terms[window_idx, offsets[window_idx]]
            expected = (
                (query_terms << 32)
                + anchor_pos
                + offsets[window_idx]
                - by_rarity[window_idx, 0]
            )
            in_range = (
                postings[np.searchsorted(postings, expected - slop)] <= expected + slop
            )
            window_idx = window_idx[in_range | (query_terms < 0)]
            anchor_pos = anchor_pos[in_range | (query_terms < 0)]
        start, end = _find_shortest_spans(
            postings, terms[window_idx], by_rarity[window_idx, 0], anchor_pos
        )
        within_slop = end - start <= (terms[window_idx] >= 0).sum(axis=1) + slop
        matches.append(np.stack([candidates[window_idx], start, end])[:, within_slop])
    return np.concatenate(matches, axis=1)


def _find_shortest_spans(
    postings: np.ndarray,
    terms: np.ndarray,
    anchor_offset: np.ndarray,
    anchor_pos: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest span that contains each row's terms in order.

    The term at index ``anchor_offset`` is fixed at position ``anchor_pos``. If a term does not
    occur on the required side of the anchor, the returned span is longer than any segment.
    """
    first = anchor_pos.copy()
    last = anchor_pos.copy()
    sentinel = 2**31
    for k in range(1, terms.shape[1]):
        after_anchor = np.flatnonzero((anchor_offset < k) & (terms[:, k] >= 0))
        term_base = terms[after_anchor, k] << 32
        nearest = postings[
            np.searchsorted(postings, term_base + last[after_anchor], side="right")
        ]
        last[after_anchor] = np.minimum(nearest - term_base, sentinel)
    for k in reversed(range(terms.shape[1] - 1)):
        before_anchor = np.flatnonzero(anchor_offset > k)
        term_base = terms[before_anchor, k] << 32
        nearest = postings[
            np.searchsorted(postings, term_base + first[before_anchor]) - 1
        ]
        first[before_anchor] = np.maximum(nearest - term_base, -sentinel)
    return first, last + 1
