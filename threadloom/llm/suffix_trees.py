"""Remove passages that occur in an earlier document using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree below any prefix can be
built from only the suffixes with that prefix.

1. Count prefixes in a sample of the anchored suffixes (see ``anchors``). A prefix is *hot* if it
   has more suffixes than fit in memory.
2. Group each suffix by its shortest prefix that is not hot: usually one word, but many words for
   a common passage. Hash-partition the groups into buckets.
3. Build each group's subtree top-down. An internal node is a repeat that cannot be extended to
   the right. A second tree, over the words before its occurrences, extends it to the left, and
   the nodes that reach the minimum length are the maximal repeats.
4. Windows that end within a hot prefix belong to no subtree, so handle them in a further pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.llm.anchors import (
    TARGET_BUCKET_BYTES,
    MATCH_SCHEMA,
    MAX_BUCKETS,
    PACKED_SCHEMA,
    SAMPLES_PER_BUCKET,
    AnchorConfig,
    remove_spans,
    sample_by_size,
    build_match_table,
    flatten_spans,
    deterministic_uniform,
    pack_buckets,
    unpack_bucket,
    with_repeated_spans,
)
from threadloom.llm.arrays import (
    to_object_array,
    lengths_to_offsets,
    common_prefix_lengths,
    dictionary_encode,
    find_sorted,
    flatten,
    min_per_code,
    lookahead_view,
    mix64,
    find_runs,
    unflatten,
)
from threadloom.llm.corpus import SPANS_TYPE, decode_doc_id, map_texts
from threadloom.llm.words import WHITESPACE_RULE, hash_words
from threadloom.runtime import Saved

_SEED_WORDS = 4

_PREFIXES_SCHEMA = pa.schema({"prefix": pa.int64(), "n_words": pa.int32()})
_RESULT_SCHEMA = pa.schema(
    {"id": pa.int64(), "n_words": pa.int64(), "spans": SPANS_TYPE, "text": pa.string()}
)


class _Pieces(NamedTuple):
    """The anchored pieces of a batch, with word hashes and text with a space after each word."""

    places: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, bucket_bytes: int = TARGET_BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower ID.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row:
    ``doc_id``, ``n_words``, the maximal removed ``spans`` (start, end; as word offsets), and the
    remaining ``text`` with its original whitespace. ``bucket_bytes`` is the target size of the text
    whose subtrees are built in memory together; it does not affect the result.

    Null text is treated as empty, and texts are never truncated. Duplicates within a document or
    between rows with the same doc_id are retained. A null doc_id sorts last.
    """
    search = partial(_search, bucket_bytes=bucket_bytes)
    deduped_df = map_texts(
        with_repeated_spans(docs, min_words, _SEED_WORDS, search),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduped_df.select(
        decode_doc_id().alias("doc_id"), "n_words", "spans", "text"
    )


def _search(
    stretches: DataFrame, anchoring: AnchorConfig, bucket_bytes: int
) -> DataFrame:
    sample_df = map_texts(
        stretches, partial(_sample_prefixes, anchoring, bucket_bytes), _PREFIXES_SCHEMA
    )
    n_buckets, prefixes = _find_hot_prefixes(sample_df, anchoring)
    hot_prefixes = stretches.sparkSession.sparkContext.broadcast(prefixes)

    def assign_buckets(batch: pa.RecordBatch) -> Iterator[dict]:
        pieces, hashes, anchors, *text = _split_into_pieces(batch, anchoring)
        suffix_len = pieces["length"] - pieces["lead"]
        hot_len, group_hash = _choose_groups(
            hashes, anchors, suffix_len, hot_prefixes.value
        )
        fraction = np.where(
            hot_len == suffix_len, deterministic_uniform(pieces), group_hash / 2.0**64
        )
        return pack_buckets((fraction * n_buckets).astype(np.int64), pieces, *text)

    def search_bucket(packed: pa.Table) -> pa.Table:
        return _search_bucket(
            *unpack_bucket(packed), hot_prefixes.value, anchoring.window
        )

    packed_df = map_texts(stretches, assign_buckets, PACKED_SCHEMA)
    return packed_df.groupBy("bucket").applyInArrow(
        search_bucket, from_arrow_schema(MATCH_SCHEMA)
    )


def _split_into_pieces(stretches: pa.RecordBatch, anchoring: AnchorConfig) -> _Pieces:
    words, offsets = WHITESPACE_RULE.split(stretches["data"])
    hashes = hash_words(words)
    starts, pieces = anchoring.cut(stretches, hashes, offsets)
    data, byte_offsets = flatten(pc.binary_join_element_wise(words, b"", b" "))
    anchors = starts + pieces["lead"]
    ends = starts + pieces["length"]
    return _Pieces(
        pieces, hashes, anchors, data, byte_offsets[starts], byte_offsets[ends]
    )


def _sample_prefixes(
    anchoring: AnchorConfig, bucket_bytes: int, stretches: pa.RecordBatch
) -> Iterator[dict]:
    """Sample suffixes and yield the hash and word count of each of their prefixes."""
    pieces, hashes, anchors, _, starts, ends = _split_into_pieces(stretches, anchoring)
    sample_idx = sample_by_size(pieces, ends - starts, bucket_bytes)
    prefixes = np.zeros((anchoring.window + 1, len(sample_idx)), np.uint64)
    for depth in range(anchoring.window if len(sample_idx) else 0):
        prefixes[depth + 1] = mix64(
            prefixes[depth] + hashes.take(anchors[sample_idx] + depth, mode="clip")
        )
    suffix_len = (pieces["length"] - pieces["lead"])[sample_idx]
    depth, suffix_idx = np.nonzero(np.arange(anchoring.window)[:, None] < suffix_len)
    yield {
        "prefix": prefixes[depth + 1, suffix_idx].view(np.int64),
        "n_words": depth + 1,
    }


def _find_hot_prefixes(
    sample_df: DataFrame, anchoring: AnchorConfig
) -> tuple[int, np.ndarray]:
    """Return the bucket count and the sorted hashes of prefixes that would overflow a bucket.

    For each prefix length, there are fewer hot prefixes than buckets.
    """
    saved = Saved(sample_df, n=F.expr("count_if(n_words = 1)"))
    n_samples = saved.measured["n"]
    per_bucket = max(SAMPLES_PER_BUCKET, math.ceil(n_samples / MAX_BUCKETS))
    hot_prefixes = np.empty(0, np.int64)
    if n_samples > per_bucket and not anchoring.last:
        hot_prefixes_df = (
            saved.rows.groupBy("prefix").count().where(F.col("count") > per_bucket)
        )
        hot_prefixes = hot_prefixes_df.toArrow()["prefix"].to_numpy()
    saved.release()
    return max(1, math.ceil(n_samples / per_bucket)), np.sort(
        hot_prefixes.view(np.uint64)
    )


def _choose_groups(
    hashes: np.ndarray,
    anchors: np.ndarray,
    suffix_len: np.ndarray,
    hot_prefixes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each suffix's longest hot prefix and the hash of the next longer prefix."""
    hot_len = np.zeros(len(anchors), np.int64)
    prefix_hash = np.zeros(len(anchors), np.uint64)
    active_idx = np.arange(len(anchors))
    while len(active_idx):
        prefix_hash[active_idx] = mix64(
            prefix_hash[active_idx] + hashes[anchors[active_idx] + hot_len[active_idx]]
        )
        active_idx = active_idx[find_sorted(hot_prefixes, prefix_hash[active_idx]) >= 0]
        hot_len[active_idx] += 1
        active_idx = active_idx[hot_len[active_idx] < suffix_len[active_idx]]
    return hot_len, prefix_hash


def _search_bucket(
    pieces: np.ndarray, data: np.ndarray, hot_prefixes: np.ndarray, window: int
) -> pa.Table:
    byte_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    symbols, vocabulary = dictionary_encode(unflatten(data, byte_offsets))
    offsets = lengths_to_offsets(pieces["length"])
    ids = pieces["id"]
    left_len = pieces["lead"]
    anchors = offsets[:-1] + left_len
    suffix_len = pieces["length"] - left_len

    # Identical pieces share a leaf with their lowest ID. Those with higher IDs are full duplicates.
    leaf, distinct = dictionary_encode(unflatten(data, byte_offsets[offsets]))
    min_ids = min_per_code(leaf, ids, len(distinct))
    first_idx = min_per_code(leaf, np.arange(len(pieces)), len(distinct))
    extents = _maximal_repeats(
        symbols,
        anchors[first_idx],
        left_len[first_idx],
        suffix_len[first_idx],
        min_ids,
        window,
    )
    left_extent, right_extent = np.where(
        ids > min_ids[leaf], [left_len, suffix_len], extents[:, leaf]
    )
    match_idx = np.flatnonzero(right_extent)
    matches = build_match_table(
        pieces[match_idx], left_extent[match_idx], right_extent[match_idx]
    )
    if not len(hot_prefixes):
        return matches

    hashes = hash_words(pc.binary_slice(vocabulary, 0, -1))[symbols]
    hot_len, _ = _choose_groups(hashes, anchors, suffix_len, hot_prefixes)
    candidates = np.flatnonzero(left_len + hot_len >= window)
    texts = [
        data[byte_offsets[offsets[i]] : byte_offsets[anchors[i] + hot_len[i]]].tobytes()
        for i in candidates
    ]
    # Among identical candidates, all but the earliest are already marked as duplicates.
    codes, distinct = dictionary_encode(pa.array(texts, pa.binary()))
    is_first = (
        ids[candidates] == min_per_code(codes, ids[candidates], len(distinct))[codes]
    )
    texts = list(to_object_array(distinct)[codes[is_first]])
    deferred_idx = candidates[is_first]
    deferred = build_match_table(
        pieces[deferred_idx], left_len[deferred_idx], hot_len[deferred_idx], texts
    )
    return pa.concat_tables([matches, deferred])


def _maximal_repeats(
    symbols: np.ndarray,
    anchors: np.ndarray,
    left_len: np.ndarray,
    suffix_len: np.ndarray,
    ids: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return two rows: how far each piece matches an earlier document left and right of its anchor."""
    extents = np.zeros((2, len(anchors)), np.int64)
    levels = []
    n_nodes = 0
    for piece_idx, node, depth in internal_nodes(
        symbols, anchors, suffix_len, np.zeros_like(anchors), ids
    ):
        levels.append(
            np.stack([piece_idx, n_nodes + node, depth])[
                :, left_len[piece_idx] + depth >= window
            ]
        )
        n_nodes += len(node)
    if not levels:
        return extents
    piece_idx, node, right_lcp = np.concatenate(levels, axis=1)
    rev_anchors = len(symbols) - anchors[piece_idx]
    for entry, left_node, left_lcp in internal_nodes(
        symbols[::-1], rev_anchors, left_len[piece_idx], node, ids[piece_idx]
    ):
        run_starts, sizes = find_runs(left_node)
        doc_ids = ids[piece_idx[entry]]
        is_later = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), sizes)
        is_duplicate = is_later & (left_lcp + right_lcp[entry] >= window)
        np.maximum.at(
            extents[0], piece_idx[entry[is_duplicate]], left_lcp[is_duplicate]
        )
        np.maximum.at(
            extents[1], piece_idx[entry[is_duplicate]], right_lcp[entry[is_duplicate]]
        )
    return extents


def internal_nodes(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    trie_ids: np.ndarray,
    ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build compressed tries of the strings ``symbols[start : start + length]`` top-down.

    ``trie_ids`` assigns each string to a trie and must be sorted. Yields one level of internal nodes
    at a time: the indices of the strings below them, each string's node, and its depth in symbols.
    Branches whose strings all share an ID have no cross-document duplicates and are pruned.
    """
    lookahead = lookahead_view(symbols)
    string_idx = np.arange(len(starts))
    node = trie_ids
    depth = np.zeros_like(string_idx)
    while len(string_idx):
        run_starts, sizes = find_runs(node)
        is_multi_doc = np.minimum.reduceat(
            ids[string_idx], run_starts
        ) < np.maximum.reduceat(ids[string_idx], run_starts)
        string_idx = string_idx[np.repeat(is_multi_doc, sizes)]
        depth = depth[np.repeat(is_multi_doc, sizes)]
        if not len(string_idx):
            return
        sizes = sizes[is_multi_doc]
        run_starts = lengths_to_offsets(sizes)[:-1]
        node = np.repeat(run_starts, sizes)
        positions = starts[string_idx] + depth
        remaining = lengths[string_idx] - depth
        lcp = common_prefix_lengths(
            lookahead,
            positions,
            positions[node],
            np.minimum(remaining, remaining[node]),
        )
        depth = depth + np.repeat(np.minimum.reduceat(lcp, run_starts), sizes)
        yield string_idx, node, depth

        is_active = lengths[string_idx] > depth
        string_idx = string_idx[is_active]
        depth = depth[is_active]
        node = node[is_active] << 32 | symbols[starts[string_idx] + depth]
        sort_idx = np.argsort(node)
        string_idx = string_idx[sort_idx]
        node = node[sort_idx]
        depth = depth[sort_idx] + 1


def _remove_spans(docs: pa.RecordBatch) -> Iterator[dict]:
    data, offsets = flatten(docs["data"])
    word_starts, _ = WHITESPACE_RULE.locate(data, offsets)
    first_word = np.searchsorted(word_starts, offsets)
    byte_offsets = np.append(word_starts, len(data))
    row, starts, ends = flatten_spans(docs["spans"])
    byte_ends = np.minimum(byte_offsets[first_word[row] + ends], offsets[row + 1])
    text = remove_spans(
        data, offsets, byte_offsets[first_word[row] + starts], byte_ends
    ).view(pa.string())
    yield {
        "id": docs["id"],
        "n_words": np.diff(first_word),
        "spans": docs["spans"],
        "text": text,
    }
