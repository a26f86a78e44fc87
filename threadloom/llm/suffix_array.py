"""Remove long duplicate byte strings using a range-partitioned suffix array.

1. Sort a sample of the anchored suffixes (see ``anchors``) and pick evenly spaced splitters.
2. Range-partition all suffixes into buckets by their leading bytes. Equal suffixes are salted, so
   even a passage that appears in most documents is spread across many buckets.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes byte by byte.
4. A window can have a duplicate in another bucket only if its suffix matches the splitter between
   them up to the window's end. Compare those windows across the boundary in a further pass.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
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
    lengths_to_offsets,
    common_prefix_lengths,
    flatten,
    lookahead_view,
    find_runs,
)
from threadloom.llm.corpus import SPANS_TYPE, decode_doc_id, map_texts
from threadloom.runtime import Saved

_SEED_BYTES = 32
_TOKEN_BYTES = 7
_SAMPLES_PER_TASK = 250_000

_SAMPLE_SCHEMA = pa.schema({"suffix": pa.binary(), "lot": pa.float64()})
_RESULT_SCHEMA = pa.schema(
    {"id": pa.int64(), "n_bytes": pa.int64(), "spans": SPANS_TYPE, "kept": pa.binary()}
)

Splitter = tuple[bytes, float]


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = TARGET_BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (start,
    end; as UTF-8 byte offsets), and the remaining bytes as ``kept``, which is binary because a span
    may split a character. All occurrences are removed, including overlapping ones in one document.
    ``bucket_bytes`` is the target size of each in-memory sort; it does not affect the result.

    Null text is treated as empty, and texts are never truncated. IDs are not used for matching,
    so they may be null, and duplicate rows are treated like any other duplicate text.
    """
    search = partial(_search, bucket_bytes=bucket_bytes)
    deduped_df = map_texts(
        with_repeated_spans(docs, min_bytes, _SEED_BYTES, search),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduped_df.select(
        decode_doc_id().alias("doc_id"), "n_bytes", "spans", "kept"
    )


def _search(
    stretches: DataFrame, anchoring: AnchorConfig, bucket_bytes: int
) -> DataFrame:
    sample_df = map_texts(
        stretches, partial(_sample_sort_keys, anchoring, bucket_bytes), _SAMPLE_SCHEMA
    )
    splitters = stretches.sparkSession.sparkContext.broadcast(
        _choose_splitters(sample_df)
    )

    def search_bucket(packed: pa.Table) -> pa.Table:
        bucket = packed["bucket"][0].as_py()
        boundaries = [
            text for text, _ in splitters.value[max(bucket - 1, 0) : bucket + 1]
        ]
        return _search_bucket(
            *unpack_bucket(packed), [] if anchoring.last else boundaries, anchoring
        )

    packed_df = map_texts(
        stretches, partial(_deal, anchoring, splitters), PACKED_SCHEMA
    )
    return packed_df.groupBy("bucket").applyInArrow(
        search_bucket, from_arrow_schema(MATCH_SCHEMA)
    )


def _sort_keys(
    data: np.ndarray, starts: np.ndarray, pieces: np.ndarray, anchoring: AnchorConfig
) -> Iterator[Splitter]:
    """Return each piece's (suffix, salt) key. The salt breaks ties, except in the final pass."""
    text = data.tobytes()
    salts = np.zeros(len(pieces)) if anchoring.last else deterministic_uniform(pieces)
    spans = zip(
        (starts + pieces["lead"]).tolist(), (starts + pieces["length"]).tolist()
    )
    return zip((text[anchor:end] for anchor, end in spans), salts.tolist())


def _sample_sort_keys(
    anchoring: AnchorConfig, bucket_bytes: int, stretches: pa.RecordBatch
) -> Iterator[dict]:
    data, offsets = flatten(stretches["data"])
    starts, pieces = anchoring.cut(stretches, data, offsets)
    sample_idx = sample_by_size(pieces, pieces["length"], bucket_bytes)
    if keys := list(
        _sort_keys(data, starts[sample_idx], pieces[sample_idx], anchoring)
    ):
        yield dict(zip(_SAMPLE_SCHEMA.names, zip(*keys)))


def _choose_splitters(sample_df: DataFrame) -> list[Splitter]:
    """Pick evenly spaced keys, truncating each to the shortest prefix above the previous key.

    Short splitters fall between distinct passages, so a passage is split only if it fills a bucket.
    """
    saved = Saved(sample_df, n=F.count("*"))
    n_samples = saved.measured["n"]
    stride, split_keys = max(SAMPLES_PER_BUCKET, math.ceil(n_samples / MAX_BUCKETS)), []
    if n_samples > stride:
        partitioned_df = saved.rows.repartitionByRange(
            math.ceil(n_samples / _SAMPLES_PER_TASK), *_SAMPLE_SCHEMA.names
        )
        row_in_partition = F.monotonically_increasing_id() % 2**33
        keys_df = partitioned_df.sortWithinPartitions(_SAMPLE_SCHEMA.names).where(
            row_in_partition % stride == 0
        )
        split_keys = sorted(
            {(bytes(suffix), salt) for suffix, salt in keys_df.collect()}
        )
    saved.release()
    return [
        (
            (suffix, salt)
            if suffix == prev_suffix
            else (suffix[: len(commonprefix([prev_suffix, suffix])) + 1], 0)
        )
        for (prev_suffix, _), (suffix, salt) in pairwise(split_keys)
    ]


def _deal(
    anchoring: AnchorConfig, splitters: Broadcast, stretches: pa.RecordBatch
) -> Iterator[dict]:
    data, offsets = flatten(stretches["data"])
    starts, pieces = anchoring.cut(stretches, data, offsets)
    keys = _sort_keys(data, starts, pieces, anchoring)
    buckets = np.fromiter(map(partial(bisect_right, splitters.value), keys), np.int64)
    return pack_buckets(buckets, pieces, data, starts, starts + pieces["length"])


def _search_bucket(
    pieces: np.ndarray,
    data: np.ndarray,
    boundaries: list[bytes],
    anchoring: AnchorConfig,
) -> pa.Table:
    left_len = pieces["lead"]
    suffix_len = pieces["length"] - pieces["lead"]
    anchors = lengths_to_offsets(pieces["length"])[:-1] + left_len
    order = multikey_quicksort(data, anchors, suffix_len)
    left_extent, right_extent = _compare_neighbours(
        data, anchors, left_len, suffix_len, order, anchoring
    )
    is_periodic = pieces["echo"] > 0
    left_extent[is_periodic], right_extent[is_periodic] = (
        left_len[is_periodic],
        suffix_len[is_periodic],
    )
    match_idx = np.flatnonzero(right_extent)

    boundary_lcp = _boundary_lcp_lengths(data, anchors, suffix_len, boundaries)
    # Identical candidates are already marked as duplicates, so defer only one to the next pass.
    candidates = {
        data[anchors[i] - left_len[i] : anchors[i] + boundary_lcp[i]].tobytes(): i
        for i in np.flatnonzero(left_len + boundary_lcp >= anchoring.window)
    }
    deferred_idx = list(candidates.values())
    return pa.concat_tables(
        [
            build_match_table(
                pieces[match_idx], left_extent[match_idx], right_extent[match_idx]
            ),
            build_match_table(
                pieces[deferred_idx],
                left_len[deferred_idx],
                boundary_lcp[deferred_idx],
                list(candidates),
            ),
        ]
    )


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return indices that sort the strings ``data[start : start + length]`` (Bentley and Sedgewick).

    Each partition is split three ways around a random pivot token, and only strings equal to the
    pivot advance to their next token. Each step is vectorised across all active partitions.
    """
    lookahead = lookahead_view(data)
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    positions = np.arange(len(starts))
    partition = np.zeros_like(positions)
    depth = np.zeros_like(positions)
    while len(positions):
        string_idx = order[positions]
        token_len = np.minimum(lengths[string_idx] - depth, _TOKEN_BYTES).astype(
            np.uint64
        )
        # A token packs up to seven bytes followed by the byte count, so a prefix sorts first.
        unused_bits = 8 * (_TOKEN_BYTES - token_len)
        token = lookahead[starts[string_idx] + depth, :8].view(">u8")[:, 0] >> 8
        token = token >> unused_bits << unused_bits << 8 | token_len
        run_starts, sizes = find_runs(partition)
        pivot = np.repeat(token[run_starts + rng.integers(sizes)], sizes)
        partition = (
            3 * np.repeat(run_starts, sizes) + (token >= pivot) + (token > pivot)
        )
        sort_idx = np.argsort(partition, kind="stable")
        order[positions], partition = string_idx[sort_idx], partition[sort_idx]
        equals_pivot, (_, sizes) = partition % 3 == 1, find_runs(partition)
        is_active = np.repeat(sizes > 1, sizes) & ~(
            equals_pivot & (token_len[sort_idx] < _TOKEN_BYTES)
        )
        depth += _TOKEN_BYTES * equals_pivot
        positions = positions[is_active]
        partition = partition[is_active]
        depth = depth[is_active]
    return order


def _compare_neighbours(
    data: np.ndarray,
    anchors: np.ndarray,
    left_len: np.ndarray,
    suffix_len: np.ndarray,
    order: np.ndarray,
    anchoring: AnchorConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far each piece's matches extend to the left and right of its anchor.

    Two pieces that share a window may be separated by one with the same suffix but a different
    left context. Each run of similar suffixes is therefore stably partitioned by the nearest byte
    at which their left contexts differ, and the newly adjacent pieces are compared in turn.
    """
    lookahead = lookahead_view(data)
    lookbehind = lookahead_view(data[::-1])
    rev_anchors = len(data) - anchors
    left_extent, right_extent = np.zeros((2, len(anchors)), np.int64)
    group = np.zeros_like(order)
    while len(order) > 1:
        prev, curr = order[:-1], order[1:]
        limits = np.minimum(suffix_len[prev], suffix_len[curr]) * (
            group[:-1] == group[1:]
        )
        right_lcp = common_prefix_lengths(
            lookahead, anchors[prev], anchors[curr], limits
        )
        same_run = right_lcp > anchoring.window - anchoring.reach
        limits = np.minimum(left_len[prev], left_len[curr]) * same_run
        left_lcp = common_prefix_lengths(
            lookbehind, rev_anchors[prev], rev_anchors[curr], limits
        )
        is_match = left_lcp + right_lcp >= anchoring.window
        for piece_idx in prev[is_match], curr[is_match]:
            left_extent[piece_idx] = np.maximum(
                left_extent[piece_idx], left_lcp[is_match]
            )
            right_extent[piece_idx] = np.maximum(
                right_extent[piece_idx], right_lcp[is_match]
            )

        run_starts, sizes = find_runs(lengths_to_offsets(~same_run))
        padded_lcp = np.append(
            np.where(same_run, left_lcp, anchoring.window), anchoring.window
        )
        depth = np.repeat(np.minimum.reduceat(padded_lcp, run_starts), sizes)
        # A piece fully contained in its predecessor is a duplicate and adds no new windows.
        is_contained = np.append(
            False, (left_lcp == left_len[curr]) & (right_lcp == suffix_len[curr])
        )
        is_active = (
            np.repeat(sizes > 2, sizes) & (left_len[order] > depth) & ~is_contained
        )
        order = order[is_active]
        group = (
            np.repeat(run_starts, sizes)[is_active] * 256
            + lookbehind[rev_anchors[order] + depth[is_active], 0]
        )
        sort_idx = np.argsort(group, kind="stable")
        order, group = order[sort_idx], group[sort_idx]
    return left_extent, right_extent


def _boundary_lcp_lengths(
    data: np.ndarray,
    anchors: np.ndarray,
    suffix_len: np.ndarray,
    boundaries: list[bytes],
) -> np.ndarray:
    """Return an upper bound on the prefix length each suffix shares with one in another bucket."""
    max_lcp = np.zeros(len(anchors), np.int64)
    for boundary in boundaries:
        lookahead = lookahead_view(
            np.concatenate([data, np.frombuffer(boundary, np.uint8)])
        )
        boundary_starts = np.full_like(anchors, len(data))
        limits = np.minimum(suffix_len, len(boundary))
        max_lcp = np.maximum(
            max_lcp, common_prefix_lengths(lookahead, anchors, boundary_starts, limits)
        )
    return max_lcp


def _remove_spans(docs: pa.RecordBatch) -> Iterator[dict]:
    data, offsets = flatten(docs["data"])
    row, starts, ends = flatten_spans(docs["spans"])
    remaining = remove_spans(data, offsets, offsets[row] + starts, offsets[row] + ends)
    yield {
        "id": docs["id"],
        "n_bytes": np.diff(offsets),
        "spans": docs["spans"],
        "kept": remaining,
    }
