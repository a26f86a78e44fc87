"""Minimizer-based suffix sampling that keeps a corpus-wide suffix array or tree small and exact.

Shuffling every suffix with enough text to compare it would multiply the corpus size by the window
length. Instead, each window selects an *anchor* (minimizer): the position with the lowest n-gram
hash among its first ``reach`` positions. This depends only on the window's content, so identical
windows have their anchors at the same offset, and the suffixes starting there sort together.

Consecutive windows usually share an anchor. Together they form a *fragment*: the suffix from the
anchor to the end of the last window, plus the left context (``lead``) from the start of the first
window to the anchor. Each window belongs to exactly one fragment, and the fragments total about
three times the input size.

The suffixes of a very frequent passage may have to be split across buckets. Each bucket then
defers its unresolved windows to the next pass, which searches them with a shorter reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.arrays import (
    lengths_to_offsets,
    common_prefix_lengths,
    ngram_hashes,
    lookahead_view,
    mix64,
    find_segment_indices,
    find_runs,
    slices_by_weight,
    unflatten,
)
from threadloom.llm.corpus import ROW_KEY, select_keyed_texts, merged_spans
from threadloom.runtime import MIB, Saved

TARGET_BUCKET_BYTES = 8 * MIB
SAMPLES_PER_BUCKET = 32
# Caps the number of broadcast splitters or prefixes. Past this limit, buckets grow in size instead.
MAX_BUCKETS = 1 << 20

_HASH_BATCH_SIZE = 1 << 15

# Source location of a fragment, in symbols. In periodic text, one fragment represents a run of
# identical fragments, the last of which starts ``echo`` symbols later.
LOCATION_DTYPE = np.dtype(
    [("id", "i8"), ("version", "i8"), ("start", "i4"), ("length", "i4"), ("lead", "i4")]
    + [("echo", "i4")]
)
PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "places": pa.binary(), "texts": pa.binary()}
)
# Rows with non-null ``data`` are segments deferred to the next pass; the rest are repeated spans.
MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("id", "version", "start", "end", "echo")}
    | {"data": pa.binary()}
)


@dataclass(frozen=True)
class AnchorConfig:
    """Anchor settings for one pass. The ``last`` pass must not split equal suffixes across buckets."""

    window: int
    seed: int
    reach: int
    last: bool

    def cut(
        self, segments: pa.RecordBatch, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split flattened segments into fragments; return their starts in ``symbols`` and locations."""
        change_points, anchors = self._choose_anchors(symbols)
        window_ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        splits = np.sort(np.concatenate([change_points, offsets, window_ends]))
        starts = splits[:-1][np.diff(splits) > 0]
        n_windows = np.diff(splits)[np.diff(splits) > 0]
        in_bounds = starts < window_ends[find_segment_indices(offsets, starts)]
        starts = starts[in_bounds]
        lengths = n_windows[in_bounds] + self.window - 1
        segment_ids = find_segment_indices(offsets, starts)

        lcp_limits = np.where(
            (np.diff(segment_ids) == 0) & (np.diff(lengths) == 0), lengths[1:], 0
        )
        is_repeat = (
            common_prefix_lengths(
                lookahead_view(symbols), starts[:-1], starts[1:], lcp_limits
            )
            == lengths[1:]
        )
        run_starts, run_lengths = find_runs(
            lengths_to_offsets(~is_repeat)[: len(starts)]
        )
        last_repeat_offsets = starts[run_starts + run_lengths - 1] - starts[run_starts]
        starts = starts[run_starts]
        lengths = lengths[run_starts]
        segment_ids = segment_ids[run_starts]

        locations = np.empty(len(starts), LOCATION_DTYPE)
        for name in ("id", "version", "start", "echo"):
            locations[name] = segments[name].to_numpy()[segment_ids]
        locations["start"] += starts - offsets[segment_ids]
        locations["echo"] += last_repeat_offsets
        locations["length"], locations["lead"] = (
            lengths,
            anchors[find_segment_indices(change_points, starts)] - starts,
        )
        return starts, locations

    def _choose_anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts where the anchor changes, and the new anchor position at each."""
        change_points = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for block_start in range(0, len(symbols) - self.window + 1, _HASH_BATCH_SIZE):
            block = symbols[
                block_start : block_start
                + _HASH_BATCH_SIZE
                + self.reach
                + self.seed
                - 2
            ]
            hashes = ngram_hashes(block, self.seed)
            minimizers = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
            covered = 1
            while step := min(covered, self.reach - covered):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered += step
            run_starts, _ = find_runs(minimizers)
            change_points.append(block_start + run_starts)
            anchors.append(
                block_start + (minimizers[run_starts] & 0xFFFFFFFF).astype(np.int64)
            )
        change_points = np.concatenate(change_points)
        anchors = np.concatenate(anchors)
        run_starts, _ = find_runs(anchors)
        return change_points[run_starts], anchors[run_starts]


def with_repeated_spans(
    docs_df: DataFrame,
    window_size: int,
    seed_length: int,
    search: Callable[[DataFrame, AnchorConfig], DataFrame],
) -> DataFrame:
    """Return the documents as (id, data, spans), merging all spans found by ``search``.

    ``search`` maps segments (id, version, start, echo, data) to ``MATCH_SCHEMA`` rows. It is rerun
    with a shorter reach on any segments it defers.
    """
    if window_size < 1:
        raise ValueError("a repeat must be at least one symbol long")
    seed_length = min(seed_length, window_size)
    max_reach = window_size - seed_length + 1
    texts_df = select_keyed_texts(docs_df)
    segments_df = texts_df.withColumns({"start": F.lit(0), "echo": F.lit(0)})
    match_dfs = []
    for reach, is_last_pass in (
        (max_reach, False),
        (math.isqrt(max_reach), False),
        (1, False),
        (1, True),
    ):
        results_df = search(
            segments_df, AnchorConfig(window_size, seed_length, reach, is_last_pass)
        )
        saved_results = Saved.freeing_shuffles(results_df, n_handed_on=F.count("data"))
        match_dfs.append(saved_results.rows.where("data IS NULL"))
        if not saved_results.measured["n_handed_on"]:
            break
        segments_df = saved_results.rows.where("data IS NOT NULL")
    spans_df = (
        reduce(DataFrame.union, match_dfs)
        .select(*ROW_KEY, "start", F.expr("end + echo AS end"))
        .distinct()
        .groupBy(ROW_KEY)
        .agg(merged_spans(F.col("start"), F.col("end")).alias("spans"))
    )
    joined_df = texts_df.join(spans_df, ROW_KEY, "left")
    return joined_df.select("id", "data", F.coalesce("spans", F.array()).alias("spans"))


def deterministic_uniform(locations: np.ndarray) -> np.ndarray:
    """Return a pseudorandom number in [0, 1) for each fragment, stable across task retries."""
    return (
        mix64(
            mix64(locations["id"] ^ locations["version"])
            + locations["start"].astype(np.uint64)
        )
        / 2.0**64
    )


def sample_by_size(
    locations: np.ndarray, sizes: np.ndarray, bucket_bytes: int
) -> np.ndarray:
    """Sample fragment indices weighted by size, about ``SAMPLES_PER_BUCKET`` per ``bucket_bytes``."""
    jitter = deterministic_uniform(locations) * 2**20 % 1
    sample_counts = (sizes * SAMPLES_PER_BUCKET / bucket_bytes + jitter).astype(
        np.int64
    )
    return np.repeat(np.arange(len(locations)), sample_counts)


def pack_buckets(
    buckets: np.ndarray,
    locations: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[dict]:
    """Group the fragments ``data[start:end]`` by bucket and compress them into ``PACKED_SCHEMA`` rows."""
    compress = zstandard.ZstdCompressor(level=1).compress
    view = memoryview(data)
    order = np.argsort(buckets, kind="stable")
    for chunk in slices_by_weight((ends - starts)[order], 16 * MIB):
        run_starts, _ = find_runs(buckets[order[chunk]])
        groups = np.split(order[chunk], run_starts[1:])
        group_spans = (
            zip(starts[group].tolist(), ends[group].tolist()) for group in groups
        )
        yield {
            "bucket": buckets[order[chunk][run_starts]],
            "places": [locations[group].tobytes() for group in groups],
            "texts": [
                compress(b"".join([view[start:end] for start, end in spans]))
                for spans in group_spans
            ],
        }


def unpack_bucket(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations of a bucket's fragments and their decompressed, concatenated bytes."""
    locations = np.frombuffer(b"".join(packed["places"].to_pylist()), LOCATION_DTYPE)
    texts = map(zstandard.ZstdDecompressor().decompress, packed["texts"].to_pylist())
    return locations, np.frombuffer(b"".join(texts), np.uint8)


def build_match_table(
    locations: np.ndarray,
    n_before: np.ndarray,
    n_after: np.ndarray,
    data: list[bytes] | None = None,
) -> pa.Table:
    """Build a ``MATCH_SCHEMA`` table of the symbol spans ``[anchor - n_before, anchor + n_after)``."""
    anchors = locations["start"] + locations["lead"]
    columns = {name: locations[name] for name in ("id", "version", "echo")}
    columns |= {"start": anchors - n_before, "end": anchors + n_after}
    return pa.Table.from_pydict(
        columns | {"data": data or pa.nulls(len(locations))}, MATCH_SCHEMA
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    starts, ends = spans.flatten().flatten()
    return pc.list_parent_indices(spans).to_numpy(), starts.to_numpy(), ends.to_numpy()


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte spans from flattened texts and return a binary array."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return unflatten(data[keep_mask], offsets - removed_before)
