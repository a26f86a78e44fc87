"""Decompress zstd archives inside Spark tasks.

Spark's zstd codec rejects windows above 128 MiB, but dumps use windows of up to 2 GiB, so this
step runs in Python. It processes blocks of bytes to avoid per-line Python overhead.

Decompression and validation both take a DataFrame with a ``file`` column. Archive bytes are read
from ``payload`` if that column exists; otherwise the file is streamed, regardless of its size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.operators.skew import lookup_join
from threadloom.runtime import MIB, Saved, estimated_bytes, register_module_by_value
from threadloom.sources.listing import locate

register_module_by_value(__name__)

MAX_WINDOW_BYTES = 2**31
BAD_ENCODING = "bad_encoding"

# zstd expands data at most 32,768-fold, so small input chunks bound the output of each call.
_FEED_BYTES = 4096
# Spark reads Parquet 4,096 rows at a time, so materialized blocks must be small.
_BLOCK_BYTES = MIB // 64
_BATCH_BYTES = 4 * MIB
_KEPT_BYTES = 256 * MIB
_SCAN_TASK_BYTES = 128 * MIB

# A block contains complete LF-separated lines; line_no is the number of its first line.
_BLOCKS = pa.schema(
    {
        "file": pa.string(),
        "line_no": pa.int64(),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)
_LINES = pa.schema(
    {
        "file": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "n_bytes": pa.int64(),
        "fault": pa.string(),
    }
)
_REPORT = pa.schema(
    {
        "file": pa.string(),
        "size_bytes": pa.int64(),
        "status": pa.string(),
        "n_bytes": pa.int64(),
        "n_lines": pa.int64(),
        "n_bad_utf8": pa.int64(),
        "unterminated": pa.bool_(),
    }
)

Opener = Callable[[], pa.NativeFile]


def decompress_lines(archives_df: DataFrame) -> DataFrame:
    """Return one row (file, line_no, line, n_bytes, fault) per line, splitting only on LF.

    A line with invalid UTF-8 has ``fault`` set to ``bad_encoding`` and its invalid bytes decoded
    as replacement characters. A corrupt archive produces no lines, only a single row with a null
    ``line_no`` and the error message in ``fault``.

    Each archive is buffered in memory until it is verified, so use this for small archives.
    """
    schema = from_arrow_schema(_LINES)
    return archives_df.mapInArrow(
        lambda batches: _split_blocks(_decompress_batches(batches)), schema
    )


def decompress_large_archives(archives_df: DataFrame) -> DataFrame:
    """Eagerly decompress archives of any size in one pass; output matches ``decompress_lines``.

    Each archive's task only decompresses to shared scratch storage, ending with a ``fault`` row
    on error. Blocks from the intact archives are then split into lines in parallel.
    """
    decompress_unverified = partial(_decompress_batches, verify=False)
    decompressed_df = archives_df.mapInArrow(
        decompress_unverified, from_arrow_schema(_BLOCKS)
    )
    saved = Saved(decompressed_df, n_damaged=F.count("fault"))
    blocks_df = saved.rows
    if saved.measured["n_damaged"]:
        errors_df = Saved(blocks_df.where("fault IS NOT NULL")).rows
        blocks_df = lookup_join(
            blocks_df, errors_df.select("file"), "file", "left_anti"
        ).union(errors_df)
    parallelism = archives_df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(saved.rows) < parallelism * _SCAN_TASK_BYTES:
        blocks_df = blocks_df.repartition(parallelism, "file", "line_no")
    return blocks_df.mapInArrow(_split_blocks, from_arrow_schema(_LINES))


def check_archives(archives_df: DataFrame) -> DataFrame:
    """Report each archive's status (``ok``, ``empty`` or ``damaged``) and content statistics.

    Requires ``size_bytes``. Counts are computed in the decompression task, so no lines leave it.
    """
    return archives_df.mapInArrow(_check_batches, from_arrow_schema(_REPORT))


def _iter_openers(batch: pa.RecordBatch) -> Iterator[tuple[str, Opener]]:
    for row_index, file in enumerate(batch["file"].to_pylist()):
        if "payload" in batch.schema.names:
            yield file, partial(
                pa.BufferReader, batch["payload"][row_index].as_buffer()
            )
        else:
            fs, path = locate(file)
            yield file, partial(fs.open_input_stream, path, None, _BATCH_BYTES)


def _decompress(opener: Opener) -> Iterator[bytes]:
    """Decompress all frames. Raise ``ZstdError`` unless the input ends on a frame boundary."""
    decompressor = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW_BYTES)
    frame_decoder = decompressor.decompressobj()
    with opener() as stream:
        while chunk := stream.read(_FEED_BYTES):
            while chunk:
                if frame_decoder.eof:
                    frame_decoder = decompressor.decompressobj()
                yield frame_decoder.decompress(chunk)
                chunk = frame_decoder.unused_data
    if not frame_decoder.eof:
        raise zstandard.ZstdError("the file ends before its last frame does")


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Regroup byte chunks into blocks of complete lines, so no line or character is split."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffered_bytes += len(chunk)
        if buffered_bytes >= _BLOCK_BYTES and (end := chunk.rfind(b"\n") + 1):
            yield b"".join([*buffer, chunk[:end]])
            buffer, chunk = [], chunk[end:]
            buffered_bytes = len(chunk)
        buffer.append(chunk)
    if buffered_bytes:
        yield b"".join(buffer)


def _read_verified_blocks(opener: Opener) -> Iterable[bytes]:
    """Verify the whole archive before returning blocks. Reread it if it exceeds the buffer."""
    buffer = []
    buffered_bytes = 0
    chunks = _decompress(opener)
    for chunk in chunks:
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + len(chunk)) > _KEPT_BYTES:
            deque(chunks, maxlen=0)
            return _iter_line_blocks(_decompress(opener))
    return _iter_line_blocks(buffer)


def _decompress_archive(file: str, opener: Opener, verify: bool) -> Iterator[dict]:
    line_no = 0
    try:
        for block in (
            _read_verified_blocks(opener)
            if verify
            else _iter_line_blocks(_decompress(opener))
        ):
            yield {"file": file, "line_no": line_no, "block": block.removesuffix(b"\n")}
            line_no += block.count(b"\n")
    except zstandard.ZstdError as error:
        yield {"file": file, "block": b"", "fault": str(error)}


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], verify: bool = True
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for file, opener in _iter_openers(batch):
            for row in _decompress_archive(file, opener, verify):
                buffer.append(row)
                buffered_bytes += len(file) + len(row["block"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCKS)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _BLOCKS)


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_lines = pc.split_pattern(batch["block"], "\n")
        lines, block_indices = block_lines.flatten(), pc.list_parent_indices(
            block_lines
        )
        metadata = batch.drop_columns("block").take(block_indices)
        line_offsets = pc.subtract(
            np.arange(len(lines)), block_lines.offsets.take(block_indices)
        )
        n_bytes = pc.binary_length(lines).cast(pa.int64())
        fault = metadata["fault"]
        if invalid_indices := list(_find_bad_utf8(lines)):
            is_invalid = np.isin(np.arange(len(lines)), invalid_indices)
            repaired_lines = [
                line.as_py().decode(errors="replace")
                for line in lines.take(invalid_indices)
            ]
            lines = pc.replace_with_mask(
                lines, is_invalid, pa.array(repaired_lines, pa.binary())
            )
            fault = pc.if_else(is_invalid, BAD_ENCODING, fault)
        line_no, line = pc.add(metadata["line_no"], line_offsets), lines.view(
            pa.string()
        )
        yield pa.record_batch(
            [metadata["file"], line_no, line, n_bytes, fault], schema=_LINES
        )


def _find_bad_utf8(lines: pa.Array, offset: int = 0) -> Iterator[int]:
    """Yield indices of invalid UTF-8 lines by bisection, as Arrow only validates whole arrays."""
    try:
        lines.cast(pa.string())
    except pa.ArrowInvalid:
        if mid := len(lines) // 2:
            yield from _find_bad_utf8(lines[:mid], offset)
            yield from _find_bad_utf8(lines[mid:], offset + mid)
        else:
            yield offset


def _check_archive(opener: Opener) -> dict:
    report = {"n_bytes": 0, "n_lines": 0, "n_bad_utf8": 0, "unterminated": False}
    try:
        for block in _iter_line_blocks(_decompress(opener)):
            lines = pc.split_pattern(block.removesuffix(b"\n"), "\n").values
            report["n_bytes"] += len(block)
            report["n_lines"] += len(lines)
            report["n_bad_utf8"] += len(list(_find_bad_utf8(lines)))
            report["unterminated"] = not block.endswith(b"\n")
    except zstandard.ZstdError:
        return {"status": "damaged"}
    return {"status": "ok" if report["n_bytes"] else "empty", **report}


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = [
            {"file": file, "size_bytes": size_bytes, **_check_archive(opener)}
            for (file, opener), size_bytes in zip(
                _iter_openers(batch), batch["size_bytes"].to_pylist()
            )
        ]
        yield pa.RecordBatch.from_pylist(reports, _REPORT)
