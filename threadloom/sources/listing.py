"""Distributed file listing that expands glob patterns on the executors.

Spark's built-in listing skips names starting with ``_``, which some subreddit names do, and
collects all paths on the driver. This module lists folders in tasks and returns a DataFrame.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.errors import MissingDump
from threadloom.filesystem import qualify_paths
from threadloom.functions import globs
from threadloom.functions.globs import (
    RECURSIVE_WILDCARD,
    has_wildcards,
    glob_to_regex,
    split_pattern,
)
from threadloom.runtime import Saved, register_module_by_value, create_small_dataframe

register_module_by_value(__name__)
register_module_by_value(globs.__name__)

DEFAULT_DUMP_GLOB = "**/*_{submissions,comments}.zst"

# Maximum folders a task lists per subtree. The rest are redistributed in the next round.
_MAX_FOLDERS_PER_ROUND = 8

# Matched files have size_bytes, pending folders have the remaining glob segments in levels,
# and literal paths that do not exist have neither.
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "levels": pa.list_(pa.string()),
        "size_bytes": pa.int64(),
        "modified_utc": pa.int64(),
    }
)

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return one row (file, size_bytes, modified_utc) per file matching any of the patterns.

    Globs with no matches are ignored. A literal folder path expands to all dumps under it, and a
    literal path that does not exist raises ``MissingDump``. The result is a snapshot and
    excludes files added later.
    """
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    roots = [_split_glob_prefix(pattern) for pattern in qualify_paths(spark, patterns)]
    pending_df = create_small_dataframe(spark, roots, schema)
    n_pending = len(roots)
    matched_dfs = [create_small_dataframe(spark, [], schema)]
    while n_pending:
        n_partitions = min(n_pending, spark.sparkContext.defaultParallelism)
        entries = Saved(
            pending_df.repartition(n_partitions).mapInArrow(_search_batches, schema),
            n_pending=F.count("levels"),
            missing=F.expr(
                "min(IF(levels IS NULL AND size_bytes IS NULL, file, NULL))"
            ),
        )
        if entries.measured["missing"]:
            raise MissingDump(f"no such file or folder: {entries.measured['missing']}")
        matched_dfs.append(entries.rows.where("levels IS NULL"))
        pending_df = entries.rows.where("levels IS NOT NULL")
        n_pending = entries.measured["n_pending"]
    files_df = reduce(DataFrame.union, matched_dfs).drop("levels")
    if len(patterns) == 1 and patterns[0].count(RECURSIVE_WILDCARD) < 2:
        return files_df
    return Saved(files_df.dropDuplicates(["file"])).rows


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow filesystem and a path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition("://")
    authority, _, relative_path = rest.partition("/")
    base_uri = f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


def _split_glob_prefix(pattern: str) -> tuple[str, list[str]]:
    """Split a glob pattern into its literal prefix and the remaining path segments."""
    segments = split_pattern(pattern)
    prefix_len = next(
        (i for i, segment in enumerate(segments) if has_wildcards(segment)),
        len(segments),
    )
    return "/".join(segments[:prefix_len]), segments[prefix_len:]


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(list(_search_subtree(row)), _ENTRY_SCHEMA)


def _search_subtree(root: dict) -> Iterator[dict]:
    queue, n_searched = deque([root]), 0
    while queue and n_searched < _MAX_FOLDERS_PER_ROUND:
        folder = queue.popleft()
        n_searched = n_searched + 1
        path, segments = folder["file"], folder["levels"]
        for entry in (
            _search_folder(path, segments) if segments else _resolve_path(path)
        ):
            if "levels" in entry:
                queue.append(entry)
            else:
                yield entry
    yield from queue


def _resolve_path(path: str) -> Iterator[dict]:
    filesystem, fs_path = locate(path)
    info = filesystem.get_file_info(fs_path)
    if info.type == fs.FileType.Directory:
        yield from _search_folder(path, split_pattern(DEFAULT_DUMP_GLOB))
    else:
        yield _make_file_entry(path, info) if info.is_file else {"file": path}


def _search_folder(folder: str, segments: list[str]) -> Iterator[dict]:
    filesystem, fs_path = locate(folder or "/")
    if filesystem.get_file_info(fs_path).type != fs.FileType.Directory:
        return
    is_recursive = segments[0] == RECURSIVE_WILDCARD
    segment, *remaining_segments = segments[1:] if is_recursive else segments
    matches = re.compile(glob_to_regex(segment)).fullmatch
    for info in filesystem.get_file_info(fs.FileSelector(fs_path)):
        path = f"{folder}/{info.base_name}"
        if info.is_file:
            if not remaining_segments and matches(info.base_name):
                yield _make_file_entry(path, info)
            continue
        if is_recursive and not info.base_name.startswith("."):
            yield {"file": path, "levels": segments}
        if remaining_segments and matches(info.base_name):
            yield {"file": path, "levels": remaining_segments}


def _make_file_entry(path: str, info: fs.FileInfo) -> dict:
    return {
        "file": path,
        "size_bytes": info.size,
        "modified_utc": info.mtime_ns // 10**9,
    }
