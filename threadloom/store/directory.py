"""A secondary index mapping each author, id, thread and parent to the files that contain it.

The index is a narrow table sorted by key. Lookups query it first, then scan only the matching
files and any files added since the index was built.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.errors import TableNotFoundError
from threadloom.functions.paths import KINDS
from threadloom.runtime import Saved
from threadloom.store.dataset import Dataset, Snapshot, uri_to_path
from threadloom.store.layout import LOOKUP_KEYS, append_laid_out

KEY_INDEX_TABLE = "key_places"

_INDEX_KEY_COLUMNS = ["kind", "key_name", "key_value", "subreddit"]
_INDEXED_FOLDERS_KEY = f"folders in {KEY_INDEX_TABLE}"
_INDEX_SCHEMA = """kind string, key_name string, key_value string, subreddit string, file string,
    n_rows bigint, n_untimed bigint, first_utc bigint, last_utc bigint"""
# Lookups matching more files than this fall back to a table scan that relies on Bloom filters.
_MAX_LOOKUP_FILES = 1000


def build_key_index(dataset: Dataset) -> DataFrame:
    """Update the key index in one commit and return it aggregated by key value and subreddit.

    Only new folders are scanned. If any indexed folder has been rewritten, the index is rebuilt.
    """
    txn = dataset.change()
    tables = {kind: txn.table(kind) for kind in KINDS if kind in txn.tables}
    if not tables:
        raise TableNotFoundError(f"there are no record tables at {dataset.path}")
    current_folders = {folder for table in tables.values() for folder in table.folders}
    indexed_folders = set(txn.marks.get(_INDEXED_FOLDERS_KEY, []))
    txn.declare(KEY_INDEX_TABLE, _INDEX_SCHEMA)
    txn.set_layout(KEY_INDEX_TABLE, _INDEX_KEY_COLUMNS, [])
    if not indexed_folders <= current_folders:
        txn.empty(KEY_INDEX_TABLE)
        indexed_folders = set()
    if current_folders - indexed_folders:
        entry_dfs = (
            _build_index_entries(kind, _read_unindexed_rows(txn, kind, indexed_folders))
            for kind in tables
        )
        new_entries = Saved(reduce(DataFrame.union, entry_dfs))
        append_laid_out(txn, KEY_INDEX_TABLE, new_entries.rows)
        new_entries.release()
    txn.marks[_INDEXED_FOLDERS_KEY] = sorted(current_folders)
    txn.commit()
    aggregations = {
        "n_rows": F.sum,
        "n_untimed": F.sum,
        "first_utc": F.min,
        "last_utc": F.max,
    }
    grouped = txn.read(KEY_INDEX_TABLE).groupBy(_INDEX_KEY_COLUMNS)
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def lookup_by_key(dataset: Dataset, kind: str, key: str, value: str) -> DataFrame:
    """Return the rows whose key (``author``, ``id``, ``link_id`` or ``parent_id``) is ``value``."""
    snapshot = dataset.snapshot()
    predicate = F.col(key) == value
    table = snapshot.table(kind)
    indexed_folders = set(snapshot.marks.get(_INDEXED_FOLDERS_KEY, []))
    if key not in LOOKUP_KEYS or not indexed_folders:
        return snapshot.read(kind).where(predicate)
    index_df = snapshot.read(KEY_INDEX_TABLE)
    matches_key = (
        (index_df.kind == kind)
        & (index_df.key_name == key)
        & (index_df.key_value == value)
    )
    file_rows = (
        index_df.where(matches_key)
        .select("file")
        .distinct()
        .take(_MAX_LOOKUP_FILES + 1)
    )
    if len(file_rows) > _MAX_LOOKUP_FILES:
        return snapshot.read(kind).where(predicate)
    active_prefixes = tuple(
        f"{folder}/" for folder in indexed_folders.intersection(table.folders)
    )
    files = (uri_to_path(row.file) for row in file_rows)
    active_files = [file for file in files if f"{file}/".startswith(active_prefixes)]
    paths = active_files + [
        folder for folder in table.folders if folder not in indexed_folders
    ]
    return dataset.scan(replace(table, folders=paths)).where(predicate)


def _read_unindexed_rows(
    snapshot: Snapshot, kind: str, indexed_folders: set[str]
) -> DataFrame:
    """Read unindexed folders, adding a ``file`` path that is relative so datasets can be moved."""
    table = snapshot.table(kind)
    dataset = snapshot.dataset
    folders = [folder for folder in table.folders if folder not in indexed_folders]
    file_path = F.col("_metadata.file_path") if folders else F.lit("")
    relative_path = F.replace(file_path, F.lit(f"{dataset.uri}/"), F.lit(""))
    return dataset.scan(replace(table, folders=folders)).withColumn(
        "file", relative_path
    )


def _build_index_entries(kind: str, df: DataFrame) -> DataFrame:
    keys = [key for key in LOOKUP_KEYS if key in df.columns]
    return (
        df.unpivot(["subreddit", "file", "created_utc"], keys, "key_name", "key_value")
        .where("key_value IS NOT NULL")
        .withColumn("kind", F.lit(kind))
        .groupBy(*_INDEX_KEY_COLUMNS, "file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("created_utc")).alias("n_untimed"),
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
        )
    )
