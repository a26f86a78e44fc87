"""Layout optimization: cluster tables so that lookups can skip most of the data.

Parquet has no secondary indexes. Rows are instead sorted by subreddit and time, which lets scans
skip files, row groups and pages using min/max statistics. Each row group also has Bloom filters
on the other lookup keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom.errors import TableNotFoundError
from threadloom.functions.paths import KINDS
from threadloom.operators.ranking import partition_by_range
from threadloom.runtime import MIB, count_input_files, file_count_for, run_concurrently
from threadloom.store.dataset import (
    DAMAGED_ARCHIVES_TABLE,
    FAILED_FILES_TABLE,
    HISTORY_TABLE,
    LEDGER_TABLE,
    QUARANTINE_TABLE,
    RAW_LEDGER_TABLE,
    Transaction,
    Dataset,
)

RECORD_TABLES = (*KINDS, *(f"raw_{kind}" for kind in KINDS))

# Tables are sorted by whichever of these columns they have. Raw tables use sub and time in place
# of subreddit and created_utc.
CLUSTER_KEYS = ("subreddit", "sub", "created_utc", "time", "id")
LOOKUP_KEYS = ("author", "id", "link_id", "parent_id")

# The row group row limit keeps the false positive rate below 1% with a maximum-size (1 MiB)
# Bloom filter.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 64 * MIB,
    "parquet.block.row.count.limit": 500_000,
    "parquet.page.row.count.limit": 2_000,
    "parquet.bloom.filter.adaptive.enabled": True,
}

# About 16 GiB per folder, the unit that manifests track and upserts rewrite.
_FILES_PER_FOLDER = 64

# These tables accumulate small files on every load and are compacted above _MAX_LOG_FILES.
_LOG_TABLES = (
    HISTORY_TABLE,
    LEDGER_TABLE,
    RAW_LEDGER_TABLE,
    FAILED_FILES_TABLE,
    QUARANTINE_TABLE,
    DAMAGED_ARCHIVES_TABLE,
)
_MAX_LOG_FILES = 64


def optimize_layout(
    dataset: Dataset,
    cluster_by: Sequence[str] | None = None,
    lookup_keys: Sequence[str] | None = None,
    force: bool = False,
) -> None:
    """Cluster a dataset's record tables for lookups without modifying rows or loading new data.

    Only rows added since the last run are rewritten, unless the keys change or ``force`` is set.
    A full rewrite also merges the sorted runs left by small loads. Keys default to those used
    previously, and keys missing from a table are ignored. The job commits once, at the end.
    """
    change = dataset.change()
    if not change.version:
        raise TableNotFoundError(f"there is no dataset at {dataset.path}")
    rewrites = []
    for name in change.tables:
        if name in RECORD_TABLES:
            rewrites.append(
                partial(
                    _optimize_table_layout, change, name, cluster_by, lookup_keys, force
                )
            )
        if (
            name in _LOG_TABLES
            and count_input_files(change.read(name)) > _MAX_LOG_FILES
        ):
            rewrites.append(partial(_compact, change, name))
    run_concurrently(dataset.spark, *rewrites)
    change.commit()


def append_laid_out(
    change: Transaction, name: str, rows: DataFrame, n_files: int | None = None
) -> None:
    """Cluster rows and append them to a table. Pass ``n_files`` unless ``rows`` is a plain scan."""
    table = change.table(name)
    n_files = n_files or file_count_for(rows)
    bloom_options = {
        f"parquet.bloom.filter.enabled#{key}": True for key in table.lookup_keys
    }
    partitioned_df = partition_by_range(rows, table.cluster_by, n_files)
    partition_cols = []
    if n_files > _FILES_PER_FOLDER:
        folder_id = F.expr(f"spark_partition_id() DIV {_FILES_PER_FOLDER}")
        partitioned_df = partitioned_df.withColumn("stretch", folder_id)
        partition_cols = ["stretch"]
    sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, *table.cluster_by)
    change.append_prepared(
        name,
        sorted_df,
        partition_by=partition_cols,
        options=_PARQUET_OPTIONS | bloom_options,
    )


def _optimize_table_layout(
    change: Transaction,
    name: str,
    cluster_by: Sequence[str] | None,
    lookup_keys: Sequence[str] | None,
    force: bool,
) -> None:
    table = change.table(name)
    columns = StructType.fromDDL(table.columns).names
    if lookup_keys is None:
        lookup_keys = table.lookup_keys if table.cluster_by else LOOKUP_KEYS
    sort_keys = [
        key for key in cluster_by or table.cluster_by or CLUSTER_KEYS if key in columns
    ]
    change.set_layout(
        name, sort_keys or columns[:1], [key for key in lookup_keys if key in columns]
    )
    if pending_folders := set(table.folders).difference(
        [] if force else change.table(name).prepared
    ):
        append_laid_out(change, name, change.take_out(name, pending_folders))
        if table.n_rows is not None:
            change.tables[name] = replace(change.table(name), n_rows=table.n_rows)


def _compact(change: Transaction, name: str) -> None:
    change.rewrite(name, change.read(name).hint("rebalance"))
