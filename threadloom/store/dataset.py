"""Versioned datasets: Parquet tables that share a root folder and are updated atomically.

Spark writes each batch to a new folder under ``data/``. A commit is a small, numbered JSON
manifest under ``versions/`` that maps tables to folders. Readers use the latest manifest, so they
never see a partial transaction. Files are never overwritten or moved, so a job can safely stop at
any point. Only one job should write at a time; a commit based on a stale version is rejected.
"""

from __future__ import annotations

import io
import json
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from os import PathLike
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom.errors import (
    ConcurrentWriteError,
    TableNotFoundError,
    ProfileMismatchError,
)
from threadloom.filesystem import FileSystem, ManagedFolder
from threadloom.runtime import (
    create_arrow_table,
    create_scratch_folder,
    create_small_dataframe,
    write_parquet,
)

HISTORY_TABLE = "history"
LEDGER_TABLE = "loaded_files"
RAW_LEDGER_TABLE = "raw_loaded_files"
FAILED_FILES_TABLE = "failed_files"
QUARANTINE_TABLE = "quarantine"
DAMAGED_ARCHIVES_TABLE = "damaged_archives"
STATISTICS_TABLE = "statistics"


@dataclass(frozen=True)
class TableMetadata:
    """Metadata for one table in a dataset version.

    ``n_rows`` is None if the row count is unknown. Once the table has a layout, the folders
    in ``prepared`` are sorted by ``cluster_by`` and have Bloom filters on ``lookup_keys``.
    """

    columns: str
    profile: str | None = None
    folders: list[str] = field(default_factory=list)
    n_rows: int | None = 0
    cluster_by: list[str] = field(default_factory=list)
    lookup_keys: list[str] = field(default_factory=list)
    prepared: list[str] = field(default_factory=list)

    @classmethod
    def from_record(cls, record: dict) -> TableMetadata:
        """Deserialize a manifest entry, ignoring unknown fields from other library versions."""
        return cls(**{f.name: record[f.name] for f in fields(cls) if f.name in record})

    @property
    def clustered(self) -> bool:
        """Whether the table has clustering keys and every folder is clustered by them."""
        return bool(self.cluster_by) and set(self.folders) <= set(self.prepared)


@dataclass(frozen=True)
class WriteResult:
    """The rows added to a table by a single write."""

    dataset: Dataset
    table: TableMetadata

    @property
    def n_rows(self) -> int:
        return self.table.n_rows

    def read(self) -> DataFrame:
        """Read the written rows, including any stored columns outside the table schema."""
        return self.dataset.scan(self.table)


def schema_to_ddl(schema: StructType, column_names: Sequence[str] | None = None) -> str:
    """Return the canonical DDL string for the given columns, or all columns by default."""
    selected_fields = (schema[name] for name in column_names or schema.names)
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in selected_fields)


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by a scan to a decoded, normalized path."""
    return unquote(uri).replace(":///", ":/", 1)


class Dataset:
    """A handle to the dataset at ``path``, which need not exist yet."""

    def __init__(
        self, spark: SparkSession, path: str | PathLike, _log_dir: str = "versions"
    ):
        self.spark = spark
        self._files = FileSystem(spark, str(path))
        self.path = self._files.absolute(str(path))
        self._log = _log_dir
        self._made: list[ManagedFolder] = []

    @classmethod
    def scratch(cls, spark: SparkSession) -> Dataset:
        """Create an empty dataset in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "dataset").path)

    @property
    def uri(self) -> str:
        return self._files.uri(self.path)

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self._files.exists(self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at the given version, or the latest by default."""
        return Snapshot(self, self.version() if version is None else version)

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(name)

    def change(self) -> Transaction:
        """Begin a transaction. Its changes are not visible to readers until ``commit``."""
        return Transaction(self, self.version())

    def staging(self) -> Dataset:
        """Create an empty staging dataset that can replace this one via ``publish``."""
        return Dataset(self.spark, self.path, f"staging/{uuid4().hex}")

    def publish(self, staged: Dataset) -> None:
        """Replace all tables with those of a staging dataset and delete its intermediate files."""
        txn, snapshot = self.change(), staged.snapshot()
        txn.tables, txn.marks = snapshot.tables, snapshot.marks
        txn.commit()
        referenced = [
            PurePosixPath(path)
            for table in snapshot.tables.values()
            for path in table.folders
        ]
        for folder in staged._made:
            if all(path.name != folder.name for path in referenced):
                folder.remove(
                    keep=[
                        path.parts[2]
                        for path in referenced
                        if folder.name in path.parts
                    ]
                )

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by the latest version, left by overwrites or failed writes.

        They are not removed automatically, but can be deleted while no job is using the dataset.
        """
        tables = self.snapshot().tables.values()
        referenced = {folder for table in tables for folder in table.folders}
        ancestors = {
            str(parent)
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in self._files.names_in(self.locate(folder)):
                if (path := f"{folder}/{name}") in ancestors:
                    yield from find_unreferenced(path)
                elif path not in referenced:
                    yield self.locate(path)

        return list(find_unreferenced("data"))

    def locate(self, folder: str) -> str:
        """Return a folder's full path. Managed folders are relative so datasets can be moved."""
        return folder if ":/" in folder else f"{self.path}/{folder}"

    def scan(self, table: TableMetadata) -> DataFrame:
        if not table.folders:
            return create_small_dataframe(
                self.spark, [], StructType.fromDDL(table.columns)
            )
        return self.spark.read.schema(table.columns).parquet(
            *map(self.locate, table.folders)
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/{self._log}/{version:08d}.json"


class Snapshot:
    """The tables at one version. ``marks`` holds small metadata, such as a stream's last batch."""

    def __init__(self, dataset: Dataset, version: int):
        self.dataset = dataset
        self.version = version
        manifest = {"tables": {}, "marks": {}}
        if version:
            manifest = json.loads(
                dataset._files.read_text(dataset._version_file(version))
            )
        self.tables = {
            name: TableMetadata.from_record(table)
            for name, table in manifest["tables"].items()
        }
        self.marks: dict[str, Any] = manifest["marks"]

    def table(self, name: str) -> TableMetadata:
        if name not in self.tables:
            raise TableNotFoundError(f"{self.dataset.path} has no table {name}")
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        return self.dataset.scan(self.table(name))

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a table's Parquet folders for external tools to read."""
        return [self.dataset.locate(folder) for folder in self.table(name).folders]

    def folders_holding(self, name: str, files_df: DataFrame) -> list[str]:
        """Return the table folders containing the files a scan reported in ``file_path``."""
        parent_rows = (
            files_df.select(F.regexp_replace("file_path", "/[^/]*$", ""))
            .distinct()
            .collect()
        )
        parents = {PurePosixPath(uri_to_path(parent)) for (parent,) in parent_rows}
        ancestors = parents.union(*(parent.parents for parent in parents))
        paths = {
            folder: PurePosixPath(self.dataset.locate(folder))
            for folder in self.table(name).folders
        }
        # An external path registered by adopt() may be a single file or contain subfolders.
        return [
            folder
            for folder, path in paths.items()
            if path in ancestors or path.parent in parents
        ]

    def count(self, name: str) -> int:
        n_rows = self.table(name).n_rows
        return self.read(name).count() if n_rows is None else n_rows


class Transaction(Snapshot):
    """Pending changes for the next dataset version. Can be committed multiple times."""

    def __init__(self, dataset: Dataset, version: int):
        super().__init__(dataset, version)
        self._committed = self._as_json()

    def declare(self, name: str, ddl: str, profile: str | None = None) -> None:
        """Create an empty table, or validate the schema and profile of the existing one."""
        ddl = schema_to_ddl(StructType.fromDDL(ddl))
        table = self.tables.setdefault(name, TableMetadata(ddl, profile))
        if (table.columns, table.profile) != (ddl, profile):
            raise ProfileMismatchError(
                f"table {name} has profile {table.profile} ({table.columns}), "
                f"not {profile} ({ddl})"
            )

    def adopt(self, name: str, path: str, ddl: str, profile: str | None = None) -> None:
        """Append external Parquet files by reference. They are never modified or deleted."""
        self.declare(name, ddl, profile)
        folder = FileSystem(self.dataset.spark, path).absolute(path)
        self._extend(name, TableMetadata(ddl, folders=[folder], n_rows=None))

    def append(
        self, name: str, rows: DataFrame, profile: str | None = None
    ) -> WriteResult:
        """Append rows to a table, creating it if it does not exist."""
        self.declare(name, schema_to_ddl(rows.schema), profile)
        return self._extend(name, self._write(name, rows))

    def append_row(self, name: str, ddl: str, row: tuple) -> None:
        """Append one metadata row from the driver to avoid the overhead of a Spark job."""
        self.declare(name, ddl)
        folder = self._new_folder(name)
        buffer = io.BytesIO()
        pq.write_table(create_arrow_table([row], StructType.fromDDL(ddl)), buffer)
        self.dataset._files.create(f"{folder.path}/row.parquet", buffer.getvalue())
        self._extend(
            name, TableMetadata(ddl, folders=[f"data/{folder.name}"], n_rows=1)
        )

    def append_routed(
        self, rows: DataFrame, table_names: Sequence[str]
    ) -> dict[str, WriteResult]:
        """Append each row to the declared table named in its ``target`` column, in one pass."""
        folder = self._new_folder("load")
        metrics = {name: F.count_if(F.col("target") == name) for name in table_names}
        counts = write_parquet(rows, folder.path, metrics, partition_by=["target"])
        ddl = schema_to_ddl(rows.drop("target").schema)
        results = {}
        for name in table_names:
            folders = [f"data/{folder.name}/target={name}"] if counts[name] else []
            results[name] = self._extend(
                name, TableMetadata(ddl, None, folders, counts[name])
            )
        return results

    def replace(
        self,
        name: str,
        rows: DataFrame,
        profile: str | None = None,
        **write_options: Any,
    ) -> WriteResult:
        """Create or replace a table."""
        self.tables[name] = TableMetadata(schema_to_ddl(rows.schema), profile)
        return self._extend(name, self._write(name, rows, **write_options))

    def rewrite(self, name: str, rows: DataFrame) -> WriteResult:
        """Overwrite an existing table's rows, preserving its schema and profile."""
        batch = self._write(name, rows)
        self.empty(name)
        return self._extend(name, batch)

    def set_layout(
        self, name: str, cluster_by: list[str], lookup_keys: list[str]
    ) -> None:
        """Set a table's clustering and lookup keys. Changing them marks all folders unclustered."""
        table = self.table(name)
        if (table.cluster_by, table.lookup_keys) != (cluster_by, lookup_keys):
            keys = {"cluster_by": cluster_by, "lookup_keys": lookup_keys}
            self.tables[name] = replace(table, prepared=[], **keys)

    def append_prepared(self, name: str, rows: DataFrame, **write_options: Any) -> None:
        """Append already clustered rows. With ``partition_by``, track one folder per partition."""
        batch = self._write(name, rows, **write_options)
        if write_options.get("partition_by"):
            [root] = batch.folders
            children = self.dataset._files.names_in(self.dataset.locate(root))
            batch = replace(
                batch, folders=[f"{root}/{child}" for child in children if "=" in child]
            )
        self._extend(name, replace(batch, prepared=batch.folders))

    def take_out(self, name: str, folders: Collection[str]) -> DataFrame:
        """Remove folders from a table's metadata and return their rows."""
        table, removed = self.table(name), set(folders)
        if removed:
            remaining = [folder for folder in table.folders if folder not in removed]
            prepared = [folder for folder in table.prepared if folder not in removed]
            n_rows = None if remaining else 0
            self.tables[name] = replace(
                table, folders=remaining, prepared=prepared, n_rows=n_rows
            )
        return self.dataset.scan(TableMetadata(table.columns, folders=sorted(removed)))

    def blank(self) -> Transaction:
        """Create an empty transaction for staging rows to be appended later with ``absorb``."""
        return Transaction(self.dataset, 0)

    def absorb(self, staged: Transaction) -> None:
        """Append all tables staged in a ``blank`` transaction to this transaction's tables."""
        for name, table in staged.tables.items():
            self.declare(name, table.columns, table.profile)
            self._extend(name, table)

    def empty(self, name: str) -> None:
        """Truncate a table."""
        self.tables[name] = replace(self.table(name), folders=[], prepared=[], n_rows=0)

    def commit(self) -> None:
        """Atomically commit all pending changes. This is a no-op if nothing has changed."""
        manifest_json = self._as_json()
        if manifest_json == self._committed:
            return
        try:
            path = self.dataset._version_file(self.version + 1)
            self.dataset._files.create_at_once(path, manifest_json.encode())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.dataset.path} was changed by another job"
            ) from error
        self.version, self._committed = self.version + 1, manifest_json

    def _as_json(self) -> str:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return json.dumps(
            {"tables": tables, "marks": self.marks}, indent=1, sort_keys=True
        )

    def _new_folder(self, label: str) -> ManagedFolder:
        folder = ManagedFolder(self.dataset.spark, self.dataset.locate("data"), label)
        self.dataset._made.append(folder)
        return folder

    def _write(self, name: str, rows: DataFrame, **write_options: Any) -> TableMetadata:
        folder = self._new_folder(name)
        metrics = write_parquet(rows, folder.path, {"n": F.count("*")}, **write_options)
        return TableMetadata(
            schema_to_ddl(rows.schema),
            folders=[f"data/{folder.name}"],
            n_rows=metrics["n"],
        )

    def _extend(self, name: str, batch: TableMetadata) -> WriteResult:
        table = self.table(name)
        if batch.n_rows != 0:
            n_rows = (
                None
                if None in (table.n_rows, batch.n_rows)
                else table.n_rows + batch.n_rows
            )
            folders = table.folders + batch.folders
            prepared = table.prepared + batch.prepared
            self.tables[name] = replace(
                table, folders=folders, prepared=prepared, n_rows=n_rows
            )
        return WriteResult(self.dataset, batch)
