"""Dump collections. Loaders accept a release in any of three formats:

* ``DumpFiles``: zstd files on a file system;
* ``ArchiveTable``: a table containing the compressed bytes of each file;
* ``LineTable``: a file listing and a table of already decompressed lines.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property
from os import PathLike

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.errors import UnexpectedDumpError
from threadloom.filesystem import FileSystem
from threadloom.functions.paths import (
    KINDS,
    dump_kind,
    is_dump,
    is_dump_of,
    matches_any,
)
from threadloom.operators.skew import lookup_join, will_be_broadcast
from threadloom.runtime import (
    MIB,
    Saved,
    create_scratch_folder,
    repartition_small_input,
    write_parquet,
)
from threadloom.sources.archives import (
    check_archives,
    decompress_large_archives,
    decompress_lines,
)
from threadloom.sources.listing import list_files

# Compressed bytes to decompress and parse per task; the uncompressed size is about 10x larger.
MIN_TASK_BYTES = MIB // 4
MAX_TASK_BYTES = 64 * MIB
# Maximum size of an archive whose contents can be buffered in memory during verification.
_MAX_HELD_BYTES = 16 * MIB
# Target number of files per window partition when ranking by size.
_RANKED_FILES = 1_000_000

# Rewriting a table partitioned by batch costs about as much as this many full scans.
_MAX_RESCANS = 4

TEXT_LINE = ("file", "line_no", "IF(fault IS NULL, line, NULL) AS line", "n_bytes")


class Dumps(ABC):
    """A collection of dumps. ``files`` has one row per file, with ``file`` and ``size_bytes``."""

    def __init__(self, files_df: DataFrame):
        self.files = files_df
        # Kinds allowed by the filters applied so far. None represents a non-dump file.
        self._possible_kinds = {*KINDS, None}

    def __str__(self) -> str:
        return f"<{type(self).__name__}>"

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the lines of all files (file, line_no, line, fault); see ``decompress_lines``."""

    @abstractmethod
    def _where(self, condition: Column) -> Dumps: ...

    @abstractmethod
    def _only(self, files_df: DataFrame) -> Dumps: ...

    def where(self, condition: Column) -> Dumps:
        """Filter the dumps by a condition on ``file``."""
        subset = self._where(condition)
        subset._possible_kinds &= self._possible_kinds
        return subset

    def only(self, files_df: DataFrame) -> Dumps:
        """Restrict the dumps to ``files_df``, a subset of this collection's listing."""
        subset = self._only(files_df)
        subset._possible_kinds &= self._possible_kinds
        return subset

    def of_kind(self, kind: str) -> Dumps:
        subset = self.where(is_dump_of(kind))
        subset._possible_kinds = {kind}
        if "census" in vars(self):
            subset.census = {kind: self.census[kind]} if kind in self.census else {}
        return subset

    def without_strays(self) -> Dumps:
        """Exclude files that are neither submission nor comment dumps."""
        subset = self.where(is_dump())
        subset._possible_kinds -= {None}
        return subset

    def matching(self, *patterns: str) -> Dumps:
        return self.where(matches_any(patterns))

    def in_batches(
        self, plan_df: DataFrame, n_batches: int
    ) -> Callable[[str, int], Dumps]:
        """Return a (kind, batch number) lookup function for a plan with ``n_batches`` per kind."""
        if n_batches > _MAX_RESCANS and (read_batch := self._sorted_into(plan_df)):
            return read_batch
        return lambda kind, batch: self.of_kind(kind).only(
            _get_batch_files(plan_df, kind, batch)
        )

    def _sorted_into(self, plan_df: DataFrame) -> Callable[[str, int], Dumps] | None:
        """Override in table-backed dumps to serve ``in_batches`` without a full scan per batch."""
        return None

    @cached_property
    def census(self) -> dict[str | None, Row]:
        """``n_files``, ``n_bytes``, ``largest`` and ``example`` by kind (None for non-dumps)."""
        stats_df = self.files.groupBy(dump_kind().alias("kind")).agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            F.max("size_bytes").alias("largest"),
            F.min("file").alias("example"),
        )
        return {row.kind: row for row in stats_df.collect()}

    def count(self, kind: str | None = None) -> int:
        """Return the number of files, optionally filtered by kind."""
        return sum(
            stats.n_files
            for file_kind, stats in self.census.items()
            if kind in (None, file_kind)
        )

    def require(self, *kinds: str) -> None:
        """Raise ``UnexpectedDumpError`` with an example path if any file is not of these kinds."""
        if self._possible_kinds <= set(kinds):
            return
        for kind, stats in self.census.items():
            if kind not in kinds:
                raise UnexpectedDumpError(
                    f"{stats.n_files} file(s) are not {' or '.join(kinds)} dumps, "
                    f"such as {stats.example}"
                )


class CompressedDumps(Dumps):
    """Dumps stored as zstd archives."""

    def __init__(self, archives_df: DataFrame):
        super().__init__(archives_df.drop("payload"))
        self._archives = archives_df

    def lines(self) -> DataFrame:
        """Decompress the archives in parallel.

        Archives are not splittable, but decompression is much faster than downstream parsing,
        so the lines of large archives (and only those) are redistributed across tasks.
        """
        total_bytes = self._total_bytes()
        n_files = self.count()
        task_bytes = min(
            _MAX_HELD_BYTES, max(MIN_TASK_BYTES, total_bytes // self._cores())
        )
        if all(stats.largest <= task_bytes for stats in self.census.values()):
            return decompress_lines(self._deal(n_files, total_bytes))
        is_large = F.col("size_bytes") > task_bytes
        small_dumps = self._where(~is_large)
        large_dumps = self._where(is_large)
        n_large = large_dumps.count()
        large_bytes = large_dumps._total_bytes()
        lines = decompress_large_archives(large_dumps.largest_first(n_large, n_large))
        return lines.union(
            decompress_lines(
                small_dumps._deal(n_files - n_large, total_bytes - large_bytes)
            )
        )

    def largest_first(self, n_files: int, n_partitions: int) -> DataFrame:
        """Assign archives to partitions round-robin, in descending order of size.

        The first partitions are scheduled first, and sizes differ by at most about one file.
        """
        n_buckets = n_files // _RANKED_FILES + 1
        bucket = F.pmod(F.hash("file"), F.lit(n_buckets))
        sort_order = [F.desc("size_bytes"), F.desc("file")]
        rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*sort_order))
        ranked_df = self.files.withColumn("turn", (rank - 1) * n_buckets + bucket)
        if "payload" in self._archives.columns:
            ranked_df = self._archives.join(ranked_df.select("file", "turn"), "file")
        return ranked_df.repartitionById(
            n_partitions, F.col("turn") % n_partitions
        ).sortWithinPartitions("turn")

    def text_lines(self) -> DataFrame:
        """Return lines from intact archives: file, line_no, line (null unless UTF-8) and n_bytes.

        ``ingest.loading.store_lines`` produces the same rows and also reports corrupt archives.
        """
        return self.lines().where("line_no IS NOT NULL").selectExpr(*TEXT_LINE)

    def integrity_report(self) -> DataFrame:
        """Validate every archive without loading it; see ``check_archives``."""
        return check_archives(self._deal(self.count(), self._total_bytes()))

    def _where(self, condition: Column) -> CompressedDumps:
        return type(self)(self._archives.where(condition))

    @abstractmethod
    def _deal(self, n_files: int, n_bytes: int) -> DataFrame:
        """Partition the archives across tasks, given their file count and total size."""

    def _total_bytes(self) -> int:
        return sum(stats.n_bytes for stats in self.census.values())

    def _cores(self) -> int:
        return self.files.sparkSession.sparkContext.defaultParallelism


class DumpFiles(CompressedDumps):
    """zstd files on any file system that Arrow can open: local or mounted, HDFS, S3 or GCS."""

    @classmethod
    def find(cls, spark: SparkSession, *patterns: str | PathLike) -> DumpFiles:
        """Discover files from paths, directories and globs; see ``list_files``."""
        return cls(list_files(spark, [str(pattern) for pattern in patterns]))

    def _only(self, files_df: DataFrame) -> DumpFiles:
        return DumpFiles(files_df.select("file", "size_bytes"))

    def _deal(self, n_files: int, n_bytes: int) -> DataFrame:
        # Opening a file costs about as much as decompressing and parsing 4 KiB of it.
        cost_bytes = n_bytes + n_files * 4096
        n_partitions = max(
            min(self._cores(), cost_bytes // MIN_TASK_BYTES),
            cost_bytes // MAX_TASK_BYTES,
        )
        if min(n_files, n_partitions) <= 1:
            return self._archives.repartition(1).sortWithinPartitions(
                F.desc("size_bytes")
            )
        return self.largest_first(n_files, min(n_files, n_partitions))


class ArchiveTable(CompressedDumps):
    """A table with the ``file`` and the compressed ``payload`` of each archive."""

    def __init__(self, archives_df: DataFrame):
        columns = [
            name
            for name in ("file", "modified_utc", "payload")
            if name in archives_df.columns
        ]
        super().__init__(
            archives_df.selectExpr(*columns, "bigint(length(payload)) AS size_bytes")
        )

    def _only(self, files_df: DataFrame) -> ArchiveTable:
        return ArchiveTable(
            self._archives.join(files_df.select("file"), "file", "left_semi")
        )

    def _sorted_into(self, plan_df: DataFrame) -> Callable[[str, int], Dumps]:
        read_archives = _copy_into_batches(self._archives, plan_df)
        return lambda kind, batch: ArchiveTable(read_archives(kind, batch))

    def _deal(self, n_files: int, n_bytes: int) -> DataFrame:
        return repartition_small_input(self._archives, "file")


class LineTable(Dumps):
    """A table of ``file``, ``line_no`` and ``line``, optionally filtered by a file listing."""

    def __init__(self, lines: DataFrame, listing_df: DataFrame | None = None):
        self._lines = lines.select("file", "line_no", "line")
        self._listing = listing_df
        if listing_df is None:
            listing_df = lines.selectExpr(
                "file", "bigint(NULL) AS size_bytes"
            ).distinct()
        super().__init__(listing_df)

    def lines(self) -> DataFrame:
        lines = self._lines if self._listing is None else self._listed_lines()
        return repartition_small_input(lines, "file", "line_no").selectExpr(
            "*", "string(NULL) AS fault"
        )

    def _listed_lines(self) -> DataFrame:
        """Filter lines to the listed files. A listing too large to broadcast usually excludes few
        files, so anti-joining on those instead avoids shuffling the lines."""
        listed_df = self._listing.select("file")
        if will_be_broadcast(listed_df):
            return self._lines.join(listed_df, "file", "left_semi")
        unlisted_files = Saved(
            self._lines.select("file").distinct().join(listed_df, "file", "left_anti")
        )
        return lookup_join(self._lines, unlisted_files.rows, "file", "left_anti")

    def _where(self, condition: Column) -> LineTable:
        listing_df = None if self._listing is None else self._listing.where(condition)
        return LineTable(self._lines.where(condition), listing_df)

    def _only(self, files_df: DataFrame) -> LineTable:
        return LineTable(self._lines, files_df.select("file", "size_bytes"))

    def _sorted_into(self, plan_df: DataFrame) -> Callable[[str, int], Dumps]:
        read_lines = _copy_into_batches(self._lines, plan_df)

        def read_batch(kind: str, batch: int) -> LineTable:
            table = LineTable(read_lines(kind, batch))
            table.files = _get_batch_files(plan_df, kind, batch)
            return table

        return read_batch


DumpsLike = Dumps | str | PathLike | Sequence[str | PathLike]


def as_dumps(spark: SparkSession, dumps: DumpsLike) -> Dumps:
    """Return a ``Dumps`` unchanged, or resolve paths, directories or globs to ``DumpFiles``."""
    if isinstance(dumps, Dumps):
        return dumps
    return DumpFiles.find(
        spark, *([dumps] if isinstance(dumps, (str, PathLike)) else dumps)
    )


def _get_batch_files(plan_df: DataFrame, kind: str, batch: int) -> DataFrame:
    return plan_df.where(f"kind = '{kind}' AND batch = {batch}").select(
        "file", "size_bytes"
    )


def _copy_into_batches(
    source_df: DataFrame, plan_df: DataFrame
) -> Callable[[str, int], DataFrame]:
    spark = source_df.sparkSession
    staging_dir = create_scratch_folder(spark, "batches").path
    batched_df = lookup_join(source_df, plan_df.select("file", "kind", "batch"), "file")
    write_parquet(
        batched_df.hint("rebalance", "kind", "batch"),
        staging_dir,
        {},
        ["kind", "batch"],
    )

    def read_batch(kind: str, batch: int) -> DataFrame:
        partition_path = f"{staging_dir}/kind={kind}/batch={batch}"
        if not FileSystem(spark, partition_path).exists(partition_path):
            return source_df.limit(0)
        return spark.read.schema(source_df.schema).parquet(partition_path)

    return read_batch
