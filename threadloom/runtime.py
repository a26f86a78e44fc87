"""Spark session, scratch storage and execution utilities shared by all jobs."""

from __future__ import annotations

import sys
import tempfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadloom.filesystem import ManagedFolder

MIB = 1 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A load writes records, bad lines and corrupt file reports in one pass. Keeping a writer open
    # for each output avoids a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Batches and iterations reuse the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Session config key that lets a long-running job group its scratch folders under its own parent.
SCRATCH_PARENT = "spark.threadloom.scratchParent"

_scratch_roots: dict[str, ManagedFolder] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The defaults do not affect results."""
    builder = SparkSession.builder.appName("threadloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Clone the session and apply SQL config overrides, leaving the original unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def rebind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame's logical plan to another session so it runs with that session's config."""
    dataset_cls = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(session._jsparkSession, rows._jdf.logicalPlan()), session
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    if parent := spark.conf.get(SCRATCH_PARENT, None):
        return ManagedFolder(spark, parent, label)
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file:{tempfile.gettempdir()}"
    scratch_root = _scratch_roots.setdefault(
        shared_dir, ManagedFolder(spark, shared_dir.rstrip("/"), "threadloom")
    )
    return ManagedFolder(spark, scratch_root.path, label)


def release_scratch() -> None:
    """Delete this process's scratch data, invalidating any DataFrames that still read from it."""
    while _scratch_roots:
        _scratch_roots.popitem()[1].remove()


def write_parquet(
    rows: DataFrame,
    path: str,
    measures: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> dict[str, Any]:
    """Write a new Parquet dataset and return the ``measures`` observed during the write."""
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**(options or {})).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return observation.get if measures else {}


class Saved:
    """An intermediate DataFrame materialized to shared scratch storage.

    ``rows`` reads it back with truncated lineage, so it is computed once, is consistent across
    reads and survives executor loss. Keyword arguments define aggregate metrics that are
    observed during the write and stored in ``measured``.
    """

    def __init__(self, rows: DataFrame, /, **measures: Column):
        self._folder = create_scratch_folder(rows.sparkSession, "saved")
        self._schema = rows.schema
        self.measured = write_parquet(rows, self._folder.path, measures)
        self.rows = self.read_in(rows.sparkSession)

    @classmethod
    def freeing_shuffles(cls, rows: DataFrame, /, **measures: Column) -> Saved:
        """Materialize a shuffle-heavy result and free its shuffle files without waiting for GC."""
        cleanup_conf = {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
        }
        saved = cls(
            rebind_to_session(rows, clone_session(rows.sparkSession, cleanup_conf)),
            **measures,
        )
        saved.rows = saved.read_in(rows.sparkSession)
        return saved

    def read_in(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._schema).parquet(self._folder.path)

    def release(self) -> None:
        """Delete the materialized data. Call only once nothing reads from it."""
        self._folder.remove()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame of job parameters via Arrow, so reading it needs no Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (total file size for a scan) without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_input_files(rows: DataFrame) -> int:
    """Count the input files without transferring every path from the JVM to Python."""
    return len(rows._jdf.inputFiles())


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files to parallelize expensive per-row processing.

    Larger inputs already have enough partitions and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    n_partitions = min(parallelism, size_bytes // (MIB // 2))
    if (
        n_partitions < 2
        or size_bytes > 512 * MIB
        or count_input_files(rows) >= n_partitions
    ):
        return rows
    return rows.repartition(n_partitions, *keys)


def file_count_for(rows: DataFrame) -> int:
    """Return an output file count targeting 256 MiB per file, or less to avoid idle cores."""
    size_bytes = estimated_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, size_bytes // (256 * MIB), min(parallelism, size_bytes // MIB))


def iter_concurrent_results(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], ahead: int
) -> Iterator[Any]:
    """Yield the results of independent Spark actions in order, running up to ``ahead`` at once.

    Later actions use the cores left idle while an earlier action's last tasks finish.
    """
    with ThreadPoolExecutor(max(1, ahead)) as pool:
        futures = (
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        )
        in_flight = deque(islice(futures, ahead))
        while in_flight:
            yield in_flight.popleft().result()
            in_flight.extend(islice(futures, 1))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few independent Spark actions concurrently and return their results in order."""
    return list(iter_concurrent_results(spark, actions, len(actions)))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
