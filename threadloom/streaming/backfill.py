"""Backfill a streaming job's output by replaying stored tables through it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadloom.filesystem import FileSystem
from threadloom.runtime import (
    MIB,
    estimated_bytes,
    create_scratch_folder,
    run_concurrently,
    clone_session,
    write_parquet,
)
from threadloom.store.dataset import Dataset
from threadloom.streaming.batches import ON_HEAP, STATE_STORE

# State is many times larger than its Parquet input. Above this input size it is stored off-heap,
# and each additional multiple of this size adds a shuffle partition.
_STATE_INPUT_BYTES = 32 * MIB


def backfill(
    job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    dataset: Dataset,
    n_batches: int = 3,
) -> None:
    """Run ``job(*streams, dataset, checkpoint)`` over ``tables`` in ``n_batches`` batches.

    Rows are hash-partitioned, so batches are similar in size and each spans the full time range.
    The job is restarted for each batch and resumes from its checkpoint.
    """
    scratch = create_scratch_folder(dataset.spark, "backfill")
    fs = FileSystem(dataset.spark, scratch.path)
    n_bytes = sum(map(estimated_bytes, tables))
    n_cores = dataset.spark.sparkContext.defaultParallelism
    n_partitions = max(
        1, min(n_cores, n_bytes // (MIB // 2)), n_bytes // _STATE_INPUT_BYTES
    )
    settings = {"spark.sql.shuffle.partitions": n_partitions}
    if n_bytes <= _STATE_INPUT_BYTES:
        settings[STATE_STORE] = ON_HEAP
    spark = clone_session(dataset.spark, settings)

    def stage_table(index: int, df: DataFrame) -> DataFrame:
        partitioned = df.withColumn("_part", F.expr(f"pmod(xxhash64(*), {n_batches})"))
        write_parquet(
            partitioned, f"{scratch.path}/waiting-{index}", {}, partition_by=["_part"]
        )
        return spark.readStream.schema(df.schema).parquet(
            f"{scratch.path}/inbox-{index}/*"
        )

    streams = run_concurrently(
        spark, *(partial(stage_table, *args) for args in enumerate(tables))
    )
    for batch in range(n_batches):
        for index in range(len(tables)):
            if fs.exists(
                staged_path := f"{scratch.path}/waiting-{index}/_part={batch}"
            ):
                fs.rename(staged_path, f"{scratch.path}/inbox-{index}/{batch}")
        job(*streams, dataset, f"{scratch.path}/checkpoint").awaitTermination()
    scratch.remove()
