"""Shared streaming utilities: exactly-once commits and incrementally updated tables.

Dumps contain years of out-of-order records, so no job uses a watermark or drops late data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadloom.runtime import rebind_to_session, clone_session
from threadloom.store.dataset import Transaction, Dataset, Snapshot, TableMetadata

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_HEAP = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_OFF_HEAP_STATE = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Tracking the row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    # Checkpoint only each batch's changes instead of a snapshot.
    _CHANGELOG: True,
}

_MAX_PENDING_BATCHES = 16


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table that a stream updates at a cost proportional to the batch size.

    Each batch appends its partial result to ``<name>_updates``. ``merge`` reduces partial results
    to one row per key and must be associative and commutative. It runs on read, and periodically to
    compact the updates. The base table ``<name>`` is rewritten only once the updates reach a
    quarter of its size.
    """

    name: str
    columns: str
    merge: Callable[[DataFrame], DataFrame]

    @property
    def updates(self) -> str:
        return f"{self.name}_updates"

    def upsert(self, txn: Transaction, partial_result: DataFrame) -> None:
        txn.declare(self.updates, self.columns)
        txn.append(self.updates, partial_result)
        pending = txn.table(self.updates)
        if len(pending.folders) < _MAX_PENDING_BATCHES:
            return
        if self.name in txn.tables and 4 * pending.n_rows < txn.count(self.name):
            txn.rewrite(self.updates, self.merge(txn.read(self.updates)))
        else:
            self._fold(txn)

    def compact(self, dataset: Dataset) -> DataFrame:
        """Merge pending updates into the base table so plain SQL can see them, and return it."""
        txn = dataset.change()
        self._fold(txn)
        txn.commit()
        return txn.read(self.name)

    def read(self, source: Dataset | Snapshot) -> DataFrame:
        """Return the merged result as of the last committed batch."""
        snapshot = source.snapshot() if isinstance(source, Dataset) else source
        base_dirs, update_dirs = (
            snapshot.tables[name].folders if name in snapshot.tables else []
            for name in (self.name, self.updates)
        )
        df = snapshot.dataset.scan(
            TableMetadata(self.columns, folders=base_dirs + update_dirs)
        )
        return self.merge(df) if update_dirs else df

    def _fold(self, txn: Transaction) -> None:
        txn.declare(self.name, self.columns)
        if self.updates in txn.tables and txn.table(self.updates).folders:
            txn.rewrite(self.name, self.read(txn))
            txn.empty(self.updates)


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    mode: str = "update",
    snapshots: bool = False,
) -> StreamingQuery:
    """Start a query that stops once caught up or, given an ``interval``, runs until stopped.

    State never expires, so it is kept in RocksDB unless the session configures another store. With
    ``snapshots``, each batch checkpoints RocksDB's new files, so restarts replay no changelog.
    """
    if not stream.sparkSession.conf.get(STATE_STORE, None):
        settings = _OFF_HEAP_STATE | ({_CHANGELOG: False} if snapshots else {})
        stream = rebind_to_session(stream, clone_session(stream.sparkSession, settings))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(mode)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )


def make_idempotent_handler(
    dataset: Dataset, apply_batch: Callable[[Transaction, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Create a batch handler that atomically commits ``apply_batch``'s writes with the batch id.

    Spark may replay the last batch after a restart. The stored id prevents committing it twice.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last batch of stream {query_id}"
        txn = dataset.change()
        if batch_id <= txn.marks.get(last_batch_key, -1):
            # The batch must still be evaluated for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(txn, batch)
        txn.marks[last_batch_key] = batch_id
        txn.commit()

    return on_batch


def running_counts_by_key(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit each ``key`` in a batch with its running count ``n_seen`` and an ``is_new`` flag.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so even a hot
    key with a third of all rows does not overload a single task.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS n_seen"), F.expr("min(_batch) = max(_batch) AS is_new")
        )
    )
