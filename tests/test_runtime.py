"""Tests for scratch directories, cloned sessions and recovery from lost shuffle output."""

import random
import threading
from collections import Counter
from contextlib import contextmanager, suppress
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, discover_queries, get_reference_sql
from threadloom import runtime


@contextmanager
def losing_map_outputs(spark):
    """Periodically unregister individual map outputs to simulate executor loss."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = env.mapOutputTracker()
    block_manager_id = env.blockManager().blockManagerId()
    stop_event = threading.Event()
    rng = random.Random(0)
    loss_counts = Counter()

    def drop_map_outputs():
        while not stop_event.wait(0.02):
            shuffle_ids = sorted(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            # The shuffle may have been cleaned up by now.
            with suppress(Py4JJavaError, PySparkException, IndexError):
                shuffle_id = rng.choice(shuffle_ids[-3:])
                if loss_counts[shuffle_id] < 3 and (
                    n := tracker.getNumAvailableOutputs(shuffle_id)
                ):
                    tracker.unregisterMapOutput(
                        shuffle_id, rng.randrange(n), block_manager_id
                    )
                    loss_counts[shuffle_id] += 1

    thread = threading.Thread(target=drop_map_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert loss_counts


@pytest.mark.parametrize(
    "name", ["author_timelines", "reply_depths", "upsert_new_release"]
)
def test_queries_recover_from_lost_shuffle_output(spark, odd_dir, as_if_large, name):
    query = discover_queries("operators", "graph", "ingest")[name]
    with losing_map_outputs(spark):
        assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)


def test_scratch_uses_checkpoint_dir_and_deletes_only_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "_scratch_roots", {})
    (tmp_path / "someone else's").mkdir()
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": tmp_path,
    }
    saved = runtime.Saved(
        runtime.clone_session(spark, settings).range(5), total=F.sum("id")
    )
    assert saved.measured == {"total": 10}
    assert all(str(tmp_path) in path for path in saved.rows.inputFiles())
    runtime.release_scratch()
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_folder(spark, "saved")


def test_cloned_session_does_not_affect_original(spark):
    clone = runtime.clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert clone.range(9).groupBy("id").count().count() == 9
    assert (
        runtime.get_shuffle_partitions(spark),
        runtime.get_shuffle_partitions(clone),
    ) == (8, 3)
    assert SparkSession.builder.getOrCreate() is spark
    assert SparkSession.active().conf.get("spark.sql.shuffle.partitions") == "8"
