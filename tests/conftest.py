from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import samples
from threadloom import Dataset, build_session
from threadloom.operators.skew import MIN_SKEWED_BYTES

# Force large-table query plans: disable auto-broadcast joins, and detect and salt hot keys.
LARGE_TABLE_CONF = {
    MIN_SKEWED_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small input tables with nulls, duplicates, cycles and other edge cases."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(spark, tmp_path / "my dataset")


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
