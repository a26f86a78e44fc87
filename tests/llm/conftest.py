import pytest

from tests.conftest import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Disable auto-broadcast to mimic large tables; use few shuffle partitions for tiny inputs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
