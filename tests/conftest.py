import os
from pathlib import Path

import pytest

from wardlight.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch any step that applies the session time zone to timezone-naive timestamps.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
