from __future__ import annotations

import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Limit JIT compilation: the suite's hundreds of tiny queries take longer to compile than to run.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            # Use a half-hour UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def counted_reads(spark):
    """Disable vectored I/O so Parquet reads run on the task thread; otherwise Spark's metrics mostly count footers."""
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield


@pytest.fixture
def inputs(tmp_path) -> str:
    """Create an empty input directory and return its path."""
    (tmp_path / "inputs").mkdir()
    return str(tmp_path / "inputs")


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")
