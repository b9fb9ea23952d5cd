"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the environment
variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_dir() -> str:
    try:
        return os.environ["TEST_DATA_DIR"]
    except KeyError:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1") from None


@pytest.fixture(scope="session")
def tables() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    path = f"{data_dir()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="turnstile-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("turnstile-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.turnstile.output.dir", f"{scratch}/output")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
