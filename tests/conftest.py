"""Shared fixtures: one local Spark session and the test tables' folder.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``
(and the small ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from mercadito.session import configure


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    shared = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("mercadito-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(shared / "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(shared / "checkpoints"))
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"
