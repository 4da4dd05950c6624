"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from musterbook.session import build_session
from musterbook.sources.target import Target, open_target
from tests.awkward import generate_edge_case_tables
from tests.tables import HrTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Tests that count shuffled rows look up each stage, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("musterbook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


class DataFolders(dict[str, str]):
    """Map dataset names to directories. TEST_DATA_DIR is required only for external datasets such as sf0.01."""

    def __missing__(self, name: str) -> str:
        return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> DataFolders:
    """Provide the directories of the external datasets, a small edge-case dataset and an empty dataset."""
    edge_case_dir, empty_dir = map(tmp_path_factory.mktemp, ("awkward", "empty"))
    return DataFolders(
        awkward=generate_edge_case_tables(seed=1).write(edge_case_dir),
        empty=HrTables().write(empty_dir),
    )


@pytest.fixture
def hr() -> HrTables:
    return HrTables()


@pytest.fixture
def target(spark: SparkSession) -> Target:
    return open_target(spark)
