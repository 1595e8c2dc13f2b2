from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_extract
from tests.support import EXTRACT_CLOCK, FEED_END_CLOCK, settings
from wardflow.functions.time import DEFAULT_CLOCKS
from wardflow.operators.ordering import SLICE_ROWS
from wardflow.session import build_session
from wardflow.sources.partitioning import MAX_PARTITIONS, PARTITION_DAYS, PARTITION_IDS
from wardflow.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def clocks_of_the_extract(monkeypatch):
    monkeypatch.setattr(DEFAULT_CLOCKS, "now", EXTRACT_CLOCK)
    monkeypatch.setattr(DEFAULT_CLOCKS, "after_feed", FEED_END_CLOCK)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a realistic extract with a few thousand patients."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small extract with many nulls, ties, duplicates and hot keys, and return its path."""
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force cluster-scale plans on tiny tables: no auto-broadcast, multiple partitions, skew joins."""
    monkeypatch.setattr("wardflow.operators.tiling._TILE_ROWS", 4)
    conf_overrides = {
        SLICE_ROWS: "3",
        PARTITION_IDS: "16",
        PARTITION_DAYS: "8",
        MAX_PARTITIONS: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, conf_overrides):
        yield
