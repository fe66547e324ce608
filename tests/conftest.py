"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import TABLES, make_dirty_table
from voltscout.operators.states import build_default_aliases
from voltscout.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def aliases(spark):
    return build_default_aliases(spark)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span many partitions, as large ones would."""
    yield from _with_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )


@pytest.fixture
def without_auto_broadcast(spark):
    """Disable automatic broadcast joins so joins are planned as if every table were large."""
    yield from _with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def _with_setting(spark, key, value):
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Create a dataset with extra nulls, duplicate rows and skewed keys, shuffled and split across files."""
    dataset_dir = tmp_path_factory.mktemp("rough")
    for name in TABLES:
        table = make_dirty_table(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        (dataset_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], dataset_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Create a dataset in which every table except the state lookup is empty."""
    dataset_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            table if name == "state_aliases" else table[:0],
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)
