"""Shared fixtures for the Spark session and test extracts."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from leasemart.operators.hot_keys import HOT_KEY_SETTING
from leasemart.session import build_session
from tests.extracts import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session that uses a time zone with DST and treats keys with three or more rows as hot."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            HOT_KEY_SETTING: "2",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes an extract from row lists keyed by table name and returns its directory."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("an extract"), tables)


@pytest.fixture(scope="session")
def empty_dir(extract: Callable[..., str]) -> str:
    """Return the directory of an extract whose tables are all empty."""
    return extract()
