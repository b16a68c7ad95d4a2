"""Shared fixtures: a Spark session and a copy of the sample tables with edge-case rows added."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staywise.session import build_session
from tests import odd_rows
from tests.support import TABLES, write_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def records(samples) -> dict[str, list[dict]]:
    """Return the rows of the smallest sample tables, followed by handwritten edge-case rows."""
    sample_dir = samples / "sf0.001"
    return {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        + odd_rows.ROWS_BY_TABLE[name]
        for name in TABLES
    }


@pytest.fixture(scope="session")
def data_dir(records, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("data")
    for name, rows in records.items():
        write_table(tmp_dir / f"{name}.parquet", name, rows)
    return str(tmp_dir)
