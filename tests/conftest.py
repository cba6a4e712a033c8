"""Shared fixtures: one local Spark session and DuckDB views over the sf0.01 tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from monthcast.session import build_session

TABLES = ["exec_report", "holiday_calendar", "vertical_targets", "forecast_snapshots", "run_specs"]


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="monthcast-test-"))
    yield session
    session.stop()


SCALES = [s for s in os.environ.get("TEST_SCALES", "sf0.01,odd").split(",") if s]


@pytest.fixture(scope="session", params=SCALES)
def tables_dir(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    yield con
    con.close()
