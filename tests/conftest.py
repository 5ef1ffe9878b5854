"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import glob
import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session

    session = build_session("local[4]", 8, "quarry-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-quarry-tests-"))
    yield session
    session.stop()


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows, digits: int = 9):
    """Rows as sortable tuples; floats rounded, arrays as strings."""
    out = []
    for row in rows:
        vals = []
        for v in row:
            if isinstance(v, float) and not math.isnan(v):
                v = round(v, digits)
            elif isinstance(v, (list, tuple, dict)):
                v = str(list(v))
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str, digits: int = 9) -> None:
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want)
    assert got == want
