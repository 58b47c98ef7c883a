"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from catchrecon.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="catchrecon-test-ckpt-")
    out = tempfile.mkdtemp(prefix="catchrecon-test-out-")
    session = build_session("local[*]", 8, "catchrecon-tests",
                            extra={"spark.checkpoint.dir": ckpt, "spark.catchrecon.output.dir": out})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def as_multiset(rows, columns):
    """Order-insensitive, float-tolerant view of result rows."""
    out = {}
    for r in rows:
        key = tuple(_norm(r[c]) for c in columns)
        out[key] = out.get(key, 0) + 1
    return out


def duckdb_rows(source_dir: str, sql: str, tables):
    import duckdb
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()], cols
