"""Shared fixtures: one local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["src_orders", "tgt_orders", "src_customers", "obj_catalog", "col_catalog", "key_constraints",
          "index_columns", "code_lines", "deployed_code", "column_mappings", "load_state", "src_rows", "tgt_rows"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from shipshape.session import build_session

    scratch = tempfile.mkdtemp(prefix="shipshape-tests-")
    session = build_session("local[4]", "shipshape-tests", {
        "spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false", "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "odd") \
        if not os.path.isdir(data_dir("odd")) else data_dir("odd")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """One comparable form for values coming from Spark or DuckDB."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}") if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(f"{v:.12g}") if abs(v) >= 2 ** 53 else v
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def as_multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))
