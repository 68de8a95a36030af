"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from innsight.session import build_session
from innsight.sources.schemas import TABLE_NAMES
from innsight.sources.tables import table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "innsight-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="innsight-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return scale_dir("0.01")


def duck_over(folder: str):
    """A DuckDB connection with one view per source table of ``folder``."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_over(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_at():
    """DuckDB connections per scale factor, opened on first use."""
    opened: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(sf: str):
        if sf not in opened:
            opened[sf] = duck_over(scale_dir(sf))
        return opened[sf]

    yield get
    for con in opened.values():
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 4):.4f}"))
        else:
            out.append((0, str(v)))
    return out


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when both row lists agree up to order and float tolerance, else a description."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if va is None or ve is None:
                if va is not ve and not (va is None and ve is None):
                    return f"{ra} != {re_}"
            elif isinstance(va, float) or isinstance(ve, float):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_):
                    return f"{ra} != {re_}"
            elif va != ve:
                return f"{ra} != {re_}"
    return None


def assert_matches_sql(df, duck_con, sql: str, min_rows: int = 1):
    """The DataFrame equals the SQL result: same columns, same rows."""
    res = duck_con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert len(expected) >= min_rows, "the reference returned too few rows to be a meaningful check"
    problem = same_rows(actual, expected)
    assert problem is None, problem
