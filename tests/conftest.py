"""Shared fixtures: one local Spark session, the test-data folders, a DuckDB
connection over the raw tables and a row comparison with a float tolerance."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session, ensure_checkpoint_dir
from shoplens.sources.tables import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "shoplens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="shoplens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_root(), "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in map(_norm, row))


def assert_rows_match(spark_rows, duck_rows, rel=1e-6, abs_tol=1e-6):
    """Multiset equality of rows, floats compared with a tolerance."""
    left = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)


def compare_with_sql(spark, job, sql: str, folder: str):
    """Run a job and its reference SQL over the same folder and compare all rows."""
    df = job(spark, folder)
    spark_rows = df.collect()
    con = duck_over(folder)
    duck_rel = con.execute(sql)
    duck_cols = [d[0] for d in duck_rel.description]
    duck_rows = duck_rel.fetchall()
    assert df.columns == duck_cols, (df.columns, duck_cols)
    assert_rows_match(spark_rows, duck_rows)
    return spark_rows
