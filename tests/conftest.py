"""Shared fixtures: one local Spark session, the test-data folder and DuckDB comparison helpers."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("raw_orders", "raw_customers", "raw_products", "raw_stores", "wh_customer", "wh_product", "wh_sales")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("starfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starfold-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=sort_key)


def assert_same_as_sql(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert list(df.columns) == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
