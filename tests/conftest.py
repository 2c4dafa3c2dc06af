"""Shared fixtures: one local Spark session, the test tables, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["locations", "place_requests", "forecast_raw", "forecast_docs", "forecast_rows", "weather_daily", "etl_run_log", "place_seeds"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meteolake-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("meteolake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.log.level", "ERROR")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="meteolake-run-")


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def read_table(spark, folder: str, name: str):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_canon(v) for v in value))
    if isinstance(value, dict):
        return ("list", tuple(_canon(v) for v in value.values()))
    if hasattr(value, "asDict"):
        return ("list", tuple(_canon(v) for v in value))
    if hasattr(value, "isoformat"):
        return ("time", value.isoformat())
    return ("str", str(value))


def canonical_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, oracle_rows):
    got, want = canonical_rows(spark_rows), canonical_rows(oracle_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
