"""Shared fixtures: one local Spark session, DuckDB views over the same Parquet tables."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("hospital_costs", "hospital_quality", "community_vulnerability", "drg_codes", "state_codes", "zip_counties")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carescope-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("carescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, sf_dir):
    from carescope.sources.tables import StudyTables

    return StudyTables(spark, sf_dir)


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, name + '.parquet')}')")
    return con


def normalize(value):
    """Comparable form of a cell: decimals and floats as rounded floats, timestamps naive UTC."""
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def spark_rows(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(df, con, sql, ordered: bool = False, allow_empty: bool = False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not allow_empty:
        assert want, "the oracle returned no rows"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
