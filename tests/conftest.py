"""Shared fixtures: a local Spark session, the extract folders and DuckDB views over them.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 extracts
(and the small ``odd`` extract with nulls, repeats and dirty keys).
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rowwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Each test session keeps its written tables in a folder of its own.
    session.conf.set("rowwatch.lake.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's written files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, so result order never matters."""
    out = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows]
    return sorted(out, key=repr)
