"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from permitflow.session import DEFAULT_CONF

TABLES = ["applications", "application_histories", "vouchers", "owners", "arms_licences", "arms_mirror",
          "driving_licences", "driving_mirror", "licences", "districts", "statuses", "services"]


def data_root(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("permitflow-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="permitflow-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="permitflow-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
