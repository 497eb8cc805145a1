"""Shared fixtures: one local Spark session and the registry test tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from navbook.session import build_session
from navbook.sources.files import Registry
from navbook.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[4]", 4, app_name="navbook-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def make_registry(spark: SparkSession, **tables: list[tuple]) -> Registry:
    """A registry built from small inline rows; tables not given are empty."""
    frames = {
        name: spark.createDataFrame(tables.get(name, []), schema)
        for name, schema in SCHEMAS.items()
    }
    return Registry.from_frames(frames)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
