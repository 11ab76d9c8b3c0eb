"""Shared fixtures: one local Spark session, the sample data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("tonnage-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        work = tempfile.mkdtemp(prefix="tonnage-tests-")
        session.conf.set("spark.checkpoint.dir", work)
        session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh folder for one test's outputs."""
    return str(tmp_path)
