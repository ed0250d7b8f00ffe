"""Shared fixtures: one local Spark session and the input-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required setting)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridecell-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ridecell-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return os.path.join(data_dir(), "odd")
