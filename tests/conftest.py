"""Shared fixtures: one local Spark session and the test lake folders.

The folder holding the lakes ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("carelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def lake_small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def lake_mid():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def lake_odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(params=["sf0.001", "odd"])
def lake(request):
    return os.path.join(data_dir(), request.param)
