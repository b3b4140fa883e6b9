"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read the landed tables are skipped when it is unset.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[4]").appName("slotwise-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slotwise-test-ckpt-"))
    yield session


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="slotwise-test-")
