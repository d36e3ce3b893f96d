from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pharmacdm-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pharmacdm-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small 'odd' copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir(spark) -> str:
    from pharmacdm.session import new_workspace

    return new_workspace(spark, "test")
