import os
import sys

import pytest
from pyspark.sql import SparkSession

TABLES_ROOT = os.environ["TEST_DATA_DIR"]

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("thermocast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(TABLES_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(TABLES_ROOT, "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
