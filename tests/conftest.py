import os

import pytest

from reeltally.operators.skew import SPLIT_ROWS_SETTING
from reeltally.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession, in a time zone with daylight saving to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "reeltally-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of edge-case tables with many ties, nulls, duplicates and malformed records."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def small_splits(spark):
    """Lower the split threshold so that small inputs exercise the hot-key code paths."""
    spark.conf.set(SPLIT_ROWS_SETTING, "3")
    yield
    spark.conf.unset(SPLIT_ROWS_SETTING)
