import pytest

from reeltally.llm.frames import BROADCAST_BYTES_SETTING
from reeltally.session import default_settings


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that small inputs exercise the large-table join paths."""
    with default_settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir):
    """The ID and text of every sample document."""
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return [tuple(row) for row in documents_df.collect()]
