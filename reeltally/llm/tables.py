"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.folders import repartition_single_file
from reeltally.sources.tables import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` of every document."""
    path = get_table_path(data_dir, "documents")
    return repartition_single_file(spark.read.parquet(path), path, by=["doc_id"])


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` of every crawled page."""
    path = get_table_path(data_dir, "pages")
    return repartition_single_file(spark.read.parquet(path), path, by=["page_id"])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``item_id`` and ``text`` of the benchmark items to exclude from the training data."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))
