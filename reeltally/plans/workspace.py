"""Temporary tables and topics in the shared scratch folder, isolated for each plan run."""

import uuid

from pyspark.sql import SparkSession

from reeltally.jobs.maintenance import load_table
from reeltally.scratch import new_scratch_path
from reeltally.sources.catalog import WarehouseTable
from reeltally.sources.dated_folders import DatePartitionedFolder
from reeltally.sources.folders import make_folder
from reeltally.sources.keyed_tables import FolderTable
from reeltally.sources.tables import read_table
from reeltally.sources.topics import FolderTopic


def copy_keyed_table(
    spark: SparkSession, data_dir: str, by_date: bool = False
) -> FolderTable:
    """Create a writable copy of the keyed table. Set ``by_date`` to export individual dates."""
    table = FolderTable(spark, new_scratch_path(spark, "videos"), by_date)
    load_table(read_table(spark, data_dir, "stored_videos"), table)
    return table


def create_scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic."""
    path = f"{new_scratch_path(spark, 'topic')}/video_counters"
    make_folder(spark, path)
    return FolderTopic(spark, path)


def create_scratch_warehouse(
    spark: SparkSession, **layout_options: str
) -> WarehouseTable:
    """Return a handle to a warehouse table in a uniquely named database.

    ``layout_options`` are passed to its ``DatePartitionedFolder``.
    """
    base_path = new_scratch_path(spark, "warehouse")
    data_folder = DatePartitionedFolder(spark, f"{base_path}/files", **layout_options)
    return WarehouseTable(
        data_folder, f"videos_{uuid.uuid4().hex}", database_path=f"{base_path}/database"
    )
