"""Folders of binary files written directly by tasks, on any file system that Arrow supports.

Writes are atomic and file names are content-addressed, so task retries are idempotent. Tasks return
file metadata rows, which Spark commits as the folder's index. Readers rely only on the index, so
they never see orphaned files from a lost executor.
"""

import hashlib
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.folders import full_path, make_folder


@dataclass(frozen=True)
class BinaryFolder:
    """Reads and writes files under ``uri`` from within a task."""

    uri: str

    def write(self, stem: str, suffix: str, content: bytes) -> str:
        """Write a file and return its name."""
        file_system, folder = self._locate()
        name = f"{stem}-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
        temp_path = f"{folder}/_pending-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as output:
            output.write(content)
        file_system.move(temp_path, f"{folder}/{name}")
        return name

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, folder = self._locate()
        return file_system.open_input_file(f"{folder}/{name}")

    def _locate(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.uri), safe="/:@")
        )


def binary_folder(spark: SparkSession, path: str) -> BinaryFolder:
    """Resolve ``path`` as Spark would, for use on executors."""
    return BinaryFolder(full_path(spark, path))


def commit_index(index_df: DataFrame, path: str) -> None:
    """Evaluate ``index_df`` and write it as the folder's index, which must not already exist."""
    make_folder(index_df.sparkSession, path)
    index_df.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the index written by :func:`commit_index`."""
    return spark.read.schema(schema).parquet(f"{path}/index")
