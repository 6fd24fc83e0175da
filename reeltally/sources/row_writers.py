"""Row writers: callables that run on executors and write the rows of one partition."""

import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle
from pyspark.sql import Row

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RowWriter = Callable[[Iterator[Row]], None]

_ROWS_PER_FILE = 200_000

_SNAPSHOT_ARROW_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "video_id": pa.string(),
        "title": pa.string(),
        "views": pa.int64(),
        "comments": pa.int64(),
        "likes": pa.int64(),
        "observed_at": pa.timestamp("us"),
    }
)


def make_row_writer(write_row: Callable[[Row], None]) -> RowWriter:
    """Wrap a per-row function as a partition-level ``RowWriter``."""

    def write_partition(rows: Iterator[Row]) -> None:
        for row in rows:
            write_row(row)

    return write_partition


@dataclass(frozen=True)
class SnapshotRecorder:
    """A row writer that saves snapshots as Parquet files in a shared directory."""

    folder: str

    def __call__(self, rows: Iterator[Row]) -> None:
        file_system, output_dir = fs.FileSystem.from_uri(self.folder)
        while chunk := list(islice(rows, _ROWS_PER_FILE)):
            table = pa.table(list(zip(*chunk)), schema=_SNAPSHOT_ARROW_SCHEMA)
            file_name = f"{uuid.uuid4().hex}.parquet"
            file_system.create_dir(output_dir)
            # Readers skip hidden files, so a failed task never exposes a partial write.
            parquet.write_table(
                table, f"{output_dir}/.{file_name}", filesystem=file_system
            )
            file_system.move(f"{output_dir}/.{file_name}", f"{output_dir}/{file_name}")
