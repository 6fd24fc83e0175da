"""Directory utilities and idempotent Parquet writes for any Hadoop file system.

Like Spark's streaming checkpoints, :func:`write_once` relies on atomic renames.
"""

import posixpath
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import default_settings

ROWS_PER_FILE = 2_000_000

# File creation is slow regardless of row count, so avoid coalescing all small partitions into a
# single task.
_SMALL_FILE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_SMALL_FILE_BYTES = 2**19
_ROW_GROUP_BYTES = 2**27


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def full_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = map(posixpath.basename, listing.splitlines())
    return sorted(
        (name for name in names if not name.startswith(("_", "."))),
        key=_part_file_sort_key,
    )


def _part_file_sort_key(name: str) -> str:
    """Return a key that sorts part files numerically, even beyond Spark's five-digit padding."""
    return re.sub("(?<=^part-)[0-9]+", lambda match: match[0].zfill(10), name)


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    file_system, target_path = _locate(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} exists; is another writer running?")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def set_sequential_mtimes(
    spark: SparkSession, path: str, previous_dir: str | None
) -> None:
    """Assign increasing mtimes in file name order, all later than those in ``previous_dir``.

    The file stream source orders files by modification time, so this makes it follow name order.
    """
    file_system, _ = _locate(spark, path)
    start_ms = time.time_ns() // 10**6
    for name in list_folder(spark, previous_dir)[-1:] if previous_dir else []:
        latest_status = file_system.getFileStatus(
            _locate(spark, f"{previous_dir}/{name}")[1]
        )
        start_ms = max(start_ms, latest_status.getModificationTime() + 1)
    for mtime_ms, name in enumerate(list_folder(spark, path), start_ms):
        file_system.setTimes(_locate(spark, f"{path}/{name}")[1], mtime_ms, -1)


@contextmanager
def pending_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``path`` on success or deleted on failure."""
    staging_dir = f"{posixpath.dirname(path)}/_pending-{uuid.uuid4().hex}"
    try:
        yield staging_dir
        rename_folder(spark, staging_dir, path)
    except Exception:
        file_system, hadoop_path = _locate(spark, staging_dir)
        file_system.delete(hadoop_path, True)
        raise


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def repartition_single_file(rows: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Repartition the ``rows`` read from ``path`` if a single task would otherwise parse them all.

    This applies to a single Parquet file small enough to fit in one row group. Directories, larger
    files and very small files are not repartitioned.
    """
    spark = rows.sparkSession
    file_system, hadoop_path = _locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile() and _SMALL_FILE_BYTES < status.getLen() <= _ROW_GROUP_BYTES:
        return rows.repartition(spark.sparkContext.defaultParallelism, *by)
    return rows


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT CAST(NULL AS struct<{schema}>) AS row WHERE false"
    ).select("row.*")


def write_partitioned_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "append",
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write files with a capped row count. ``overwrite`` uses dynamic partition overwrite.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    """
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = output_df.write.format(file_format).partitionBy(*partition_by).mode(mode)
    with default_settings(
        rows.sparkSession, _SMALL_FILE_SETTINGS if partition_by else {}
    ):
        writer.save(
            path,
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=ROWS_PER_FILE,
            **options,
        )


def append_missing(
    rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append rows whose ``keys`` are not yet in ``path``. ``rows`` must be unique on ``keys``."""
    spark = rows.sparkSession
    if list_folder(spark, path):
        existing_df = spark.read.schema(rows.schema).parquet(path)
        rows = rows.join(existing_df, list(keys), "left_anti").select(*rows.columns)
    write_partitioned_files(rows, path, partition_by)


def write_once(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write a directory atomically. Do nothing if it already exists."""
    spark = rows.sparkSession
    if exists(spark, path):
        return
    with pending_folder(spark, path) as staging_dir:
        write_partitioned_files(
            rows, staging_dir, partition_by, file_format=file_format
        )
