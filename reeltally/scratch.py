"""Scratch storage for intermediate results, in a directory shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="reeltally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def save_step(rows: DataFrame) -> DataFrame:
    """Write one step of an iterative algorithm to the shared directory and read it back.

    A checkpoint inherits the size estimate of its source plan. Each self-join squares that
    estimate, so after about twenty iterations planning would take longer than execution. Reading
    from files resets the estimate to the actual size.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Saves successive steps like :func:`save_step`, deleting each once the next is written."""

    def __init__(self):
        self._latest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Save the next step and delete the previous one, invalidating its DataFrame."""
        spark = rows.sparkSession
        previous_path, self._latest = self._latest, new_scratch_path(spark, "step")
        saved_df = _write_and_reload(rows, self._latest)
        if previous_path:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(previous_path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        return saved_df


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit.

    Prefer :func:`materialize` after a shuffle: caching prevents small partitions from coalescing.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
