"""Memory management for Python workers, which share executor memory and outlive their tasks."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from reeltally.session import default_settings


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python by size (4 MB) instead of by row count."""
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def release_unused_memory() -> None:
    """Release unused memory held by this worker's allocators to the OS.

    Arrow's default allocator never releases all of it, so this also switches Arrow to the system
    allocator that NumPy uses.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``batches``, releasing unused memory after each one is processed."""
    for batch in batches:
        yield batch
        release_unused_memory()
