"""Base class and helpers for streaming jobs: checkpointing, output and time-limited runs."""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltally.session import default_settings

DEFAULT_TIME_LIMIT = 1000.0

# Keep unbounded state on disk, and use changelog checkpointing to upload only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_IDLE_STATUS_MESSAGE = "Waiting for data to arrive"

# The grace period for a query to terminate after its last batch, and how often to poll a query
# that has exceeded its time limit.
_STOP_TIMEOUT_SECONDS = 5.0
_POLL_INTERVAL_SECONDS = 0.05


class TimeLimitReached(Exception):
    """Raised to stop a query before it writes a batch, leaving that batch to the next run."""


def catch_up(query: StreamingQuery) -> None:
    """Wait until a running query has processed everything that arrived before this call."""
    # The first wait can return early if an in-flight trigger checked for data before this call.
    query.processAllAvailable()
    query.processAllAvailable()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables together under ``folder``.

    Tables written by batch ID are tied to the checkpoint that assigned those IDs. To restart from
    scratch, use a new folder.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._is_out_of_time = self._has_written = self._has_declined = False

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output so far."""

    def start(self, *streams: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start or resume the query. Unless ``follow`` is set, it ends once input is drained."""
        self._is_out_of_time = self._has_written = self._has_declined = False
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with default_settings(self.spark, self.settings):
            return (writer if follow else writer.trigger(availableNow=True)).start()

    def run(
        self, *streams: DataFrame, follow: bool = False, time_limit: float | None = None
    ) -> bool:
        """Start the job and wait for at least one batch; see :meth:`finish`."""
        return self.finish(self.start(*streams, follow=follow), time_limit)

    def finish(self, query: StreamingQuery, time_limit: float | None) -> bool:
        """Wait for the query to terminate or time out, and return whether its input is drained.

        The job only stops between batches, so it makes progress even if the limit is shorter than a
        batch. Query failures are propagated, and the query is always stopped.
        """
        try:
            if query.awaitTermination(time_limit) is not False:
                return True
            self._is_out_of_time = True
            return _await_end_of_batch(query)
        except StreamingQueryException:
            if not self._has_declined:
                raise
            return False
        finally:
            query.stop()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enforce the time limit in ``foreachBatch``, then call the subclass's ``_write_batch``."""
        if self._is_out_of_time and self._has_written:
            self._has_declined = True
            raise TimeLimitReached(f"Batch {batch_id} is left to the next run.")
        self._write_batch(batch_df, batch_id)
        self._has_written = True


def _await_end_of_batch(query: StreamingQuery) -> bool:
    """Wait for any in-flight batch to commit, and return whether the input is drained."""
    last_batch_timestamp = _get_latest_batch_timestamp(query)
    deadline = math.inf
    while time.monotonic() < deadline:
        if (
            query.awaitTermination(_POLL_INTERVAL_SECONDS)
            or query.status["message"] == _IDLE_STATUS_MESSAGE
        ):
            return True
        if _get_latest_batch_timestamp(query) != last_batch_timestamp:
            deadline = min(deadline, time.monotonic() + _STOP_TIMEOUT_SECONDS)
    return False


def _get_latest_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress and progress["timestamp"]
