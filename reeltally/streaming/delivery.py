"""Message delivery jobs: console output, fan-out, deduplication and late-data routing."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import poll_date, seconds_between
from reeltally.operators.messages import decode_messages, decode_snapshots
from reeltally.operators.ordered import greatest_before, with_running
from reeltally.operators.pruning import (
    collect_distinct_dates,
    is_in_dates,
    prefilter_for_join,
)
from reeltally.operators.rows import first_per_key
from reeltally.schemas import SNAPSHOT, SNAPSHOT_COLUMNS
from reeltally.scratch import cached, materialize, new_scratch_path
from reeltally.sources.console import PREVIEW_ROWS, show_batch
from reeltally.sources.row_writers import RowWriter
from reeltally.sources.stores import BatchTable, VersionedTable
from reeltally.sources.topics import Topic
from reeltally.streaming.job import DEFAULT_TIME_LIMIT, StreamJob, catch_up


class LiveTail(StreamJob):
    """Prints the first decoded rows of each batch untruncated, optionally saving a full transcript.

    Spark's console sink is not used because it collects an entire batch to print a few rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        console_rows: int = PREVIEW_ROWS,
        keep_transcript: bool = False,
    ):
        super().__init__(spark, folder)
        self._console_rows = console_rows
        self._keep_transcript = keep_transcript
        self._transcript = BatchTable(spark, f"{folder}/transcript", SNAPSHOT)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return decode_snapshots(messages_df).writeStream.foreachBatch(self._on_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as snapshots_df:
            show_batch(snapshots_df, batch_id, self._console_rows)
            if self._keep_transcript:
                self._transcript.append(snapshots_df, batch_id)

    def result(self) -> DataFrame:
        """Read the transcript."""
        return self._transcript.read().drop("batch_id")


def tail(
    spark: SparkSession,
    topic: Topic,
    time_limit: float = DEFAULT_TIME_LIMIT,
    console_rows: int = PREVIEW_ROWS,
    keep_transcript: bool = False,
    during: Callable[[], None] | None = None,
) -> DataFrame:
    """Stream the topic to the console from its latest offset and return the transcript, if any.

    Stops after ``time_limit`` seconds. ``during`` is an optional producer to run concurrently. If
    given, the stream stops early, once the producer has returned and its messages have been shown.
    """
    job = LiveTail(
        spark, new_scratch_path(spark, "tail"), console_rows, keep_transcript
    )
    query = job.start(topic.stream(from_latest=True), follow=True)
    with ThreadPoolExecutor(max_workers=1) as pool:
        finish_future = pool.submit(job.finish, query, time_limit)
        try:
            if during:
                during()
                with suppress(StreamingQueryException):
                    catch_up(query)
                query.stop()
            finish_future.result()
        finally:
            query.stop()
    return job.result()


class FanOut(StreamJob):
    """Decodes the topic once and sends every row to a table and to the ``write_rows`` callback.

    Table writes are exactly-once. An error in ``write_rows`` fails the batch, so delivery to the
    callback is at-least-once.
    """

    def __init__(self, spark: SparkSession, folder: str, write_rows: RowWriter):
        super().__init__(spark, folder)
        self._write_rows = write_rows
        self._table = BatchTable(spark, f"{folder}/table", SNAPSHOT)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return decode_snapshots(messages_df).writeStream.foreachBatch(self._on_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as snapshots_df:
            self._table.append(snapshots_df, batch_id)
            snapshots_df.foreachPartition(self._write_rows)

    def result(self) -> DataFrame:
        return self._table.read().drop("batch_id")


class MessageDeduplicator(StreamJob):
    """Emits each distinct message once, dropping duplicates no matter how late they arrive.

    Messages are compared by the SHA-256 of their payload, which is stored with the output.
    Duplicates share a poll date, so a batch is only checked against its own date partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SNAPSHOT}, digest binary, poll_date date"
        self._passed = BatchTable(
            spark, f"{folder}/passed", schema, partition_by=["poll_date"]
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
        decoded_df = decode_messages(messages_df).dropna(subset=["video_id"])
        snapshots_df = decoded_df.select(*SNAPSHOT_COLUMNS, digest, poll_date())
        return snapshots_df.writeStream.foreachBatch(self._on_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as snapshots_df:
            dates = collect_distinct_dates(snapshots_df, "poll_date")
            history_df = self._passed.read().filter(is_in_dates("poll_date", dates))
            seen_df = prefilter_for_join(history_df, snapshots_df, ["digest"])
            deduplicated_df = first_per_key(snapshots_df, ["digest"], ["msg_offset"])
            self._passed.append(
                deduplicated_df.join(seen_df, "digest", "left_anti"), batch_id
            )

    def result(self) -> DataFrame:
        return self._passed.read().select(*SNAPSHOT_COLUMNS)


class LateMessageRouter(StreamJob):
    """Routes messages polled more than ``tolerance_seconds`` before the frontier to a late table.

    A message's ``frontier`` is the event-time high-water mark: the latest poll time at any lower
    offset. Spark's watermark only advances between batches, so the frontier is computed per row and
    persisted across batches.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance_seconds: int = 3600):
        super().__init__(spark, folder)
        self._tolerance_seconds = tolerance_seconds
        schema = f"{SNAPSHOT}, frontier timestamp_ntz, seconds_behind bigint"
        self._late = BatchTable(spark, f"{folder}/late", schema)
        self._timely = BatchTable(spark, f"{folder}/timely", SNAPSHOT)
        self._frontier = VersionedTable(
            spark, f"{folder}/frontier", "observed_at timestamp_ntz"
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        snapshots_df = decode_snapshots(messages_df).dropna(subset=["observed_at"])
        return snapshots_df.writeStream.foreachBatch(self._on_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        observed_at = F.col("observed_at")
        previous_frontier_df = self._frontier.read(before=batch_id)
        is_late = F.coalesce(
            F.col("seconds_behind") > self._tolerance_seconds, F.lit(False)
        )
        with cached(batch_df) as snapshots_df:
            lateness_df = materialize(
                with_running(
                    snapshots_df,
                    [],
                    ["msg_offset"],
                    frontier=greatest_before(observed_at),
                )
                .withColumn(
                    "frontier", F.greatest("frontier", previous_frontier_df.scalar())
                )
                .withColumn(
                    "seconds_behind", seconds_between(observed_at, F.col("frontier"))
                )
            )
            self._late.append(lateness_df.filter(is_late), batch_id)
            self._timely.append(
                lateness_df.filter(~is_late).select(*SNAPSHOT_COLUMNS), batch_id
            )
            event_times_df = snapshots_df.select(observed_at).unionByName(
                previous_frontier_df
            )
            self._frontier.replace(
                event_times_df.agg(F.max(observed_at).alias("observed_at")), batch_id
            )

    def result(self) -> DataFrame:
        """Read the late messages."""
        late_df = self._late.read()
        return late_df.select(
            "msg_offset", "video_id", "observed_at", "frontier", "seconds_behind"
        )

    def timely(self) -> DataFrame:
        """Read the on-time messages."""
        return self._timely.read().drop("batch_id")
