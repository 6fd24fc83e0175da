"""Replay a recorded log through a streaming job, for backfills and testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.scratch import new_scratch_path
from reeltally.sources.folders import ROWS_PER_FILE, exists
from reeltally.sources.stores import SegmentLog
from reeltally.streaming.job import DEFAULT_TIME_LIMIT, StreamJob


class ReplayFeed:
    """Feeds a recorded log to a stream in consecutive parts, without modifying its rows."""

    def __init__(self, recorded_df: DataFrame, log: SegmentLog, parts: int):
        self.log = log
        self._waiting = new_scratch_path(log.spark, "replay")
        probabilities = [part / parts for part in range(1, parts)]
        bounds = (
            recorded_df.approxQuantile(log.position, probabilities, 0.01)
            if probabilities
            else []
        )
        above_bound_flags = (
            (F.col(log.position) > int(bound)).cast("int") for bound in bounds
        )
        shuffle_partitions = int(log.spark.conf.get("spark.sql.shuffle.partitions"))
        files_per_part = min(
            shuffle_partitions, log.spark.sparkContext.defaultParallelism
        )
        repartitioned_df = recorded_df.repartitionByRange(
            parts * files_per_part, log.position
        )
        with_part_df = repartitioned_df.withColumn(
            "part", sum(above_bound_flags, F.lit(0))
        )
        writer = with_part_df.sortWithinPartitions(
            "part", log.position
        ).write.partitionBy("part")
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(self._waiting)

    def release(self, part: int) -> None:
        """Append one part to the log. Parts must be released in order."""
        staging_path = f"{self._waiting}/part={part}"
        if exists(self.log.spark, staging_path):
            self.log.adopt(staging_path, f"part-{part}")


def replay(
    job: StreamJob,
    *recorded_dfs: DataFrame,
    position: str,
    parts: int = 2,
    time_limit: float = DEFAULT_TIME_LIMIT,
) -> DataFrame:
    """Stream each recorded log through ``job`` in ``position`` order and return the job's result.

    Each log is split into ``parts`` of roughly equal size. As in a scheduled run, the job stops
    after each part and whenever it reaches the time limit, then resumes from its checkpoint.
    """
    feeds = []
    for df in recorded_dfs:
        path = new_scratch_path(job.spark, "log")
        feeds.append(
            ReplayFeed(
                df, SegmentLog(job.spark, path, df.schema.toDDL(), position), parts
            )
        )
    for part in range(parts):
        for feed in feeds:
            feed.release(part)
        is_drained = False
        while not is_drained:
            is_drained = job.run(
                *(feed.log.stream() for feed in feeds), time_limit=time_limit
            )
    return job.result()
