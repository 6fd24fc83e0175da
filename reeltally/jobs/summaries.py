"""Precomputed summary tables that serve queries without scanning the large source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.times import explode_periods, poll_date, week_start
from reeltally.operators.key_filter import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from reeltally.operators.sketches import build_distinct_sketches
from reeltally.operators.snapshots import get_daily_closes, filter_valid_polls
from reeltally.schemas import COUNTERS
from reeltally.sources.dated_folders import DatePartitionedFolder
from reeltally.sources.stores import VersionedTable


def write_daily_closes(snapshots: DataFrame, output_path: str) -> DataFrame:
    """Write each video's last counters per day, partitioned by ``poll_date``; return the table.

    Only partitions for the dates in ``snapshots`` are overwritten, so the job can run incrementally
    on the days that changed.
    """
    columns = ["title", *COUNTERS, "observed_at"]
    closes_df = get_daily_closes(
        snapshots, columns, polls=F.count_distinct("msg_offset")
    )
    target = DatePartitionedFolder(
        closes_df.sparkSession,
        output_path,
        "parquet",
        closes_df.schema.toDDL(),
        "poll_date",
    )
    target.write(closes_df)
    return target.read().select(*closes_df.columns)


@dataclass(frozen=True)
class PolledVideoSketches:
    """Mergeable HyperLogLog sketches of polled video ids, one per day."""

    spark: SparkSession
    path: str

    def update(self, snapshots: DataFrame) -> None:
        """Upsert a sketch for each day in ``snapshots``, which must contain complete days."""
        polls_df = filter_valid_polls(snapshots).select(poll_date(), "video_id")
        self._table().upsert(
            build_distinct_sketches(polls_df, ["poll_date"], "video_id")
        )

    def estimates(self) -> DataFrame:
        """Count polls and estimate distinct videos per day, per week and overall."""
        day = F.col("poll_date")
        approx_video_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        return (
            self._table()
            .read()
            .select("rows", "sketch", explode_periods(day=day, week=week_start(day)))
            .groupBy("grain", "period_start")
            .agg(F.sum("rows").alias("polls"), approx_video_count.alias("videos"))
        )

    def _table(self) -> VersionedTable:
        schema = "poll_date date, rows bigint, sketch binary"
        return VersionedTable(self.spark, self.path, schema, keys=["poll_date"])


@dataclass(frozen=True)
class StoredKeyFilter:
    """Bloom filter of stored video ids, used to skip table lookups for definitely new videos."""

    spark: SparkSession
    path: str

    def rebuild(self, stored_df: DataFrame) -> None:
        """Rebuild the Bloom filter from all ids in the keyed table."""
        self._table().replace(build_bloom_filter(stored_df, "video_id"))

    def screen(self, snapshots: DataFrame) -> DataFrame:
        """Count ``messages`` per video and set ``maybe_stored`` using only the Bloom filter."""
        by_video = snapshots.dropna(subset=["video_id"]).groupBy("video_id")
        counts_df = by_video.agg(F.count("*").alias("messages"))
        return probe_bloom_filter(
            counts_df, "video_id", self._table().read(), "maybe_stored"
        )

    def _table(self) -> VersionedTable:
        # Use ORC: for a small table, a Parquet footer alone would be larger than the filter.
        return VersionedTable(
            self.spark, self.path, BLOOM_FILTER_SCHEMA, file_format="orc"
        )
