"""Streaming jobs that process API responses as they are ingested."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.times import interval_seconds
from reeltally.operators.messages import encode_messages
from reeltally.operators.ordered import previous, with_running
from reeltally.operators.pruning import collect_nearby_dates, is_in_dates
from reeltally.operators.responses import (
    PLAYLISTS,
    VIDEOS,
    parse_responses,
    flatten_playlist_items,
    get_unusable_responses,
    flatten_video_items,
)
from reeltally.schemas import VIDEO_RESPONSE
from reeltally.scratch import cached
from reeltally.sources.stores import BatchTable, VersionedTable
from reeltally.sources.topics import Topic
from reeltally.streaming.job import StreamJob


class ResponsesToTopic(StreamJob):
    """Publishes a counter message for every video in every usable video response."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self._topic = topic
        self._publisher = uuid.uuid5(uuid.NAMESPACE_URL, folder).hex
        schema = f"{VIDEO_RESPONSE}, reason string"
        self._quarantine = BatchTable(spark, f"{folder}/quarantine", schema)

    def writer(self, video_responses_df: DataFrame) -> DataStreamWriter:
        return parse_responses(video_responses_df, VIDEOS).writeStream.foreachBatch(
            self._on_batch
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            messages_df = encode_messages(
                flatten_video_items(parsed_df), poll_time="fetched_at"
            )
            self._topic.publish(messages_df, delivery=f"{self._publisher}-{batch_id}")
            self._quarantine.append(get_unusable_responses(parsed_df), batch_id)

    def result(self) -> DataFrame:
        """Read the topic."""
        return self._topic.read()

    def rejected(self) -> DataFrame:
        """Read the quarantined responses."""
        return self._quarantine.read().drop("batch_id")


class EntryLookupJoin(StreamJob):
    """Joins each playlist entry to the first lookup of its video within the next ``wait_seconds``.

    A stream-stream join would match every entry of a frequently listed video with all its lookups.
    This job uses a forward as-of join instead: entries and lookups are unioned into one timeline
    per video and scanned in descending order, so each entry matches only the nearest lookup. A
    batch reprocesses only the date partitions it can affect, and a late-arriving lookup with an
    earlier timestamp replaces the entry's existing match.
    """

    def __init__(self, spark: SparkSession, folder: str, wait_seconds: int = 900):
        super().__init__(spark, folder)
        self._wait_seconds = wait_seconds
        self._timeline = BatchTable(
            spark,
            f"{folder}/timeline",
            "run_date date, video_id string, fetched_at timestamp_ntz, response_id bigint, "
            "item_no int, is_lookup boolean, playlist_id string, views bigint, fetch_date date",
            partition_by=["fetch_date"],
        )
        self._pairs = VersionedTable(
            spark,
            f"{folder}/pairs",
            "response_id bigint, item_no int, playlist_id string, video_id string, "
            "lookup_id bigint, looked_up_at timestamp_ntz, views bigint",
            keys=["response_id", "item_no"],
        )

    def writer(
        self, playlist_responses_df: DataFrame, video_responses_df: DataFrame
    ) -> DataStreamWriter:
        common_columns = [
            "run_date",
            "video_id",
            "fetched_at",
            "response_id",
            "item_no",
        ]
        entries_df = flatten_playlist_items(
            parse_responses(playlist_responses_df, PLAYLISTS)
        ).select(*common_columns, F.lit(False).alias("is_lookup"), "playlist_id")
        lookups_df = flatten_video_items(
            parse_responses(video_responses_df, VIDEOS)
        ).select(*common_columns, F.lit(True).alias("is_lookup"), "views")
        events_df = entries_df.dropna(subset=["video_id"]).unionByName(
            lookups_df, allowMissingColumns=True
        )
        return events_df.writeStream.foreachBatch(self._on_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._timeline.append(
            batch_df.withColumn("fetch_date", F.to_date("fetched_at")), batch_id
        )
        timeline_df = self._timeline.read()
        is_new = F.col("batch_id") == batch_id
        max_wait = interval_seconds(self._wait_seconds)
        affected_dates = collect_nearby_dates(
            timeline_df.filter(is_new), "fetched_at", max_wait
        )
        affected_df = timeline_df.filter(is_in_dates("fetch_date", affected_dates))

        lookup_struct = F.struct(
            F.col("response_id").alias("lookup_id"),
            F.col("fetched_at").alias("looked_up_at"),
            "views",
            is_new.alias("is_new"),
        )
        with_next_lookup_df = with_running(
            affected_df,
            keys=["run_date", "video_id"],
            order=["fetched_at", "is_lookup", "response_id", "item_no"],
            descending=True,
            lookup=previous(F.when(F.col("is_lookup"), lookup_struct)),
        )
        is_within_window = (
            F.col("lookup.looked_up_at") <= F.col("fetched_at") + max_wait
        )
        changed_df = with_next_lookup_df.filter(
            ~F.col("is_lookup") & is_within_window & (is_new | F.col("lookup.is_new"))
        )
        pairs_df = changed_df.select(
            "response_id", "item_no", "playlist_id", "video_id", "lookup.*"
        )
        self._pairs.upsert(pairs_df, batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()
