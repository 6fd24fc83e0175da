"""Batch jobs that move data between the topic and the poll archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.times import poll_date
from reeltally.operators.messages import (
    get_accepted_snapshots,
    decode_messages,
    decode_snapshots,
    encode_messages,
    get_rejected_messages,
    validate_messages,
)
from reeltally.schemas import SNAPSHOT, SNAPSHOT_COLUMNS, VIDEO_COLUMNS
from reeltally.scratch import cached
from reeltally.sources.folders import (
    append_missing,
    read_folder,
    write_partitioned_files,
)
from reeltally.sources.topics import Topic


def replay_topic(topic: Topic) -> DataFrame:
    """Decode all retained messages from the earliest offset; malformed messages yield nulls."""
    decoded_df = decode_messages(topic.read())
    return decoded_df.select("msg_offset", "is_object", *VIDEO_COLUMNS, "observed_at")


def republish_snapshots(snapshots: DataFrame, topic: Topic, delivery_id: str) -> None:
    """Republish archived snapshots to a topic, one message per offset that has a video id."""
    polls_df = snapshots.dropna(subset=["video_id"]).distinct()
    topic.publish(encode_messages(polls_df), delivery_id)


def route_messages(messages: DataFrame, accepted_dir: str, quarantine: str) -> None:
    """Write messages that have a video id as snapshots and quarantine the rest."""
    with cached(validate_messages(messages)) as validated_df:
        append_missing(
            get_accepted_snapshots(validated_df), accepted_dir, ["msg_offset"]
        )
        append_missing(get_rejected_messages(validated_df), quarantine, ["msg_offset"])


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a snapshot archive partitioned by ``poll_date``."""
    return read_folder(spark, archive_dir, f"{SNAPSHOT}, poll_date date")


def archive_snapshots(snapshots: DataFrame, archive_dir: str) -> None:
    """Deduplicate snapshots and append those whose offsets are not yet archived."""
    deduplicated_df = (
        snapshots.select(*SNAPSHOT_COLUMNS).distinct().select("*", poll_date())
    )
    append_missing(
        deduplicated_df, archive_dir, ["msg_offset"], partition_by=["poll_date"]
    )


def archive_messages(messages: DataFrame, archive_dir: str) -> None:
    """Decode and append messages whose offsets are not yet archived, including malformed ones.

    The anti-join reads the archive only from the topic's earliest offset, skipping older files.
    """
    (min_offset,) = messages.agg(F.min("msg_offset")).first()
    overlap_df = read_archive(messages.sparkSession, archive_dir).filter(
        F.col("msg_offset") >= min_offset
    )
    new_df = decode_snapshots(messages.join(overlap_df, "msg_offset", "left_anti"))
    write_partitioned_files(
        new_df.select("*", poll_date()), archive_dir, partition_by=["poll_date"]
    )
