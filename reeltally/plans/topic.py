"""Batch plans over the topic's retained messages."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import topic as jobs
from reeltally.jobs.summaries import StoredKeyFilter
from reeltally.operators.messages import (
    REJECTED_MESSAGE_SCHEMA,
    decode_messages,
    decode_snapshots,
)
from reeltally.plans.workspace import create_scratch_topic
from reeltally.reports import topic as reports
from reeltally.schemas import SNAPSHOT_COLUMNS, VIDEO_COLUMNS
from reeltally.scratch import new_scratch_path
from reeltally.sources.folders import read_folder
from reeltally.sources.tables import read_table, get_table_path
from reeltally.sources.topics import FolderTopic


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per topic offset.

    A payload that is not a JSON object has ``is_object`` false and null fields. An invalid field
    becomes null without affecting the others.
    """
    return jobs.replay_topic(
        FolderTopic(spark, get_table_path(data_dir, "topic_messages"))
    )


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the poll archive to a new topic and return that topic's decoded messages.

    This restores history lost to topic retention. ``date_text`` is the raw timestamp string in the
    message.
    """
    topic = create_scratch_topic(spark)
    jobs.republish_snapshots(
        read_table(spark, data_dir, "video_snapshots"), topic, "archive"
    )
    return decode_messages(topic.read()).select(*VIDEO_COLUMNS, "date_text")


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid snapshots and quarantined messages, and return the latter.

    A message is rejected only if it has no video id. Its raw payload is kept for debugging.
    """
    output_dir = new_scratch_path(spark, "messages")
    messages = read_table(spark, data_dir, "topic_messages")
    jobs.route_messages(messages, f"{output_dir}/accepted", f"{output_dir}/quarantine")
    return read_folder(spark, f"{output_dir}/quarantine", REJECTED_MESSAGE_SCHEMA)


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of the poll archive, partitioned by poll date, and return it.

    The offset is the merge key, so messages that are already archived are not added again.
    """
    archive_path = new_scratch_path(spark, "archive")
    jobs.archive_snapshots(read_table(spark, data_dir, "video_snapshots"), archive_path)
    jobs.archive_messages(read_table(spark, data_dir, "topic_messages"), archive_path)
    return jobs.read_archive(spark, archive_path).select(*SNAPSHOT_COLUMNS)


def message_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's data quality metrics by send date.

    A message is counted under every check it fails. It is ``resent`` if an identical payload exists
    at a lower offset.
    """
    return reports.summarize_daily_quality(
        read_table(spark, data_dir, "topic_messages")
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each combination of top-level field name and JSON type in the topic.

    A row that is not ``expected`` indicates producer schema drift; its offsets show when it occurred.
    """
    return reports.profile_message_fields(read_table(spark, data_dir, "topic_messages"))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily p50, p95 and p99 lag from poll time to send time, in seconds.

    The percentiles are approximated with a sketch; the count and the maximum are exact.
    """
    return reports.estimate_delivery_lag(read_table(spark, data_dir, "topic_messages"))


def approx_known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every video in the topic against a Bloom filter of the stored ids.

    If ``maybe_stored`` is false, the video is definitely new and the table lookup can be skipped.
    """
    key_filter = StoredKeyFilter(spark, new_scratch_path(spark, "key-filter"))
    key_filter.rebuild(read_table(spark, data_dir, "stored_videos"))
    return key_filter.screen(
        decode_snapshots(read_table(spark, data_dir, "topic_messages"))
    )
