"""Plans that replay recorded messages or responses through the streaming jobs.

The input is split into ``parts`` batches, and the job is stopped and resumed between them. Results
are independent of the number of batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.times import poll_date
from reeltally.operators.messages import decode_messages, decode_with_exact_time
from reeltally.plans.workspace import copy_keyed_table, create_scratch_topic
from reeltally.reports.topic import compute_sink_totals
from reeltally.schemas import SNAPSHOT, VIDEO_COLUMNS
from reeltally.scratch import new_scratch_path
from reeltally.sources.folders import read_folder
from reeltally.sources.row_writers import SnapshotRecorder
from reeltally.sources.sql_tables import SqlTable, in_memory_database
from reeltally.sources.tables import read_table
from reeltally.streaming import delivery, ingest, monitors, responses
from reeltally.streaming.job import StreamJob
from reeltally.streaming.replay import ReplayFeed, replay


def _replay_topic(job: StreamJob, data_dir: str, parts: int) -> DataFrame:
    messages = read_table(job.spark, data_dir, "topic_messages")
    return replay(job, messages, position="msg_offset", parts=parts)


def stream_ingest_first_seen(
    spark: SparkSession, data_dir: str, parts: int = 3
) -> DataFrame:
    """Ingest the topic into a copy of the keyed table and return the table.

    Each new video is inserted from its lowest-offset message. Existing rows are never updated.
    """
    table = copy_keyed_table(spark, data_dir)
    job = ingest.FirstSeenIngest(spark, new_scratch_path(spark, "ingest"), table)
    return _replay_topic(job, data_dir, parts)


def stream_quarantine_unstorable(
    spark: SparkSession, data_dir: str, parts: int = 3
) -> DataFrame:
    """Ingest the topic into a SQL table that has 32-bit counters and rejects NUL characters.

    Returns the table's rows as ``stored``, and each quarantined message as ``no_id``, ``bad_text``
    or ``out_of_range``. Each video is inserted from its first message that meets these constraints.
    """
    table = SqlTable(spark, in_memory_database(spark), "videos", takes_nul=False)
    table.create(counter_type="INTEGER")
    job = ingest.FirstSeenIngest(
        spark, new_scratch_path(spark, "ingest"), table, console_rows=0
    )
    stored_videos = _replay_topic(job, data_dir, parts).withColumn(
        "outcome", F.lit("stored")
    )
    outcome = F.when(F.col("video_id").isNull(), "no_id").otherwise(F.col("reason"))
    rejected_messages = decode_messages(job.rejected().drop("is_object")).select(
        outcome.alias("outcome"),
        "msg_offset",
        *VIDEO_COLUMNS,
        poll_date().alias("updated_at")
    )
    return rejected_messages.unionByName(stored_videos, allowMissingColumns=True)


def stream_archive_restart(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Write the stream to an archive partitioned by poll date and return the archive.

    Each offset appears exactly once across restarts. Undecodable messages have null fields.
    """
    job = ingest.SnapshotArchive(spark, new_scratch_path(spark, "archive"))
    return _replay_topic(job, data_dir, parts)


def stream_latest_upsert(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Return the result of upserting each video's latest poll into the keyed table's rows.

    Polls are ordered by event time, not arrival. ``msg_offset`` is null for an existing row that
    was not updated.
    """
    stored_videos = read_table(spark, data_dir, "stored_videos")
    job = ingest.LatestCounters(spark, new_scratch_path(spark, "latest"), stored_videos)
    return _replay_topic(job, data_dir, parts)


def stream_enrich_first_seen(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Enrich every message that has a video id with its counter gains over the stored row.

    The gains are null for a video that is not stored.
    """
    stored_videos = read_table(spark, data_dir, "stored_videos")
    job = ingest.GrowthSinceStored(
        spark, new_scratch_path(spark, "growth"), stored_videos
    )
    return _replay_topic(job, data_dir, parts)


def stream_fan_out(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Fan out the stream to a table and a row writer, and return each sink's totals by poll date.

    Equal totals for ``table`` and ``writer`` show that neither sink missed a message.
    """
    writer_path = new_scratch_path(spark, "recorded")
    job = delivery.FanOut(
        spark, new_scratch_path(spark, "fan-out"), SnapshotRecorder(writer_path)
    )
    table_df = _replay_topic(job, data_dir, parts)
    return compute_sink_totals(
        table=table_df, writer=read_folder(spark, writer_path, SNAPSHOT)
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Deduplicate messages that have a video id by raw payload, keeping the first occurrence.

    This drops producer retries however late they arrive, without merging similar but distinct
    polls.
    """
    job = delivery.MessageDeduplicator(spark, new_scratch_path(spark, "distinct"))
    return _replay_topic(job, data_dir, parts)


def stream_late_messages(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Return messages whose poll time is over an hour behind the maximum seen at earlier offsets.

    Late messages go to a separate output, so consumers can rely on approximate event-time order.
    """
    job = delivery.LateMessageRouter(spark, new_scratch_path(spark, "late"))
    return _replay_topic(job, data_dir, parts)


def stream_counter_changes(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Return one event per poll that changed a video's counters, with the delta of each counter.

    Duplicate and out-of-order polls are skipped, so they never cause a false counter decrease.
    """
    job = monitors.CounterChanges(spark, new_scratch_path(spark, "changes"))
    return _replay_topic(job, data_dir, parts)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Return hourly counts of messages, distinct videos and messages sent over ten minutes late.

    Messages are grouped by poll time, regardless of when they arrive.
    """
    job = monitors.HourlyActivity(spark, new_scratch_path(spark, "hours"))
    return _replay_topic(job, data_dir, parts)


def stream_running_summary(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Return the ``counter_summary`` statistics for the topic, updated with each micro-batch."""
    job = monitors.RunningSummary(spark, new_scratch_path(spark, "summary"))
    return _replay_topic(job, data_dir, parts)


def stream_poll_bursts(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Return each video's sessions of two or more polls, with gaps of at most ten minutes.

    All but one of the polls in a session were redundant API calls.
    """
    job = monitors.PollBursts(spark, new_scratch_path(spark, "bursts"))
    return _replay_topic(job, data_dir, parts)


def stream_trending_windows(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Return the top ten view gains per 48-hour sliding window starting at midnight or noon.

    A gain is the difference in views between a video's first and last poll in the window.
    """
    job = monitors.TrendingWindows(spark, new_scratch_path(spark, "trending"))
    return _replay_topic(job, data_dir, parts)


def stream_responses_to_topic(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Publish a message for every video in every valid response, and return the messages.

    Unlike ``collect_and_publish``, this does not wait for a run to end, so each lookup is sent.
    """
    topic = create_scratch_topic(spark)
    job = responses.ResponsesToTopic(spark, new_scratch_path(spark, "responses"), topic)
    video_pages = read_table(spark, data_dir, "video_pages")
    return decode_with_exact_time(
        replay(job, video_pages, position="response_id", parts=parts)
    )


def stream_entry_lookup(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Join each playlist entry to the first lookup of its video in the next 15 minutes.

    Either side of the join may arrive first. Unmatched entries are dropped.
    """
    job = responses.EntryLookupJoin(spark, new_scratch_path(spark, "lookups"))
    response_dfs = (
        read_table(spark, data_dir, name) for name in ("playlist_pages", "video_pages")
    )
    return replay(job, *response_dfs, position="response_id", parts=parts)


def stream_live_tail(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Tail the topic from the midpoint of the recorded offsets and return the messages received.

    Earlier messages are already in the topic when tailing starts, and are skipped.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    topic = create_scratch_topic(spark)
    min_offset, max_offset = messages.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    is_live = F.col("msg_offset") > (
        0 if min_offset is None else (min_offset + max_offset) // 2
    )
    ReplayFeed(messages.filter(~is_live), topic.log, parts=1).release(0)
    live_feed = ReplayFeed(messages.filter(is_live), topic.log, parts)

    def publish_live_messages() -> None:
        for part in range(parts):
            live_feed.release(part)

    return delivery.tail(
        spark, topic, keep_transcript=True, during=publish_live_messages
    )
