"""Encode, decode and validate counter messages: one UTF-8 JSON object per poll of a video.

All transformations are stateless and work on both batch and streaming DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.counters import parse_counter
from reeltally.functions.strict_json import parse_object
from reeltally.functions.times import format_poll_time, parse_poll_time
from reeltally.operators.rows import with_computed_once
from reeltally.schemas import COUNTERS, SNAPSHOT_COLUMNS, VIDEO_COLUMNS

# Message fields and their JSON types, in serialization order.
MESSAGE_FIELDS = {
    "VIDEO_ID": "string",
    "TITLE": "string",
    "VIEWS": "number",
    "COMMENTS": "number",
    "LIKES": "number",
    "DATE": "string",
}

REJECTED_MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp_ntz, msg_value binary, is_object boolean, reason string"


def encode_messages(videos: DataFrame, poll_time: str = "observed_at") -> DataFrame:
    """Serialize video rows to ``msg_key`` and ``msg_value``.

    The key is the video id, which preserves per-video ordering on a partitioned topic.
    """
    values = [*map(F.col, VIDEO_COLUMNS), format_poll_time(F.col(poll_time))]
    record = F.struct(
        *(value.alias(name) for name, value in zip(MESSAGE_FIELDS, values))
    )
    return videos.select(
        F.col("video_id").cast("binary").alias("msg_key"),
        F.to_json(record, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def message_text() -> Column:
    """Return ``msg_value`` as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


@cache
def _parse_record() -> Column:
    return parse_object(
        message_text(), ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object``, the video columns, ``date_text`` and ``observed_at`` to every message.

    Fields are read as strings and cast independently, so only invalid fields become null.
    If the payload is not a single JSON object, ``is_object`` is false and all fields are null.
    """
    record = F.col("record")
    return with_computed_once(messages, "record", _parse_record()).select(
        *messages.columns,
        record.isNotNull().alias("is_object"),
        record["VIDEO_ID"].alias("video_id"),
        record["TITLE"].alias("title"),
        *(parse_counter(record[name.upper()]).alias(name) for name in COUNTERS),
        record["DATE"].alias("date_text"),
        parse_poll_time(record["DATE"]).alias("observed_at"),
    )


def decode_snapshots(messages: DataFrame) -> DataFrame:
    """Decode messages into snapshot rows for the poll archive, one per offset."""
    return decode_messages(messages).select(*SNAPSHOT_COLUMNS)


def decode_with_exact_time(messages: DataFrame) -> DataFrame:
    """Invert :func:`encode_messages`, preserving fractional seconds in ``observed_at``."""
    exact_time = F.col("date_text").try_cast("timestamp_ntz").alias("observed_at")
    return decode_messages(messages).select(*VIDEO_COLUMNS, exact_time)


def validate_messages(
    messages: DataFrame, extra_reason: Column | None = None
) -> DataFrame:
    """Decode messages and add a rejection ``reason``, which is null for valid messages.

    A video id is required. ``extra_reason`` can reject further messages based on decoded columns.
    The raw payload is retained only for rejected messages, so they can be quarantined.
    """
    payload = F.col("msg_value")
    reason = (
        F.when(payload.isNull(), "null_value")
        .when(~F.col("is_object"), "not_a_json_object")
        .when(F.col("video_id").isNull(), "no_video_id")
        .otherwise(extra_reason)
    )
    return decode_messages(messages).select(
        *SNAPSHOT_COLUMNS,
        "sent_at",
        F.when(reason.isNotNull(), payload).alias("msg_value"),
        "is_object",
        reason.alias("reason"),
    )


def get_accepted_snapshots(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation, as snapshots."""
    return validated.filter(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, as rows matching ``REJECTED_MESSAGE_SCHEMA``."""
    rejected = validated.dropna(subset=["reason"])
    return rejected.select("msg_offset", "sent_at", "msg_value", "is_object", "reason")
