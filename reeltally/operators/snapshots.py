"""Deduplicate polls to one row per video, or per video and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.times import poll_date
from reeltally.operators.rows import first_per_key, last_per_key
from reeltally.schemas import SNAPSHOT_COLUMNS, STORED_COLUMNS

# Polls are ordered by timestamp; the message offset breaks ties within the same second.
POLL_ORDER = ["observed_at", "msg_offset"]


def get_first_seen_videos(snapshots_df: DataFrame) -> DataFrame:
    """Return each video's first message by offset, in the keyed table's schema."""
    valid_df = snapshots_df.select(*SNAPSHOT_COLUMNS).dropna(subset=["video_id"])
    first_seen_df = first_per_key(valid_df, ["video_id"], ["msg_offset"])
    return first_seen_df.withColumn("updated_at", poll_date()).select(*STORED_COLUMNS)


def filter_valid_polls(snapshots_df: DataFrame, *required_columns: str) -> DataFrame:
    """Keep polls whose ``video_id``, ``observed_at`` and ``required_columns`` are all non-null."""
    return snapshots_df.filter(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in ("video_id", "observed_at", *required_columns)
        )
    )


def get_latest_polls(snapshots_df: DataFrame) -> DataFrame:
    """Return each video's latest poll, with its date as ``updated_at``."""
    latest_df = last_per_key(filter_valid_polls(snapshots_df), ["video_id"], POLL_ORDER)
    return latest_df.withColumn("updated_at", poll_date())


def get_daily_closes(
    snapshots_df: DataFrame, columns: Sequence[str] = ("views",), **aggregates: Column
) -> DataFrame:
    """Return ``columns`` of each daily close: a video's last poll of the day with non-null views.

    A video has at most one close per calendar day regardless of polling frequency, so window
    partitions over one video's closes are always small.
    """
    keys = ["video_id", "poll_date"]
    value_columns = [name for name in columns if name not in POLL_ORDER]
    polls_df = filter_valid_polls(snapshots_df, "views").select(
        "video_id", poll_date(), *POLL_ORDER, *value_columns
    )
    return last_per_key(polls_df, keys, POLL_ORDER, **aggregates).select(
        *keys, *columns, *aggregates
    )


def build_view_series(snapshots_df: DataFrame) -> DataFrame:
    """Build a ``views_by_date`` map for each video, with one entry per daily close."""
    views_by_date = F.map_from_entries(F.collect_list(F.struct("poll_date", "views")))
    return (
        get_daily_closes(snapshots_df)
        .groupBy("video_id")
        .agg(views_by_date.alias("views_by_date"))
    )


def series_gain(base_date: str, start_offset: int, end_offset: int) -> Column:
    """Return the change in ``views_by_date`` between two day offsets from ``base_date``.

    The result is null unless the video has a daily close on both of those exact dates.
    """
    start_views, end_views = (
        f"views_by_date[date_add({base_date}, {offset})]"
        for offset in (start_offset, end_offset)
    )
    return F.expr(f"try_subtract({end_views}, {start_views})")


def upsert_latest_polls(stored_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Upsert each video's latest poll into the stored rows, unless the stored date is later.

    ``outcome`` records whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    value_struct = F.struct(*(name for name in STORED_COLUMNS if name != "video_id"))
    old, new = F.col("old"), F.col("new")
    joined_df = stored_df.select("video_id", value_struct.alias("old")).join(
        get_latest_polls(snapshots_df).select("video_id", value_struct.alias("new")),
        "video_id",
        "full",
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() | (old["updated_at"] > new["updated_at"]), "kept")
        .otherwise("updated")
    )
    merged_values = F.when(outcome == "kept", old).otherwise(new)
    merged_df = joined_df.select(
        "video_id", merged_values.alias("winner"), outcome.alias("outcome")
    )
    return merged_df.select("video_id", "winner.*", "outcome")
