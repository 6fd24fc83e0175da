"""Repair data that earlier pipeline versions corrupted in the keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.strict_json import parse_string_literal
from reeltally.functions.times import poll_date
from reeltally.operators.pruning import prefilter_for_join
from reeltally.operators.rows import first_per_key
from reeltally.operators.snapshots import filter_valid_polls
from reeltally.schemas import COUNTERS, STORED_COLUMNS


def repair_legacy_text(stored_df: DataFrame) -> DataFrame:
    """Decode rows that were stored with JSON quotes and escapes, then deduplicate by video id.

    Legacy rows have a double-quoted id, and their title may be missing its closing quote.
    Deduplication keeps the earliest ``updated_at`` (nulls last), preferring non-legacy rows on ties.
    """
    video_id = F.col("video_id")
    title = F.col("title")
    was_legacy = F.col("was_legacy")
    unquoted_id = video_id.substr(F.lit(2), F.length(video_id) - 2)
    decoded_title = F.coalesce(
        parse_string_literal(title),
        parse_string_literal(F.concat(title, F.lit('"'))),
        title,
    )
    repaired_df = stored_df.withColumn("was_legacy", video_id.like('"%"')).withColumns(
        {
            "video_id": F.when(was_legacy, unquoted_id).otherwise(video_id),
            "title": F.when(was_legacy, decoded_title).otherwise(title),
            "undated": F.col("updated_at").isNull(),
        }
    )
    deduplicated_df = first_per_key(
        repaired_df, ["video_id"], ["undated", "updated_at", "was_legacy"]
    )
    return deduplicated_df.select(*STORED_COLUMNS, "was_legacy")


def fill_null_counters(stored_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Backfill each null counter with the video's first non-null value polled on the same day.

    ``filled`` is the number of counters backfilled per row. Rows needing no repair are not shuffled.
    """
    join_keys = ["video_id", "updated_at"]
    null_count = sum(F.col(name).isNull().cast("int") for name in COUNTERS)
    is_repairable = (null_count > 0) & F.col("updated_at").isNotNull()
    repairable_df = stored_df.filter(is_repairable).withColumn("lost", null_count)

    polls_df = filter_valid_polls(snapshots_df).withColumn("updated_at", poll_date())
    first_non_null_aggs = (
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("msg_offset"))).alias(
            f"polled_{name}"
        )
        for name in COUNTERS
    )
    fill_values_df = (
        prefilter_for_join(polls_df, repairable_df, join_keys)
        .groupBy(*join_keys)
        .agg(*first_non_null_aggs)
    )
    filled_df = (
        repairable_df.join(fill_values_df, join_keys, "left")
        .withColumns({name: F.coalesce(name, f"polled_{name}") for name in COUNTERS})
        .select(*STORED_COLUMNS, (F.col("lost") - null_count).alias("filled"))
    )
    unchanged_df = stored_df.filter(~is_repairable).select(
        *STORED_COLUMNS, F.lit(0).alias("filled")
    )
    return unchanged_df.unionByName(filled_df)
