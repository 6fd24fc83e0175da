"""Topic data quality reports: malformed and duplicate messages, schema drift and delivery lag."""

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.strict_json import field_types
from reeltally.functions.times import poll_date, seconds_between
from reeltally.operators.messages import MESSAGE_FIELDS, decode_messages, message_text
from reeltally.operators.sketches import approximate_percentiles
from reeltally.schemas import COUNTERS

_INT32_MAX = 2**31 - 1


def _sent_date() -> Column:
    return F.col("sent_at").cast("date").alias("sent_date")


def summarize_daily_quality(messages: DataFrame) -> DataFrame:
    """Count unparseable, invalid, 32-bit-overflowing and duplicate messages per day."""
    is_object = F.col("is_object")
    bad_counter = reduce(
        or_, (F.col(name).isNull() | (F.col(name) < 0) for name in COUNTERS)
    )
    daily_counts = (
        decode_messages(messages)
        .groupBy(_sent_date())
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_object).alias("unreadable"),
            F.count_if(is_object & F.col("video_id").isNull()).alias("no_id"),
            F.count_if(is_object & bad_counter).alias("bad_counter"),
            F.count_if(is_object & F.col("observed_at").isNull()).alias("bad_time"),
            F.count_if(F.greatest(*COUNTERS) > _INT32_MAX).alias("over_32_bits"),
            F.count("msg_value").alias("with_value"),
        )
    )
    # Any repeat of an earlier payload is a resend. Group by hash to avoid shuffling payloads.
    original_counts = (
        messages.dropna(subset=["msg_value"])
        .groupBy(F.unhex(F.sha2("msg_value", 256)))
        .agg(F.min_by("sent_at", "msg_offset").alias("sent_at"))
        .groupBy(_sent_date())
        .agg(F.count("*").alias("originals"))
    )
    return (
        daily_counts.join(original_counts, "sent_date", "left")
        .withColumn("resent", F.col("with_value") - F.zeroifnull("originals"))
        .drop("with_value", "originals")
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count messages by field name and JSON type, and flag pairs matching the message schema."""
    expected_types = F.create_map(
        *map(F.lit, chain.from_iterable(MESSAGE_FIELDS.items()))
    )
    expected_type = F.try_element_at(expected_types, F.col("field_name"))
    return (
        decode_messages(messages)
        .filter("is_object")
        .select("msg_offset", F.inline(field_types(message_text())))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn("expected", F.col("json_type").eqNullSafe(expected_type))
    )


def estimate_delivery_lag(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles of the lag, in seconds, between poll time and send time."""
    lags = (
        decode_messages(messages)
        .dropna(subset=["observed_at"])
        .select(
            _sent_date(),
            seconds_between(F.col("observed_at"), F.col("sent_at")).alias("lag"),
        )
    )
    return approximate_percentiles(lags, ["sent_date"], ["lag"], percentiles).select(
        "sent_date", "pct", "n", F.col("max_value").alias("max_lag"), "estimate"
    )


def compute_sink_totals(**sinks: DataFrame) -> DataFrame:
    """Aggregate the snapshots in each named sink by poll date, counting each offset once."""
    sink_dfs = (
        df.select(
            F.lit(name).alias("sink"), poll_date(), "msg_offset", "video_id", "views"
        )
        for name, df in sinks.items()
    )
    return (
        reduce(DataFrame.unionByName, sink_dfs)
        .distinct()
        .groupBy("sink", "poll_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("video_id").alias("videos"),
            F.sum("views").alias("views"),
        )
    )
