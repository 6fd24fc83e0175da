"""Helpers for timezone-naive timestamps, independent of the session time zone and DST."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept shorter formats and year 0, so the format is validated first.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PATTERN = rf"\A{DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_MICROS_LENGTH = len("yyyy-MM-dd HH:mm:ss.ffffff")


def parse_poll_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss``, ignoring fractional seconds; null if invalid."""
    whole_seconds = F.substring(text, 1, _SECONDS_LENGTH)
    return F.when(text.rlike(_SECONDS_PATTERN), whole_seconds.try_cast("timestamp_ntz"))


def format_poll_time(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, adding six-digit microseconds if they are nonzero."""
    text = timestamp.cast("string")
    padded = F.rpad(text, _MICROS_LENGTH, "0")
    return F.when(text.contains("."), padded).otherwise(text)


def interval_seconds(seconds: int | Column) -> Column:
    """Convert a number of seconds to an interval."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    elapsed = end - start
    truncated = elapsed.cast("bigint")
    return truncated - (elapsed < interval_seconds(truncated)).cast("bigint")


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_seconds`` since midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    second_of_day = (timestamp - midnight).cast("bigint")
    return midnight + interval_seconds(second_of_day - second_of_day % step_seconds)


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def poll_date() -> Column:
    """Return the date part of ``observed_at``, aliased as ``poll_date``."""
    return F.col("observed_at").cast("date").alias("poll_date")


def explode_periods(**period_starts: Column) -> Column:
    """Explode into one ``(grain, period_start)`` row per given grain, plus an ``all`` row."""
    grains = {**period_starts, "all": F.lit(None).cast("date")}
    period_structs = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in grains.items()
    )
    return F.inline(F.array(*period_structs))
