"""Prune a large table so that joining it to a small batch avoids a full scan or shuffle."""

from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 64-bit hashes, so this many take 4 MB regardless of key length.
MAX_BROADCAST_KEYS = 500_000


def prefilter_for_join(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before joining it to ``batch_df``, keeping every row that can match.

    ``batch_df`` is counted first. If it is small, a broadcast semi-join filters the table in the
    scan stage to reduce the shuffle. Otherwise the table is returned unchanged for a shuffle join.
    """
    if batch_df.count() > MAX_BROADCAST_KEYS:
        return table
    hashes = batch_df.select(F.xxhash64(*keys).alias("wanted_hash"))
    return table.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("wanted_hash"), "left_semi"
    )


def collect_distinct_dates(rows: DataFrame, date_col: str) -> list[date | None]:
    """Collect sorted distinct dates, null first. Dates have low cardinality, so this is safe."""
    dates = [row[0] for row in rows.select(date_col).distinct().collect()]
    return sorted(dates, key=lambda day: day or date.min)


def is_in_dates(date_col: str, dates: Sequence[date | None]) -> Column:
    """Return a null-aware predicate matching ``dates`` that allows partition pruning."""
    matches_date = F.col(date_col).isin([day for day in dates if day is not None])
    return matches_date | F.col(date_col).isNull() if None in dates else matches_date


def is_on_days(time_col: str, days: Sequence[date]) -> Column:
    """Return a filter for timestamps on ``days``, using ranges for Parquet predicate pushdown."""
    timestamp = F.col(time_col)

    def midnight(day: date) -> Column:
        return F.lit(day).cast("timestamp_ntz")

    ranges = (
        (timestamp >= midnight(day)) & (timestamp < midnight(day + timedelta(1)))
        for day in days
    )
    return reduce(or_, ranges)


def collect_nearby_dates(
    rows: DataFrame, time_col: str, tolerance: Column
) -> list[date]:
    """Collect dates within the ``tolerance`` interval of any timestamp, without filling gaps."""
    timestamp = F.col(time_col)
    bounds = (
        F.unix_date(bound.cast("date"))
        for bound in (timestamp - tolerance, timestamp + tolerance)
    )
    epoch_days = rows.select(F.explode(F.sequence(*bounds)).alias("day"))
    days = epoch_days.select(F.date_from_unix_date("day").alias("day"))
    return collect_distinct_dates(
        days.filter(F.year("day").between(MINYEAR, MAXYEAR)), "day"
    )
