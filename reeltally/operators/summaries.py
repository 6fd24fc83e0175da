"""Summary aggregations shared by batch reports and streaming jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.schemas import COUNTERS

TOP_GAINERS_LIMIT = 10

COUNTER_SUMMARY_SCHEMA = "counter string, n bigint, mean double, stddev double, min_value bigint, max_value bigint"


def summarize_counters(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per counter in a single pass."""
    summaries = [
        F.struct(
            F.lit(name).alias("counter"),
            F.count(name).alias("n"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("stddev"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in COUNTERS
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def rank_top_gainers(
    gains_df: DataFrame, period_column: str, top_n: int = TOP_GAINERS_LIMIT
) -> DataFrame:
    """Return each period's ``top_n`` videos by positive ``views_gained``, with rank as ``place``.

    Spark applies the limit in each task before the shuffle, so a full period is never shuffled.
    """
    rank_window = Window.partitionBy(period_column).orderBy(
        F.desc("views_gained"), "video_id"
    )
    return (
        gains_df.filter(F.col("views_gained") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
