"""Allocation of a daily poll quota across videos based on their recent view growth rate."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ordered import sum_before, with_running
from reeltally.operators.snapshots import get_daily_closes, filter_valid_polls
from reeltally.scratch import materialize

MAX_POLLS_PER_DAY = 24


def compute_poll_priorities(
    snapshots: DataFrame,
    start_date: date,
    end_date: date,
    daily_quota: int | None = None,
    polls_per_video: int = 3,
) -> DataFrame:
    """Compute each video's ``views_per_day`` in the date range and its suggested ``polls_per_day``.

    Every video gets one poll. A video polled ``k`` times a day is stale by up to ``1 / k`` of a
    day's views, so the marginal value of its k-th poll is ``views_per_day / (k * (k - 1))``. The
    remaining quota goes to the polls with the highest positive marginal value, breaking ties by
    ascending video ID. ``daily_quota`` defaults to ``polls_per_video`` times the number of videos.
    """
    view_growth = materialize(_compute_view_growth(snapshots, start_date, end_date))
    video_count = view_growth.count()
    remaining_quota = (
        polls_per_video * video_count if daily_quota is None else daily_quota
    ) - video_count
    # Split the marginal value into integer and fractional parts to keep the ordering exact.
    # Both are negated so that the highest value sorts first.
    candidate_polls = (
        view_growth.filter("rise > 0")
        .withColumn("k", F.explode(F.lit(list(range(2, MAX_POLLS_PER_DAY + 1)))))
        .withColumn("divisor", F.expr("days * k * (k - 1)"))
        .selectExpr(
            "video_id",
            "-(rise DIV divisor) AS whole",
            "-bigint(rise % divisor) / divisor AS fraction",
        )
    )
    order_cols = ["whole", "fraction", "video_id"]
    ranked_polls = with_running(
        candidate_polls, [], order_cols, better=sum_before(F.lit(1))
    )
    extra_poll_counts = (
        ranked_polls.filter(F.col("better") < remaining_quota)
        .groupBy("video_id")
        .count()
    )
    return view_growth.join(extra_poll_counts, "video_id", "left").selectExpr(
        "video_id",
        "IF(rise > 0, double(rise) / days, 0d) AS views_per_day",
        "int(1 + zeroifnull(count)) AS polls_per_day",
    )


def _compute_view_growth(
    snapshots: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each video's view gain (``rise``) and elapsed ``days`` in the inclusive date range.

    Both are measured from the video's first daily close in the range to its last.
    """
    start_ts, end_ts = (
        F.lit(day).cast("timestamp_ntz")
        for day in (start_date, end_date + timedelta(1))
    )
    recent_polls = snapshots.filter(
        (F.col("observed_at") >= start_ts) & (F.col("observed_at") < end_ts)
    )
    views = F.col("views").cast("decimal(20)")
    gains = (
        get_daily_closes(recent_polls)
        .groupBy("video_id")
        .agg(
            (F.max_by(views, "poll_date") - F.min_by(views, "poll_date")).alias("rise"),
            F.datediff(F.max("poll_date"), F.min("poll_date")).alias("days"),
        )
    )
    video_ids = filter_valid_polls(snapshots, "views").select("video_id").distinct()
    return video_ids.join(gains, "video_id", "left")
