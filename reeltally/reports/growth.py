"""Daily video growth reports.

These reports first aggregate the archive to one row per video and day (the daily close). Window
partitions are therefore bounded by the number of days, regardless of polling frequency.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.functions.counters import array_median
from reeltally.functions.times import poll_date, week_start
from reeltally.operators.ordered import exact_median
from reeltally.operators.snapshots import (
    get_daily_closes,
    get_latest_polls,
    filter_valid_polls,
)
from reeltally.operators.summaries import rank_top_gainers
from reeltally.schemas import COUNTERS
from reeltally.scratch import materialize

SPIKE_BASE_DAYS = 14
SPIKE_MIN_BASE_DAYS = 7
SPIKE_MIN_GAIN = 100
SPIKE_FACTOR = 5
TREND_MIN_CLOSES = 7


def _daily_window() -> WindowSpec:
    return Window.partitionBy("video_id").orderBy("poll_date")


def _date_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-video range window with offsets in calendar days from the current row."""
    window = Window.partitionBy("video_id").orderBy(F.unix_date("poll_date"))
    return window.rangeBetween(start_offset, end_offset)


def _days_since_previous() -> Column:
    return F.datediff("poll_date", F.lag("poll_date").over(_daily_window()))


def _gain(counter: str) -> Column:
    return F.try_subtract(counter, F.lag(counter).over(_daily_window())).alias(
        f"{counter}_gained"
    )


def _compute_overnight_gains(daily_closes: DataFrame) -> DataFrame:
    """Compute day-over-day ``views_gained``, dropping rows with no close on the previous day."""
    gains = daily_closes.select(
        "*", _days_since_previous().alias("days"), _gain("views")
    )
    return gains.filter(F.col("days") == 1)


def compute_daily_gains(snapshots: DataFrame) -> DataFrame:
    """Convert cumulative counters to gains since each video's previous poll date."""
    gains = get_daily_closes(snapshots, COUNTERS).select(
        "video_id",
        "poll_date",
        _days_since_previous().alias("days"),
        *map(_gain, COUNTERS),
    )
    views_per_day = F.col("views_gained") / F.col("days")
    return gains.dropna(subset=["days"]).withColumn("views_per_day", views_per_day)


def interpolate_daily_series(snapshots: DataFrame) -> DataFrame:
    """Return daily rows from each video's first close to its last, linearly interpolating gaps."""
    days_to_next = F.datediff(F.lead("poll_date").over(_daily_window()), "poll_date")
    intervals = get_daily_closes(snapshots).select(
        "*",
        F.coalesce(days_to_next, F.lit(1)).alias("days"),
        F.coalesce(F.lead("views").over(_daily_window()), "views")
        .cast("double")
        .alias("next_views"),
    )
    day_offset, views = F.col("step"), F.col("views")
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    ).select(
        "video_id",
        F.date_add("poll_date", day_offset).alias("poll_date"),
        (views + (F.col("next_views") - views) * day_offset / F.col("days")).alias(
            "views"
        ),
        (day_offset > 0).alias("is_filled"),
    )


def compute_trailing_gains(snapshots: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each daily close with the video's latest close at least ``lookback_days`` earlier."""
    baseline_window = _date_range_window(Window.unboundedPreceding, -lookback_days)
    gains = get_daily_closes(snapshots).select(
        "video_id",
        "poll_date",
        F.last("poll_date").over(baseline_window).alias("base_date"),
        F.try_subtract("views", F.last("views").over(baseline_window)).alias(
            "views_gained"
        ),
    )
    views_per_day = F.col("views_gained") / F.datediff("poll_date", "base_date")
    return gains.dropna(subset=["base_date"]).withColumn("views_per_day", views_per_day)


def find_poll_gaps(snapshots: DataFrame) -> DataFrame:
    """Find the date ranges in which a video was not polled, up to the archive's latest date."""
    poll_dates = filter_valid_polls(snapshots).select("video_id", poll_date())
    max_poll_date = poll_dates.agg(F.max("poll_date")).scalar()
    next_poll_date = F.col("next_polled")
    gap_end = F.coalesce(F.date_sub(next_poll_date, 1), F.col("last_day"))
    return (
        poll_dates.distinct()
        .withColumn("next_polled", F.lead("poll_date").over(_daily_window()))
        .withColumn("last_day", max_poll_date)
        .select(
            "video_id",
            F.date_add("poll_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            F.datediff(gap_end, "poll_date").alias("days"),
            next_poll_date.isNull().alias("is_open"),
        )
        .filter(F.col("days") > 0)
    )


def rank_daily_top_gainers(snapshots: DataFrame) -> DataFrame:
    """Rank each day's top ten videos by views gained, including their previous day's rank."""
    gains = _compute_overnight_gains(
        get_daily_closes(snapshots, ["views", "msg_offset"])
    )
    # Only each day's top ten need a title. Broadcast them to avoid shuffling the other titles.
    top_gainers = F.broadcast(rank_top_gainers(gains, "poll_date"))
    with_titles = (
        snapshots.select("msg_offset", "title")
        .join(top_gainers, "msg_offset")
        .distinct()
    )
    previous_rank = F.when(
        _days_since_previous() == 1, F.lag("place").over(_daily_window())
    )
    return with_titles.select(
        "poll_date",
        "place",
        "video_id",
        "title",
        "views_gained",
        previous_rank.alias("previous_place"),
    )


def detect_view_spikes(snapshots: DataFrame) -> DataFrame:
    """Find the days when a video's view gain exceeds ``SPIKE_FACTOR`` times its trailing median."""
    views_gained = F.col("views_gained")
    baseline_gains = F.collect_list(views_gained).over(
        _date_range_window(-SPIKE_BASE_DAYS, -1)
    )
    return (
        _compute_overnight_gains(get_daily_closes(snapshots))
        .withColumn("base", baseline_gains)
        .filter(
            (views_gained >= SPIKE_MIN_GAIN) & (F.size("base") >= SPIKE_MIN_BASE_DAYS)
        )
        .select(
            "video_id",
            "poll_date",
            views_gained,
            array_median(F.col("base")).alias("usual_gain"),
            F.size("base").alias("base_days"),
        )
        .filter(views_gained > SPIKE_FACTOR * F.col("usual_gain"))
    )


def fit_trend_lines(snapshots: DataFrame) -> DataFrame:
    """Fit a least-squares line to each video's daily closes and return its slope and R-squared."""
    # Subtract the minimum as an integer so that small gains on billions of views stay exact.
    min_views = F.min("views").over(Window.partitionBy("video_id"))
    gain = F.col("rise")
    epoch_day = F.unix_date("poll_date")
    return (
        get_daily_closes(snapshots)
        .withColumn("rise", F.try_subtract("views", min_views))
        .groupBy("video_id")
        .agg(
            F.count("*").alias("closes"),
            F.regr_slope(gain, epoch_day).alias("views_per_day"),
            F.when(F.max(gain) > 0, F.regr_r2(gain, epoch_day)).alias("r_squared"),
        )
        .filter(F.col("closes") >= TREND_MIN_CLOSES)
    )


def compute_growth_since_stored(
    stored_videos: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compare each stored video's first-seen counters with its latest archived counters."""
    latest_polls = get_latest_polls(
        filter_valid_polls(snapshots, "views").drop("title")
    ).select(
        "video_id",
        F.col("updated_at").alias("last_seen"),
        F.struct(*COUNTERS).alias("newest"),
    )
    elapsed_days = F.datediff("last_seen", "updated_at")
    gains = {name: F.try_subtract(F.col("newest")[name], name) for name in COUNTERS}
    return (
        stored_videos.join(latest_polls, "video_id")
        .filter(elapsed_days > 0)
        .select(
            "video_id",
            F.col("updated_at").alias("first_seen"),
            "last_seen",
            elapsed_days.alias("days"),
            *(gain.alias(f"{name}_gained") for name, gain in gains.items()),
            (gains["views"] / elapsed_days).alias("views_per_day"),
            F.when(F.col("views") > 0, gains["views"] / F.col("views")).alias("growth"),
        )
    )


def compute_cohort_growth(stored_videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute total and median view gains by cohort (first-seen week) and age in weeks."""
    group_keys = ["cohort_week", "age_weeks"]
    baselines = stored_videos.select(
        "video_id", "updated_at", F.col("views").alias("baseline")
    ).dropna()
    age_days = F.datediff("poll_date", "updated_at")
    gains = materialize(
        get_daily_closes(snapshots)
        .join(baselines, "video_id")
        .filter(age_days >= 0)
        .groupBy(
            "video_id",
            week_start(F.col("updated_at")).alias("cohort_week"),
            F.floor(age_days / 7).cast("int").alias("age_weeks"),
        )
        .agg(F.max_by(F.try_subtract("views", "baseline"), "poll_date").alias("gain"))
        .drop("video_id")
    )
    totals = gains.groupBy(*group_keys).agg(
        F.count("*").alias("videos"), F.sum("gain").alias("total_gain")
    )
    return totals.join(
        exact_median(gains, group_keys, "gain", "median_gain"), group_keys, "left"
    )
