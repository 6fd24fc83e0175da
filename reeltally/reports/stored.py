"""Summary statistics for the keyed table and reconciliation against the poll archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.counters import floor_power_of_ten
from reeltally.functions.times import explode_periods, poll_date
from reeltally.operators.ordered import exact_median, sum_before, with_running
from reeltally.operators.pruning import prefilter_for_join
from reeltally.operators.sketches import approximate_percentiles
from reeltally.operators.skew import skew_safe_join
from reeltally.operators.snapshots import filter_valid_polls
from reeltally.schemas import COUNTERS
from reeltally.scratch import materialize, save_step


def _widen_counter(name: str) -> Column:
    """Cast a counter to decimal so that summing it over the whole table cannot overflow."""
    return F.col(name).cast("decimal(28, 0)")


def preview(stored_videos: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by video ID for deterministic output."""
    return stored_videos.orderBy("video_id").limit(num_rows)


def compute_growth_rollup(stored_videos: DataFrame) -> DataFrame:
    """Count new videos and sum their counters by day, by month and overall."""
    counter_sums = [F.sum(name).alias(name) for name in COUNTERS]
    updated_at = F.col("updated_at")
    daily_totals = stored_videos.groupBy(updated_at).agg(
        F.count("*").alias("videos"), *counter_sums
    )
    # Ensure the grand total row exists even if the table is empty.
    zero_count_row = stored_videos.filter(F.lit(False)).agg(
        F.count("*").alias("videos")
    )
    cumulative_window = Window.partitionBy("grain").orderBy("period_start")
    return (
        daily_totals.unionByName(zero_count_row, allowMissingColumns=True)
        .select(
            "*", explode_periods(day=updated_at, month=F.trunc(updated_at, "month"))
        )
        .filter(updated_at.isNotNull() | (F.col("grain") == "all"))
        .groupBy("grain", "period_start")
        .agg(F.sum("videos").alias("videos"), *counter_sums)
        .withColumn("videos_so_far", F.sum("videos").over(cumulative_window))
    )


def rank_videos(stored_videos: DataFrame) -> DataFrame:
    """Rank videos by views, with the cumulative share of videos and views at or above each rank."""
    valid_videos = stored_videos.filter(F.col("views") >= 0).select("video_id", "views")
    tie_groups = materialize(
        valid_videos.groupBy("views").agg(
            F.count("*").alias("tied_videos"),
            F.sum(_widen_counter("views")).alias("tied_views"),
        )
    )
    totals = tie_groups.agg(
        F.struct(
            F.sum("tied_videos").alias("videos"), F.sum("tied_views").alias("views")
        )
    )

    def cumulative_share(metric: str) -> Column:
        running_total = F.col(f"{metric}_above") + F.col(f"tied_{metric}")
        return F.try_divide(
            running_total.cast("double"), F.col("totals")[metric].cast("double")
        )

    ranks = (
        with_running(
            tie_groups,
            keys=[],
            order=["views"],
            descending=True,
            videos_above=sum_before(F.col("tied_videos")),
            views_above=sum_before(F.col("tied_views")),
        )
        .withColumn("totals", totals.scalar())
        .select(
            "views",
            (F.col("videos_above") + 1).alias("place"),
            cumulative_share("videos").alias("video_share"),
            cumulative_share("views").alias("view_share"),
        )
    )
    ranked_videos = skew_safe_join(
        valid_videos, ranks, ["views"], spread_by=["video_id"]
    )
    return ranked_videos.select("video_id", *ranks.columns)


def compute_engagement_by_size(stored_videos: DataFrame) -> DataFrame:
    """Compute like and comment rates for each power-of-ten band of views.

    Hidden counters are stored as 0, so the rates include only positive counters.
    """
    views = F.col("views")
    videos = stored_videos.filter(views > 0).withColumn(
        "band", floor_power_of_ten(views)
    )

    def engagement_rate(counter: str) -> Column:
        is_visible = F.col(counter) > 0
        total_reactions, total_views = (
            F.sum(F.when(is_visible, _widen_counter(name)))
            for name in (counter, "views")
        )
        return total_reactions.cast("double") / total_views.cast("double")

    band_stats = videos.groupBy("band").agg(
        F.count("*").alias("videos"),
        F.count_if(F.col("likes") > 0).alias("liked_videos"),
        engagement_rate("likes").alias("like_rate"),
        engagement_rate("comments").alias("comment_rate"),
    )
    liked_videos = videos.filter(F.col("likes") > 0).withColumn(
        "own_rate", F.col("likes") / views
    )
    medians = exact_median(liked_videos, ["band"], "own_rate", "median_like_rate")
    return band_stats.join(medians, "band", "left").select(
        "band",
        "videos",
        "liked_videos",
        "like_rate",
        "median_like_rate",
        "comment_rate",
    )


def estimate_counter_quantiles(
    stored_videos: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each counter across all videos."""
    estimates = approximate_percentiles(stored_videos, [], COUNTERS, percents)
    return estimates.select(
        F.col("column_name").alias("counter"), "pct", "n", "estimate"
    )


def _find_missing_or_late_videos(
    stored_videos: DataFrame, polls: DataFrame
) -> DataFrame:
    """Classify videos that were not stored by their first poll date as missing, undated or late."""
    stored_keys = stored_videos.select(
        "video_id", "updated_at", F.lit(True).alias("is_stored")
    )
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("updated_at").isNull(), "undated")
        .when(F.col("first_polled") < F.col("updated_at"), "late")
    )
    return (
        polls.groupBy("video_id")
        .agg(F.min("poll_date").alias("first_polled"))
        .join(stored_keys, "video_id", "left")
        .select("video_id", status.alias("status"), "first_polled", "updated_at")
        .dropna(subset=["status"])
    )


def find_lost_first_messages(
    stored_videos: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find videos that were polled but never stored, stored without a date, or stored days late.

    Deduplicating polls requires a row-level shuffle, so the affected videos are identified first
    and only their polls are counted. If a stored row is duplicated, its polls are counted once per
    occurrence.
    """
    polls = filter_valid_polls(snapshots).select("video_id", poll_date(), "msg_offset")
    flagged = _find_missing_or_late_videos(stored_videos, polls)
    with_row_ids = save_step(
        flagged.withColumn("row_no", F.monotonically_increasing_id())
    )
    undated = (
        with_row_ids.filter(F.col("status") == "undated").drop("row_no").distinct()
    )
    missing_or_late = with_row_ids.filter(F.col("status") != "undated")
    lost_poll_counts = (
        skew_safe_join(
            prefilter_for_join(polls, missing_or_late, ["video_id"]),
            missing_or_late,
            ["video_id"],
            ["msg_offset"],
        )
        .filter(
            (F.col("status") == "missing") | (F.col("poll_date") < F.col("updated_at"))
        )
        .groupBy(*flagged.columns)
        .agg(F.count_distinct("row_no", "poll_date", "msg_offset").alias("lost_polls"))
    )
    return lost_poll_counts.unionByName(undated, allowMissingColumns=True).select(
        *flagged.columns,
        F.datediff("updated_at", "first_polled").alias("days_late"),
        "lost_polls",
    )
