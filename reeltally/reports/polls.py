"""Reports that process individual polls in chronological order.

The archive is skewed: one video can account for a third of its rows, so no report processes a
video's entire history in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.counters import floor_power_of_ten
from reeltally.functions.times import seconds_between
from reeltally.operators.ordered import cut_into_slices, previous, with_running
from reeltally.operators.pruning import prefilter_for_join
from reeltally.operators.rows import first_per_key
from reeltally.operators.sketches import find_frequent_items
from reeltally.operators.skew import skew_safe_join
from reeltally.operators.snapshots import (
    POLL_ORDER,
    series_gain,
    filter_valid_polls,
    build_view_series,
)
from reeltally.schemas import COUNTERS
from reeltally.scratch import materialize

MILESTONES = [10**power for power in range(3, 11)]


def find_counter_decreases(snapshots: DataFrame) -> DataFrame:
    """Find polls where a cumulative counter decreased. A drop to zero suggests it was hidden."""
    polls = with_running(
        filter_valid_polls(snapshots).drop("title"),
        ["video_id"],
        POLL_ORDER,
        drop_copies=True,
        **{f"previous_{name}": previous(F.col(name)) for name in COUNTERS},
    )
    counter_changes = (
        F.struct(
            F.lit(name).alias("counter"),
            F.col(f"previous_{name}").alias("previous_value"),
            F.col(name).alias("new_value"),
        )
        for name in COUNTERS
    )
    return (
        polls.select(
            "msg_offset", "video_id", "observed_at", F.inline(F.array(*counter_changes))
        )
        .filter(F.col("new_value") < F.col("previous_value"))
        .select(
            "msg_offset",
            "counter",
            "video_id",
            "observed_at",
            "previous_value",
            "new_value",
        )
        .withColumn("to_zero", F.col("new_value") == 0)
    )


def find_view_milestones(snapshots: DataFrame) -> DataFrame:
    """Find the first poll at which each video crossed each power-of-ten view milestone.

    Only the first poll in each order of magnitude is a candidate, so a single aggregation reduces
    each video to a few rows.
    """
    magnitude = floor_power_of_ten(F.greatest("views", F.lit(1))).alias("magnitude")
    polls = filter_valid_polls(snapshots, "views").select(
        "video_id", magnitude, *POLL_ORDER, "views"
    )
    candidates = (
        first_per_key(polls, ["video_id", "magnitude"], POLL_ORDER)
        .groupBy("video_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*POLL_ORDER, "views"))).alias("polls")
        )
    )
    first_poll = F.col("polls")[0]
    milestone_poll = F.col("reached")
    milestone = F.col("milestone")
    return (
        candidates.withColumn("milestone", F.explode(F.lit(MILESTONES)))
        .filter(first_poll["views"] < milestone)
        .withColumn(
            "reached",
            F.get(F.filter("polls", lambda poll: poll["views"] >= milestone), 0),
        )
        .dropna(subset=["reached"])
        .select(
            "video_id",
            milestone,
            milestone_poll["observed_at"].alias("reached_at"),
            milestone_poll["views"].alias("views"),
            seconds_between(
                first_poll["observed_at"], milestone_poll["observed_at"]
            ).alias("seconds_watched"),
        )
    )


def _find_title_runs(snapshots: DataFrame) -> DataFrame:
    """Group consecutive polls with the same title into runs, numbered from 1 per video slice."""
    slice_keys = ["video_id", "slice_no"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*POLL_ORDER)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    polls = filter_valid_polls(snapshots, "title").select(
        "video_id", *POLL_ORDER, "title"
    )
    run_starts = (
        cut_into_slices(polls, ["video_id"], POLL_ORDER)
        .distinct()
        .select(
            "*",
            F.lag("title").over(slice_window).alias("old_title"),
            F.row_number().over(slice_window).alias("poll_no"),
            F.count("*").over(full_slice_window).alias("slice_polls"),
        )
        .filter(~F.col("title").eqNullSafe(F.col("old_title")))
    )
    next_run_start = F.coalesce(
        F.lead("poll_no").over(slice_window), F.col("slice_polls") + 1
    )
    return run_starts.select(
        *slice_keys,
        F.row_number().over(slice_window).alias("run_no"),
        "title",
        "old_title",
        F.col("observed_at").alias("valid_from"),
        F.lead("observed_at").over(slice_window).alias("valid_to"),
        (next_run_start - F.col("poll_no")).alias("polls"),
    )


def build_title_versions(snapshots: DataFrame) -> DataFrame:
    """Build each video's SCD Type 2 title history: one row per version, with the previous title.

    Runs of identical titles are found within slices of the video's polls, then renumbered across
    slices so that a run spanning a slice boundary becomes a single version.
    """
    title_runs = materialize(_find_title_runs(snapshots))
    video_window = Window.partitionBy("video_id").orderBy("slice_no")
    is_continuation = F.col("first_title").eqNullSafe(F.col("title_before")).cast("int")
    version_offset = F.sum(F.col("runs") - is_continuation).over(video_window) - F.col(
        "runs"
    )
    slice_summaries = (
        title_runs.filter(F.col("slice_no") > 0)
        .groupBy("video_id", "slice_no")
        .agg(
            F.count("*").alias("runs"),
            F.min_by("title", "run_no").alias("first_title"),
            F.max_by("title", "run_no").alias("last_title"),
            F.min("valid_from").alias("slice_from"),
        )
        .withColumn("title_before", F.lag("last_title").over(video_window))
        .withColumn("slice_to", F.lead("slice_from").over(video_window))
        .withColumn("versions_before", version_offset)
    )
    version_no = (F.zeroifnull("versions_before") + F.col("run_no")).alias("version_no")
    return (
        title_runs.join(slice_summaries, ["video_id", "slice_no"], "left")
        .groupBy("video_id", version_no, "title")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "slice_to"), "slice_no").alias("valid_to"),
            F.sum("polls").alias("polls"),
            F.min_by(F.coalesce("old_title", "title_before"), "slice_no").alias(
                "old_title"
            ),
        )
    )


def compute_title_change_effect(snapshots: DataFrame) -> DataFrame:
    """Compare a video's views gained in the week before and the week after each title change."""
    title_changes = materialize(
        build_title_versions(snapshots)
        .filter(F.col("version_no") > 1)
        .select(
            "video_id",
            "version_no",
            F.col("valid_from").cast("date").alias("change_date"),
            "old_title",
            F.col("title").alias("new_title"),
        )
    )
    retitled_polls = prefilter_for_join(
        snapshots, title_changes.select("video_id").distinct(), ["video_id"]
    )
    gain_before = series_gain("change_date", -8, -1)
    gain_after = series_gain("change_date", 0, 7)
    return (
        skew_safe_join(
            title_changes,
            build_view_series(retitled_polls),
            ["video_id"],
            spread_by=["version_no"],
            how="left",
        )
        .withColumns({"gain_before": gain_before, "gain_after": gain_after})
        .withColumn("lift", F.when(gain_before > 0, gain_after / gain_before))
        .drop("views_by_date")
    )


def estimate_most_polled(snapshots: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Estimate poll counts for videos with approximately ``min_share`` or more of all polls."""
    return find_frequent_items(snapshots, "video_id", min_share).toDF(
        "video_id", "polls", "total"
    )
