"""Plans over the poll archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs.summaries import PolledVideoSketches, write_daily_closes
from reeltally.models.forecast import forecast_week
from reeltally.models.growth_shapes import cluster_growth_shapes
from reeltally.operators.summaries import summarize_counters
from reeltally.reports import growth, polls, priorities
from reeltally.scratch import new_scratch_path
from reeltally.sources.console import report
from reeltally.sources.tables import read_table


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_snapshots")


def counter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of descriptive statistics per counter, over the unfiltered archive."""
    return summarize_counters(_read_snapshots(spark, data_dir))


def video_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily closes: each video's last poll per day with non-null views.

    The table is partitioned by date, and ``polls`` is the number of polls aggregated into each row.
    """
    return write_daily_closes(
        _read_snapshots(spark, data_dir), new_scratch_path(spark, "closes")
    )


def video_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each video's consecutive daily closes.

    ``days`` is greater than 1 after missed polls, and ``views_per_day`` normalizes for the gap.
    """
    return growth.compute_daily_gains(_read_snapshots(spark, data_dir))


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's gap-filled daily views from its first close to its last, for plotting.

    Days without a poll are linearly interpolated and flagged with ``is_filled``.
    """
    return growth.interpolate_daily_series(_read_snapshots(spark, data_dir))


def rolling_week_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily close's gain over the video's latest close at least a week earlier."""
    return growth.compute_trailing_gains(_read_snapshots(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a video was not polled, after its first poll.

    A gap flagged ``is_open`` extends to the end of the archive, so the video may have been removed.
    """
    return growth.find_poll_gaps(_read_snapshots(spark, data_dir))


def trending_videos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten videos by day-over-day view gain.

    ``previous_place`` is null for a video that was not in the previous day's top ten.
    """
    return growth.rank_daily_top_gainers(_read_snapshots(spark, data_dir))


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day gains of at least 100 views that exceed five times the baseline.

    The baseline is the median gain over the prior two weeks and needs at least seven days of data.
    """
    return growth.detect_view_spikes(_read_snapshots(spark, data_dir))


def view_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares slope in views per day for videos with at least seven daily closes.

    ``r_squared`` near 1 means steady growth; it is null if the view count is constant.
    """
    return growth.fit_trend_lines(_read_snapshots(spark, data_dir))


def growth_since_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's growth between its stored row and its latest poll.

    Videos that were not polled after their stored date are excluded.
    """
    stored_df = read_table(spark, data_dir, "stored_videos")
    return growth.compute_growth_since_stored(
        stored_df, _read_snapshots(spark, data_dir)
    )


def first_seen_cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and median view gains since the stored date, by weekly cohort and age in weeks.

    This lets newer videos be compared with older ones at the same age.
    """
    stored_df = read_table(spark, data_dir, "stored_videos")
    return growth.compute_cohort_growth(stored_df, _read_snapshots(spark, data_dir))


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's SCD Type 2 title history, merging consecutive polls with the same title.

    Reverting to an earlier title creates a new version. ``valid_to`` is null for the current one.
    """
    return polls.build_title_versions(_read_snapshots(spark, data_dir)).drop(
        "old_title"
    )


def title_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title change with the views gained in the weeks before and after it.

    A ``lift`` above 1 means that the video grew faster under its new title.
    """
    return polls.compute_title_change_effect(_read_snapshots(spark, data_dir))


def view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first poll at which a video reached 1,000 views, 10,000, and so on to ten billion.

    Milestones passed before the video's first poll are excluded.
    """
    return polls.find_view_milestones(_read_snapshots(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll and counter whose value is lower than the previous non-null value.

    Counters are cumulative, so decreases are stale reads, corrections or, if ``to_zero``, hidden counts.
    """
    return polls.find_counter_decreases(_read_snapshots(spark, data_dir))


def approx_most_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find videos that account for about 0.5 percent or more of all polls.

    Deduplicating lookups for these videos would save the most API calls.
    """
    return polls.estimate_most_polled(_read_snapshots(spark, data_dir))


def poll_priorities(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 10),
    last_day: date = date(2024, 3, 17),
    daily_quota: int | None = None,
) -> DataFrame:
    """Recommend a daily polling frequency for each video from its growth rate between two dates.

    Faster-growing videos get more polls, up to one per hour. The quota defaults to three per video.
    """
    return priorities.compute_poll_priorities(
        _read_snapshots(spark, data_dir), first_day, last_day, daily_quota
    )


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos polled per day, per week and overall, from stored daily sketches."""
    sketches = PolledVideoSketches(spark, new_scratch_path(spark, "sketches"))
    sketches.update(_read_snapshots(spark, data_dir))
    return sketches.estimates()


def view_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 9)
) -> DataFrame:
    """Forecast each video's view gain for the week after ``cutoff``.

    Training excludes data after the cutoff, and the error on the holdout week is reported.
    """
    forecast_df, error_metrics = forecast_week(_read_snapshots(spark, data_dir), cutoff)
    report(f"Forecast from {cutoff}: {error_metrics}")
    return forecast_df


def growth_shape_clusters(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 11)
) -> DataFrame:
    """Cluster videos by the distribution of their gains over the five weeks from ``first_day``.

    Gains are normalized by each video's total, so scale has no effect. There are four clusters.
    """
    return cluster_growth_shapes(_read_snapshots(spark, data_dir), first_day)
