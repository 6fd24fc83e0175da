"""Forecast each video's view gain for the coming week.

The naive baseline repeats last week's gain. The model learns a correction to it from the recent
growth pattern: a single spike or a declining rate predicts fewer views than steady growth does. It
trains on every earlier week whose outcome was already known on the cutoff date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.counters import array_median
from reeltally.models.regression import (
    ErrorMetrics,
    fit_baseline_correction,
    compute_holdout_errors,
    log_count,
)
from reeltally.operators.snapshots import series_gain, build_view_series
from reeltally.scratch import materialize

DAYS_PER_WEEK = 7

# Lookback windows for the median daily gain.
_LOOKBACK_DAYS = (3, 7, 14)


def _build_weekly_examples(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per video and week, from the cutoff back to the video's first daily close.

    Only the label, ``actual_gain``, uses data from after the row's ``as_of`` date.
    """
    first_close_date = F.least(F.array_min(F.map_keys("views_by_date")), F.lit(cutoff))
    as_of_dates = F.transform(
        F.sequence(
            F.lit(0), F.datediff(F.lit(cutoff), first_close_date), F.lit(DAYS_PER_WEEK)
        ),
        lambda lag: F.date_sub(F.lit(cutoff), lag),
    )
    horizon_end = F.lit(cutoff + timedelta(DAYS_PER_WEEK + 1)).cast("timestamp_ntz")
    snapshots_in_range = snapshots.filter(F.col("observed_at") < horizon_end)

    def compute_weekly_gain(start_day: int) -> Column:
        gain = series_gain("as_of", start_day, start_day + DAYS_PER_WEEK)
        return F.when(gain < 0, 0).otherwise(gain)

    def compute_median_daily_gain(days: int) -> Column:
        return array_median(F.array_compact(F.slice("daily_gains", 1, days))).alias(
            f"pace_{days}"
        )

    lagged_gains = (
        series_gain("as_of", -lag - 1, -lag) for lag in range(max(_LOOKBACK_DAYS))
    )
    return (
        build_view_series(snapshots_in_range)
        .withColumn("as_of", F.explode(as_of_dates))
        .withColumn("daily_gains", F.array(*lagged_gains))
        .select(
            "video_id",
            "as_of",
            compute_weekly_gain(-2 * DAYS_PER_WEEK).alias("earlier_gain"),
            compute_weekly_gain(-DAYS_PER_WEEK).alias("last_gain"),
            compute_weekly_gain(0).alias("actual_gain"),
            *map(compute_median_daily_gain, _LOOKBACK_DAYS),
        )
        .dropna(subset=["last_gain"])
    )


def _build_features() -> list[Column]:
    """Build features from last week's gain and the log ratios of other weekly estimates to it."""
    log_baseline = log_count(F.col("last_gain"))
    weekly_estimates = [
        F.col("earlier_gain"),
        *(DAYS_PER_WEEK * F.col(f"pace_{days}") for days in _LOOKBACK_DAYS),
    ]
    log_ratios = [
        F.zeroifnull(log_count(estimate) - log_baseline)
        for estimate in weekly_estimates
    ]
    return [
        log_baseline,
        (F.col("last_gain") == 0).cast("double"),
        F.col("earlier_gain").isNull().cast("double"),
        *log_ratios,
        *(F.least(log_ratio, F.lit(0.0)) for log_ratio in log_ratios),
    ]


def forecast_week(snapshots: DataFrame, cutoff: date) -> tuple[DataFrame, ErrorMetrics]:
    """Forecast the week after ``cutoff`` for videos with a daily close on it and a week earlier.

    Returns ``last_gain``, ``predicted_gain`` and, where already available, ``actual_gain``, along
    with that week's holdout error metrics. Snapshots after the cutoff do not affect the forecast.
    """
    examples = materialize(_build_weekly_examples(snapshots, cutoff))
    train = examples.filter(
        (F.col("as_of") < cutoff) & F.col("actual_gain").isNotNull()
    )
    model_prediction = fit_baseline_correction(
        train, _build_features(), F.col("actual_gain"), F.col("last_gain")
    )

    holdout = examples.filter(F.col("as_of") == cutoff)
    predicted_gain = F.coalesce(model_prediction, "last_gain").alias("predicted_gain")
    forecast = holdout.select("video_id", "last_gain", "actual_gain", predicted_gain)
    return forecast, compute_holdout_errors(
        holdout, F.col("actual_gain"), model_prediction, F.col("last_gain")
    )
