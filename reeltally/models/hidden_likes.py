"""Estimate hidden like counts with a model trained on videos whose likes are public."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.models.regression import (
    ErrorMetrics,
    fit_baseline_correction,
    compute_holdout_errors,
    log_count,
)
from reeltally.operators.ordered import exact_median


def _build_features() -> list[Column]:
    """Build quadratic log-view and log-comment features; hidden comments get a separate curve."""
    log_views = log_count(F.col("views"))
    log_comments = log_count(F.zeroifnull("comments"))
    has_comments = (log_comments > 0).cast("double")
    view_terms = [log_views, log_views * log_views]
    comment_terms = [
        log_comments,
        log_comments * log_comments,
        log_comments * log_views,
    ]
    return [
        *view_terms,
        *comment_terms,
        has_comments,
        *(has_comments * term for term in view_terms),
    ]


def estimate_likes(
    stored_videos: DataFrame, test_from: date
) -> tuple[DataFrame, ErrorMetrics]:
    """Return ``estimated_likes`` for every video with views, along with holdout error metrics.

    ``row_use`` is ``hidden`` for videos without a positive like count. The rest are split into
    ``train`` rows, updated before ``test_from``, and held-out ``test`` rows. The baseline is views
    times the median like rate, and the model learns a correction to it.
    """
    likes, views = F.col("likes"), F.col("views")
    split_label = (
        F.when(F.zeroifnull(likes) <= 0, "hidden")
        .when(F.col("updated_at") < test_from, "train")
        .otherwise("test")
    )
    videos = stored_videos.filter(views > 0).withColumn("row_use", split_label)
    train_df, test_df = (
        videos.filter(F.col("row_use") == split) for split in ("train", "test")
    )

    like_rates = train_df.select((likes / views).alias("rate"))
    (median_rate,) = exact_median(like_rates, [], "rate", "usual_rate").first()
    baseline = views * (median_rate or 0.0)
    prediction = fit_baseline_correction(train_df, _build_features(), likes, baseline)

    estimate = F.coalesce(prediction, baseline).alias("estimated_likes")
    estimates = videos.select("video_id", "row_use", likes, estimate)
    return estimates, compute_holdout_errors(test_df, likes, prediction, baseline)
