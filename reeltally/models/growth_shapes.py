"""Cluster videos by their normalized weekly view growth."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.pruning import is_on_days
from reeltally.operators.snapshots import get_daily_closes
from reeltally.scratch import materialize

MIN_TOTAL_GAIN = 100

# K-means can converge to a poor local optimum, so restart it with a new seed until the fraction of
# unexplained variance is at most this threshold, or all initializations have been tried.
_GOOD_FIT_THRESHOLD = 0.5
_NUM_INITIALIZATIONS = 5


def compute_weekly_shares(
    snapshots: DataFrame, start_date: date, weeks: int
) -> DataFrame:
    """Compute each week's share of a video's ``total_gain`` as ``share_1``, ``share_2``, ...

    Videos missing a daily close at any week boundary are dropped. Negative gains are clamped to 0.
    """
    boundary_dates = [start_date + timedelta(weeks=week) for week in range(weeks + 1)]
    daily_closes = get_daily_closes(
        snapshots.filter(is_on_days("observed_at", boundary_dates))
    )
    view_cols = [f"views_{week}" for week in range(weeks + 1)]
    boundary_views = (
        F.max(F.when(F.col("poll_date") == day, F.col("views"))).alias(name)
        for day, name in zip(boundary_dates, view_cols)
    )
    gains = [
        F.greatest(F.try_subtract(end, start), F.lit(0))
        for start, end in pairwise(view_cols)
    ]
    total = F.col("total_gain")
    shares = (
        (gain / total).alias(f"share_{week}")
        for week, gain in enumerate(gains, start=1)
    )
    return (
        daily_closes.groupBy("video_id")
        .agg(*boundary_views)
        .dropna()
        .withColumn("total_gain", sum(gains))
        .filter(total >= MIN_TOTAL_GAIN)
        .select("video_id", total, *shares)
    )


def cluster_growth_shapes(
    snapshots: DataFrame, start_date: date, weeks: int = 5, num_clusters: int = 4
) -> DataFrame:
    """Return weekly shares with a ``cluster_id``, ordered from earliest growth (0) to latest."""
    videos = materialize(compute_weekly_shares(snapshots, start_date, weeks))
    shares = [F.col(f"share_{week}") for week in range(1, weeks + 1)]
    centroids = sorted(
        _fit_centroids(videos, shares, num_clusters),
        key=lambda centroid: sum(week * share for week, share in enumerate(centroid)),
    )
    distances = F.array(
        *(
            sum((share - coord) ** 2 for share, coord in zip(shares, centroid))
            for centroid in centroids
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return videos.withColumn("cluster_id", nearest_cluster.cast("int"))


def _fit_centroids(
    videos: DataFrame, shares: list[Column], num_clusters: int
) -> list[list[float]]:
    (total_sum_of_squares,) = videos.agg(
        F.count("*") * sum(map(F.var_pop, shares))
    ).first()
    if not total_sum_of_squares:
        return [[0.0] * len(shares)]
    features_df = videos.select(array_to_vector(F.array(*shares)).alias("features"))
    fits = []
    for seed in range(_NUM_INITIALIZATIONS):
        model = KMeans(k=num_clusters, seed=seed, tol=1e-3).fit(features_df)
        cost = model.summary.trainingCost
        fits.append((cost, [centroid.tolist() for centroid in model.clusterCenters()]))
        if cost <= _GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    return min(fits)[1]
