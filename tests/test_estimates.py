"""Test that sketches stay within their error bounds and models beat baselines on held-out rows."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.jobs.summaries import PolledVideoSketches, StoredKeyFilter
from reeltally.models.forecast import forecast_week
from reeltally.models.growth_shapes import cluster_growth_shapes
from reeltally.models.hidden_likes import estimate_likes
from reeltally.operators.sketches import find_frequent_items
from reeltally.plans import history, history_sql, topic
from reeltally.plans.shared_sql import DECODED_CTE
from reeltally.reports.stored import estimate_counter_quantiles
from reeltally.sources.tables import read_table
from tests.builders import at, day, make_snapshot, make_snapshots_df, make_stored_df
from tests.comparing import assert_rows_equal, run_sql

CUTOFF = date(2024, 3, 9)


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def assert_within_rank_tolerance(estimate, sorted_values, percentile, tolerance):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (percentile / 100 + tolerance) * len(sorted_values) + 1
    assert upper_rank >= (percentile / 100 - tolerance) * len(sorted_values) - 1


def load_closing_views(data_dir):
    _, daily_closes = run_sql(data_dir, history_sql.VIDEO_DAILY_CLOSE)
    views_by_video = {}
    for video_id, poll_date, _title, views, *_ in daily_closes:
        views_by_video.setdefault(video_id, {})[(poll_date - CUTOFF).days] = views
    return views_by_video


def test_quantiles_preserve_64_bit_precision_and_are_null_without_values(spark):
    videos = make_stored_df(spark, [("a", "t", 2**62 + 1, None, -1, None)])
    assert_rows_equal(
        estimate_counter_quantiles(videos, percents=(50,)),
        [("views", 50, 1, 2**62 + 1), ("comments", 50, 0, None), ("likes", 50, 1, -1)],
    )


def test_approx_delivery_lag_is_within_rank_tolerance(spark, data_dir):
    lag_expr = "floor(epoch(sent_at - observed_at))::BIGINT"
    sql = f"SELECT sent_at::DATE, list_sort(list({lag_expr})) FROM decoded WHERE observed_at IS NOT NULL"
    lags = dict(run_sql(data_dir, f"WITH {DECODED_CTE} {sql} GROUP BY 1")[1])
    estimates = topic.approx_delivery_lag(spark, data_dir).collect()
    assert len(estimates) == 3 * len(lags)
    for row in estimates:
        assert (row.n, row.max_lag) == (
            len(lags[row.sent_date]),
            lags[row.sent_date][-1],
        )
        assert_within_rank_tolerance(row.estimate, lags[row.sent_date], row.pct, 0.002)


def test_approx_distinct_videos_is_within_error_bounds(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT grain, start, count(*), count(DISTINCT video_id)
        FROM (
            SELECT video_id, unnest(['day', 'week', 'all']) AS grain,
                   unnest([observed_at, date_trunc('week', observed_at), NULL])::DATE AS start
            FROM video_snapshots WHERE video_id IS NOT NULL AND observed_at IS NOT NULL
        )
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row
        for row in history.approx_distinct_videos(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for grain, start, poll_count, video_count in exact:
        assert estimates[grain, start].polls == poll_count
        assert estimates[grain, start].videos == pytest.approx(
            video_count, rel=0.05, abs=2
        )


def test_daily_sketches_update_incrementally(spark, tmp_path):
    sketches = PolledVideoSketches(spark, str(tmp_path / "sketches"))
    for days, ids in [(1, ["a"]), (2, ["a", ""]), (1, ["a", "A", "a"])]:
        sketches.update(
            make_snapshots_df(
                spark,
                [make_snapshot(0, video_id, time=at(days=days)) for video_id in ids],
            )
        )
    assert_rows_equal(
        sketches.estimates(),
        [
            ("day", day(1), 3, 2),
            ("day", day(2), 2, 2),
            ("week", day(1), 5, 3),
            ("all", None, 5, 3),
        ],
    )


def test_approx_most_polled_is_within_error_bounds(spark, data_dir):
    sql = "SELECT video_id, count(*) FROM video_snapshots WHERE video_id IS NOT NULL GROUP BY 1"
    counts = dict(run_sql(data_dir, sql)[1])
    total = sum(counts.values())
    estimates = history.approx_most_polled(spark, data_dir).collect()
    assert {row.video_id for row in estimates} >= {
        video_id for video_id in counts if counts[video_id] >= total / 200
    }
    for row in estimates:
        assert row.total == total and counts[row.video_id] >= 0.004 * total
        assert abs(row.polls - counts[row.video_id]) <= 0.001 * total


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = F.when(row_id % 200 == 0, -1).when(row_id < 1900, -2).otherwise(row_id)
    (result,) = find_frequent_items(
        spark.range(500_000).select(value.alias("v")), "v", 0.0045
    ).collect()
    assert result.item == -1 and result["count"] == pytest.approx(2500, abs=500)


def test_key_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    sql = "SELECT video_id, count(*), video_id IN (SELECT video_id FROM stored_videos) FROM decoded"
    _, exact = run_sql(
        data_dir, f"WITH {DECODED_CTE} {sql} WHERE video_id IS NOT NULL GROUP BY 1"
    )
    screened = topic.approx_known_key_screen(spark, data_dir)
    assert_rows_equal(screened.drop("maybe_stored"), [row[:2] for row in exact])
    new_ids = {video_id for video_id, _, is_stored in exact if not is_stored}
    rejected_ids = {
        row.video_id for row in screened.where(~F.col("maybe_stored")).collect()
    }
    assert (
        rejected_ids <= new_ids
        and len(new_ids - rejected_ids) <= 0.02 * len(new_ids) + 3
    )


@pytest.mark.parametrize("keys", [0, 1, 100, 2000, 100_000])
def test_key_filter_has_bounded_size_and_false_positive_rate(spark, tmp_path, keys):
    ids = spark.range(keys + 20_000).withColumn("video_id", F.col("id").cast("string"))
    key_filter = StoredKeyFilter(spark, str(tmp_path))
    key_filter.rebuild(ids.where(F.col("id") < keys))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*")) <= 4 * keys + 1024
    )

    positives = key_filter.screen(ids).where("maybe_stored")
    assert positives.where(F.col("video_id").cast("int") < keys).count() == keys
    assert positives.count() - keys <= 100


def test_forecast_beats_last_week_baseline(spark, data_dir):
    forecast, errors = forecast_week(
        read_table(spark, data_dir, "video_snapshots"), CUTOFF
    )
    expected = [
        (
            video_id,
            max(views[0] - views[-7], 0),
            max(views[7] - views[0], 0) if 7 in views else None,
        )
        for video_id, views in load_closing_views(data_dir).items()
        if {-7, 0} <= views.keys()
    ]
    assert_rows_equal(forecast.drop("predicted_gain"), expected)
    assert all(0 <= row.predicted_gain < np.inf for row in forecast.collect())

    baseline, actual, predicted = np.log1p(
        [row[1:] for row in forecast.dropna().collect()]
    ).T
    assert errors.model == pytest.approx(np.abs(predicted - actual).mean())
    assert errors.plain == pytest.approx(np.abs(baseline - actual).mean())
    assert errors.rows >= 2000 and errors.model <= 0.9 * errors.plain


def test_snapshots_after_cutoff_do_not_leak_into_forecast(spark, data_root):
    archive = read_table(spark, f"{data_root}/sf0.01", "video_snapshots")
    as_of_cutoff = archive.where(F.to_date("observed_at") <= CUTOFF)
    cutoff_forecast, full_forecast = (
        forecast_week(snapshots, CUTOFF)[0] for snapshots in (as_of_cutoff, archive)
    )
    assert_rows_equal(
        full_forecast.drop("actual_gain"), cutoff_forecast.drop("actual_gain").collect()
    )


def test_forecast_falls_back_to_last_week_without_history(spark):
    snapshots = make_snapshots_df(
        spark,
        [make_snapshot(1, views=10, time=at(days=-7)), make_snapshot(2, views=40)],
    )
    assert_rows_equal(forecast_week(snapshots, day(0))[0], [("v", 30, None, 30.0)])


def test_forecast_trains_on_single_week_of_old_history(spark):
    views = {
        ("old", -364): 0,
        ("old", -357): 99,
        ("old", -350): 108,
        ("v", -7): 0,
        ("v", 0): 99,
    }
    snapshots = [
        make_snapshot(0, video_id, count, at(days=days))
        for (video_id, days), count in views.items()
    ]
    assert_rows_equal(
        forecast_week(make_snapshots_df(spark, snapshots), day(0))[0],
        [("v", 99, None, 9.0)],
    )


def test_models_stay_within_error_bounds_on_small_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    _, errors = forecast_week(read_table(spark, data_dir, "video_snapshots"), CUTOFF)
    assert errors.model <= 1.1 * errors.plain
    _, errors = estimate_likes(
        read_table(spark, data_dir, "stored_videos"), date(2024, 1, 15)
    )
    assert errors.model <= 0.9 * errors.plain


def test_like_estimates_beat_median_rate_baseline_without_label_leakage(
    spark, data_dir
):
    videos = read_table(spark, data_dir, "stored_videos")
    test_from = date(2024, 1, 15)
    estimates, errors = estimate_likes(videos, test_from)
    pdf = estimates.join(videos.drop("likes"), "video_id").toPandas()
    train = pdf[pdf.row_use == "train"]
    test = pdf[pdf.row_use == "test"]

    def mean_abs_log_error(estimate):
        return np.abs(np.log1p(estimate) - np.log1p(test.likes)).mean()

    assert errors.plain == pytest.approx(
        mean_abs_log_error(test.views * (train.likes / train.views).median())
    )
    assert errors.model == pytest.approx(mean_abs_log_error(test.estimated_likes))
    assert errors.model <= 0.9 * errors.plain
    assert (
        pdf.groupby(["views", "comments"], dropna=False).estimated_likes.nunique() == 1
    ).all()

    factor = F.when(F.col("updated_at") < test_from, 1).otherwise(9)
    perturbed_estimates, _ = estimate_likes(
        videos.withColumn("likes", F.col("likes") * factor), test_from
    )
    assert_rows_equal(
        perturbed_estimates.drop("likes"), estimates.drop("likes").collect()
    )


def test_likes_model_fits_single_row_and_reports_empty_training_set(spark):
    videos = [
        ("train", "t", 100, 1, 10, day(-1)),
        ("undated", "t", 20, 1, 1, None),
        ("zero", "t", 50, None, 0, day(-1)),
        ("null", "t", 30, -1, None, day(1)),
        ("unviewed", "t", 0, 0, 5, day(-1)),
    ]
    estimates, _ = estimate_likes(make_stored_df(spark, videos), test_from=day(0))
    assert_rows_equal(
        estimates.drop("likes"),
        [("train", "train", 10.0), ("undated", "test", 2.0), ("zero", "hidden", 5.0)]
        + [("null", "hidden", 3.0)],
    )
    _, errors = estimate_likes(make_stored_df(spark, videos[1:]), test_from=day(0))
    assert errors.model is None and "no rows to learn from" in str(errors)


def test_identical_training_rows_still_give_finite_estimates(spark):
    videos = make_stored_df(
        spark, [(str(number), "t", 100, 5, 10, day(-1)) for number in range(200)]
    )
    estimates, _ = estimate_likes(videos, test_from=day(0))
    assert_rows_equal(estimates.select("estimated_likes").distinct(), [(10.0,)])


def test_growth_shapes_form_four_tight_clusters(spark, data_dir):
    clustered = history.growth_shape_clusters(spark, data_dir)
    sundays = range(-27, 9, 7)
    weekly_gains = {
        video_id: np.diff([views[sunday] for sunday in sundays]).clip(0)
        for video_id, views in load_closing_views(data_dir).items()
        if set(sundays) <= views.keys()
    }
    expected = [
        (video_id, int(gains.sum()), *(gains / gains.sum()).tolist())
        for video_id, gains in weekly_gains.items()
        if gains.sum() >= 100
    ]
    assert_rows_equal(clustered.drop("cluster_id"), expected)

    pdf = clustered.toPandas()
    shares = pdf.filter(like="share_")
    squared_errors = (shares - shares.groupby(pdf.cluster_id).transform("mean")) ** 2
    assert set(pdf.cluster_id) == {0, 1, 2, 3}
    assert (
        squared_errors.values.sum()
        <= 0.6 * ((shares - shares.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize("shapes", [[(100, 0)], [(100, 0), (200, 0), (0, 100)]])
def test_handles_fewer_shapes_than_clusters(spark, shapes):
    snapshots = [
        make_snapshot(0, str(number), sum(gains[:week]), at(days=7 * week))
        for number, gains in enumerate(shapes)
        for week in range(3)
    ]
    clustered = cluster_growth_shapes(
        make_snapshots_df(spark, snapshots), day(0), weeks=2
    )
    assert_rows_equal(
        clustered.select("cluster_id"),
        [(int(last_gain > 0),) for _, last_gain in shapes],
    )
