"""Boundary-case tests for the exact reports, using hand-computed expected rows."""

from datetime import date
from itertools import combinations
from random import Random

import pytest

from reeltally.operators import moves, pruning, repairs
from reeltally.reports import collection, exports, growth, polls, priorities
from reeltally.reports import stored as stored_reports
from reeltally.schemas import EXPORT_LINE
from tests.builders import (
    at,
    day,
    frame,
    make_playlist_body,
    make_playlist_responses_df,
    make_response,
    make_snapshot,
    make_snapshots_df,
    make_stored_df,
)
from tests.comparing import assert_rows_equal


def make_daily_polls(spark, **views_by_video):
    """Build a snapshots DataFrame from a ``{day offset: views}`` mapping per video."""
    poll_rows = [
        (video_id, views, at(days=n))
        for video_id in views_by_video
        for n, views in views_by_video[video_id].items()
    ]
    return make_snapshots_df(
        spark, [make_snapshot(offset, *poll) for offset, poll in enumerate(poll_rows)]
    )


def test_daily_gains_use_closing_snapshots_and_can_be_negative(spark):
    rows = [
        make_snapshot(1, views=10),
        make_snapshot(3, views=7, time=at(5, 2), likes=None),
    ]
    rows += [
        make_snapshot(2, views=99, time=at(5, 2)),
        make_snapshot(4, views=None, time=at(6, 2)),
    ]
    assert_rows_equal(
        growth.compute_daily_gains(make_snapshots_df(spark, rows)),
        [("v", day(2), 2, -3, 0, None, -1.5)],
    )


def test_gaps_are_interpolated_between_snapshots_and_reported_through_last_day(spark):
    snapshots_df = make_daily_polls(spark, a={0: 10, 2: 15}, b={3: 1})
    assert_rows_equal(
        growth.interpolate_daily_series(snapshots_df),
        [
            ("a", day(0), 10.0, False),
            ("a", day(1), 12.5, True),
            ("a", day(2), 15.0, False),
        ]
        + [("b", day(3), 1.0, False)],
    )
    expected_gaps = [("a", day(1), day(1), 1, False), ("a", day(3), day(3), 1, True)]
    assert_rows_equal(growth.find_poll_gaps(snapshots_df), expected_gaps)


def test_trailing_gains_require_baseline_at_least_seven_days_old(spark):
    assert_rows_equal(
        growth.compute_trailing_gains(
            make_daily_polls(spark, v={0: 0, 6: 60, 7: 70, 13: 74})
        ),
        [("v", day(7), day(0), 70, 10.0), ("v", day(13), day(6), 14, 2.0)],
    )


def test_top_gainers_are_limited_to_ten_and_require_consecutive_days(spark):
    views_by_video = {
        video_id: {0: 0, 1: 5, 2: 5 + (video_id in "jk")} for video_id in "abcdefghijk"
    }
    ranked_df = growth.rank_daily_top_gainers(
        make_daily_polls(spark, **views_by_video, skipped={0: 0, 2: 100})
    )
    first_day_rows = [
        (day(1), rank, video_id, "t", 5, None)
        for rank, video_id in enumerate("abcdefghij", 1)
    ]
    assert_rows_equal(
        ranked_df,
        [*first_day_rows, (day(2), 1, "j", "t", 1, 10), (day(2), 2, "k", "t", 1, None)],
    )


def test_spike_requires_seven_baseline_days_100_views_and_over_five_times_median(spark):
    def make_series(baseline_days, daily_gain, final_gain):
        return {
            **{n: daily_gain * n for n in range(baseline_days + 1)},
            baseline_days + 1: daily_gain * baseline_days + final_gain,
        }

    cases = {
        "yes": (7, 19, 100),
        "few": (6, 19, 100),
        "small": (7, 1, 99),
        "five": (7, 20, 100),
    }
    spikes_df = growth.detect_view_spikes(
        make_daily_polls(spark, **{name: make_series(*cases[name]) for name in cases})
    )
    assert_rows_equal(spikes_df, [("yes", day(8), 100, 19.0, 7)])


def test_trend_requires_seven_daily_snapshots_and_is_exact_for_large_counts(spark):
    rising_views = {n: 10**17 + 3 * n for n in range(7)}
    snapshots_df = make_daily_polls(
        spark,
        up=rising_views,
        flat=dict.fromkeys(range(7), 5),
        few=dict.fromkeys(range(6), 5),
    )
    assert_rows_equal(
        growth.fit_trend_lines(snapshots_df),
        [("up", 7, 3.0, 1.0), ("flat", 7, 0.0, None)],
    )


def test_growth_since_stored_date_and_by_cohort(spark):
    videos_df = make_stored_df(
        spark, [("a", "t", 10, 1, 1, day(0)), ("zero", "t", 0, None, 1, day(0))]
    )
    snapshots_df = make_daily_polls(spark, a={-1: 1, 6: 12, 7: 24}, zero={1: 5})
    assert_rows_equal(
        growth.compute_growth_since_stored(videos_df, snapshots_df),
        [("a", day(0), day(7), 7, 14, 1, 2, 2.0, 1.4)]
        + [("zero", day(0), day(1), 1, 5, None, 2, 5.0, None)],
    )
    expected_cohorts = [(day(-6), 0, 2, 7, 3.5), (day(-6), 1, 1, 14, 14.0)]
    assert_rows_equal(
        growth.compute_cohort_growth(videos_df, snapshots_df), expected_cohorts
    )


def test_counter_decrease_is_measured_from_last_non_null_value(spark):
    rows = [
        make_snapshot(1, views=5),
        make_snapshot(2, views=None),
        *[make_snapshot(3, views=4, likes=0)] * 2,
    ]
    assert_rows_equal(
        polls.find_counter_decreases(make_snapshots_df(spark, rows)),
        [(3, "views", "v", at(), 5, 4, False), (3, "likes", "v", at(), 3, 0, True)],
    )


def test_milestones_are_reported_once_and_exclude_first_poll(spark):
    assert_rows_equal(
        polls.find_view_milestones(
            make_daily_polls(spark, v={0: 1000, 1: 9999, 2: 100_000, 3: 5, 4: 10_000})
        ),
        [
            ("v", milestone, at(days=2), 100_000, 2 * 86_400)
            for milestone in (10_000, 100_000)
        ],
    )


def test_reverted_title_is_new_version_and_change_effect_requires_exact_dates(spark):
    history = {-8: ("a", 0), -1: ("a", 10), 0: ("b", 15), 3: (None, 20), 7: ("a", 45)}
    snapshots_df = make_snapshots_df(
        spark,
        [
            make_snapshot(n, "v", views, at(days=n), title)
            for n, (title, views) in history.items()
        ],
    )
    assert_rows_equal(
        polls.build_title_versions(snapshots_df),
        [
            ("v", 1, "a", at(days=-8), at(), 2, None),
            ("v", 2, "b", at(), at(days=7), 1, "a"),
        ]
        + [("v", 3, "a", at(days=7), None, 1, "b")],
    )
    assert_rows_equal(
        polls.compute_title_change_effect(snapshots_df),
        [
            ("v", 2, day(0), "a", "b", 10, 30, 3.0),
            ("v", 3, day(7), "b", "a", None, None, None),
        ],
    )


def test_stored_video_rollup_ranking_and_engagement(spark):
    rows = [("a", "t", 10, 0, 1, day(0)), ("b", "t", 10, 2, 0, day(-10))]
    videos_df = make_stored_df(
        spark, [*rows, ("c", "t", 80, None, 24, None), ("d", "t", -1, 1, 1, day(0))]
    )
    assert_rows_equal(
        stored_reports.compute_growth_rollup(videos_df).drop("comments", "likes"),
        [("day", day(-10), 1, 10, 1), ("day", day(0), 2, 9, 3), ("all", None, 4, 99, 4)]
        + [("month", date(2024, 2, 1), 1, 10, 1), ("month", date(2024, 3, 1), 2, 9, 3)],
    )
    assert_rows_equal(
        stored_reports.rank_videos(videos_df),
        [("c", 80, 1, 1 / 3, 0.8), ("a", 10, 2, 1.0, 1.0), ("b", 10, 2, 1.0, 1.0)],
    )
    assert_rows_equal(
        stored_reports.compute_engagement_by_size(videos_df),
        [(10, 3, 2, 25 / 90, 0.2, 0.2)],
    )


def test_only_polls_before_stored_date_count_as_lost(spark):
    stored_dates = {"late": day(2), "in time": day(0), "undated": None}
    videos_df = make_stored_df(
        spark,
        [(video_id, "t", 1, 1, 1, stored_dates[video_id]) for video_id in stored_dates],
    )
    snapshots_df = make_daily_polls(
        spark, **dict.fromkeys([*stored_dates, "missing"], {0: 1, 1: 1, 2: 1})
    )
    assert_rows_equal(
        stored_reports.find_lost_first_messages(videos_df, snapshots_df).drop(
            "video_id", "first_polled"
        ),
        [
            ("late", day(2), 2, 2),
            ("undated", None, None, None),
            ("missing", None, None, 3),
        ],
    )


@pytest.mark.parametrize("broadcast_keys", [pruning.MAX_BROADCAST_KEYS, 0])
def test_lost_poll_report_handles_nulls_and_duplicates_in_both_inputs(
    spark, small_splits, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", broadcast_keys)
    stored_dates = [("twice", day(1))] * 2 + [
        ("mixed", stored_date) for stored_date in (None, day(0), day(1), day(5))
    ]
    videos_df = make_stored_df(
        spark,
        [
            (video_id, "t", 1, 1, 1, stored_date)
            for video_id, stored_date in [*stored_dates, (None, day(9))]
        ],
    )
    rows = [
        make_snapshot(1, "twice"),
        make_snapshot(2, "mixed"),
        make_snapshot(3, "mixed", time=at(days=1)),
    ]
    rows += [
        make_snapshot(4, None),
        make_snapshot(5, "untimed", time=None),
        make_snapshot(None, "no offset"),
    ]
    rows += [make_snapshot(6, ""), make_snapshot(6, "", time=at(days=1))]
    rows += [make_snapshot(offset, "hot") for offset in range(10, 110)]
    assert_rows_equal(
        stored_reports.find_lost_first_messages(
            videos_df, make_snapshots_df(spark, rows * 2)
        ),
        [
            ("twice", "late", day(0), day(1), 1, 2),
            ("mixed", "undated", day(0), None, None, None),
            ("mixed", "late", day(0), day(1), 1, 1),
            ("mixed", "late", day(0), day(5), 5, 2),
            ("no offset", "missing", day(0), None, None, 0),
            ("", "missing", day(0), None, None, 2),
            ("hot", "missing", day(0), None, None, 100),
        ],
    )


def test_export_runs_are_audited_and_latest_lines_reconciled(spark):
    raw_lines = [
        (0, "a,old,1,2,3"),
        (0, "b,t,1,2,3"),
        (0, "gone,t,1,2,3"),
        (1, "a,t,1,2,3"),
        (1, '"'),
    ]
    path = "export/updated_at=2024-03-10/part.csv"
    lines_df = frame(
        spark,
        [
            (path, line_no, at(days=days), text)
            for line_no, (days, text) in enumerate(raw_lines)
        ],
        EXPORT_LINE,
    )
    assert_rows_equal(
        exports.audit_export_runs(lines_df),
        [(day(0), 3, 0, 3, day(0), False), (day(1), 2, 1, 1, day(0), True)],
    )
    rows = [("a", " t ", 1, 2, 3, day(0)), ("b", "t", None, 2, 3, None), ("new",)]
    assert_rows_equal(
        exports.reconcile(make_stored_df(spark, rows), lines_df),
        [("b", "different", "views,updated_at"), ("gone", "not_stored", None)]
        + [("new", "not_exported", None)],
    )


def test_deduplication_prefers_legacy_row_only_if_stored_earlier(spark):
    rows = [
        ('"a"', '"cut \\u00e9', day(0)),
        ("a", "clean", day(1)),
        ('"b"', '"old"', day(0)),
    ]
    rows += [("b", '"clean"', day(0)), ('"c"', '"bad \\x"', None), ('"', "t", None)]
    videos_df = make_stored_df(
        spark,
        [
            (video_id, title, 1, 1, 1, stored_date)
            for video_id, title, stored_date in rows
        ],
    )
    assert_rows_equal(
        repairs.repair_legacy_text(videos_df).select("video_id", "title", "was_legacy"),
        [("a", "cut é", True), ("b", '"clean"', False)]
        + [("c", '"bad \\x"', True), ('"', "t", False)],
    )


def test_null_counters_are_filled_from_first_non_null_poll_of_same_day(spark):
    videos_df = make_stored_df(spark, [("v", "t", None, 9, None, day(0))])
    snapshots = [
        make_snapshot(offset, views=views, likes=None)
        for offset, views in enumerate([None, 5, 6])
    ]
    snapshots = make_snapshots_df(
        spark, [*snapshots, make_snapshot(9, time=at(days=1))]
    )
    assert_rows_equal(
        repairs.fill_null_counters(videos_df, snapshots),
        [("v", "t", 5, 9, None, day(0), 1)],
    )


def test_extra_polls_are_allocated_by_marginal_value_then_lowest_id(spark):
    # The third poll of "fast" ties with the second polls of "a" and "z" at a marginal value of 1 / 6.
    snapshots_df = make_daily_polls(
        spark, fast={0: 0, 1: 1}, a={0: 0, 3: 1}, z={0: 0, 3: 1}, old={-1: 0, 0: 99}
    )
    for quota, expected_counts in [
        (6, (2, 2, 1, 1)),
        (7, (3, 2, 1, 1)),
        (999, (24, 24, 24, 1)),
    ]:
        assert_rows_equal(
            priorities.compute_poll_priorities(snapshots_df, day(0), day(3), quota),
            zip(["fast", "a", "z", "old"], [1.0, 1 / 3, 1 / 3, 0.0], expected_counts),
        )


def test_reorderings_include_only_moved_entries_from_complete_scans(spark):
    scans = [
        (0, [*"abcdxx"], None),
        (1, [*"dcba"], "broken"),
        (2, [None, *"dnabcx"], None),
    ]
    pages = (
        make_response("p", make_playlist_body(ids, next_token), run=day(n))
        for n, ids, next_token in scans
    )
    reorderings_df = collection.find_playlist_reorderings(
        make_playlist_responses_df(spark, *pages)
    )
    assert_rows_equal(reorderings_df, [("p", day(2), 2, "d", day(0), 4)])


def test_moved_rows_match_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(moves, "_LONGEST_STRETCH", 4)
    rng, input_rows, expected = Random(1), [], []
    for list_id in range(300):
        old_positions, new_positions = (
            sorted(rng.sample(range(9), 8)) for _ in range(2)
        )
        for _ in range(rng.randrange(4)):
            start, middle, end = sorted(rng.sample(range(9), 3))
            old_positions[start:end] = (
                old_positions[middle:end] + old_positions[start:middle]
            )
        rows = [
            (list_id, *positions) for positions in zip(old_positions, new_positions)
        ]
        subsets = (
            subset for size in range(8, 0, -1) for subset in combinations(rows, size)
        )
        unmoved_rows = next(
            subset for subset in subsets if list(subset) == sorted(subset)
        )
        input_rows += rows
        expected += set(rows) - set(unmoved_rows)
    positions_df = frame(spark, input_rows, "list long, old long, new long")
    assert_rows_equal(
        moves.find_moved_rows(positions_df, ["list"], "old", "new").select(
            *positions_df.columns
        ),
        expected,
    )
