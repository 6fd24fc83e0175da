"""Tests for the live API collector. The URL, API key and all responses are synthetic."""

import json
import sys
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest
import requests
from pyspark import cloudpickle
from pyspark.sql import functions as F

from reeltally.jobs.daily import OutputLocations, run_day_from_api
from reeltally.jobs.fetch import LandingZone, fetch_run
from reeltally.jobs.topic import replay_topic
from reeltally.operators.responses import VIDEOS, get_latest_details, parse_responses
from reeltally.reports.collection import (
    compute_lookup_savings,
    summarize_response_health,
    audit_scans,
    find_uncollected_videos,
)
from reeltally.schemas import WATCHED_PLAYLIST
from reeltally.sources.tables import read_table
from reeltally.sources.web_api import (
    HttpTransport,
    RateLimitedClient,
    WebApi,
    fetch_video_pages,
)
from tests.builders import RUN_DATE, day, frame, make_playlist_body
from tests.comparing import assert_rows_equal

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Responses for each (playlist ID, page token) in call order; further calls repeat the last one.
SCRIPTED_RESPONSES = {
    ("shaky", None): [
        (None, None),
        (200, '{"items": ['),
        (200, make_playlist_body(["a", "b"], "t")),
    ],
    ("shaky", "t"): [(200, make_playlist_body(["a", "gone", None]))],
    ("looping", None): [(200, make_playlist_body(["c"], "t"))],
    ("looping", "t"): [(200, make_playlist_body([], "t"))],
    ("down", None): [(503, "busy")],
    ("deleted", None): [(404, "{}")],
}


class ScriptedTransport:
    """Fake transport that returns ``SCRIPTED_RESPONSES`` for playlists and one video per lookup page."""

    def __init__(self):
        self.calls = Counter()

    def __call__(self, url, params, timeout):
        assert params["key"] == "made-up" and timeout > 0
        token = params.get("pageToken")
        if url == "https://api.invalid/v3/videos":
            found_ids = sorted(set(params["id"].split(",")) - {"gone"})
            index = int(token or 0)
            pagination = (
                {"nextPageToken": str(index + 1)} if index + 1 < len(found_ids) else {}
            )
            items = [
                {"id": video_id, "statistics": {"viewCount": "7"}}
                for video_id in found_ids[index:][:1]
            ]
            return 200, json.dumps({"items": items, **pagination})
        page_key = params["playlistId"], token
        self.calls[page_key] += 1
        return SCRIPTED_RESPONSES[page_key][: self.calls[page_key]][-1]


class FirstPageOnlyTransport(ScriptedTransport):
    """Fake transport that returns HTTP 503 for every page after the first."""

    def __call__(self, url, params, timeout):
        if "pageToken" in params:
            return 503, "busy"
        return super().__call__(url, params, timeout)


API = WebApi(
    "https://api.invalid/v3/",
    key="made-up",
    calls_per_second=1000,
    tasks=1,
    backoff_seconds=0,
    open_transport=ScriptedTransport,
)


def test_fetch_records_every_attempt_and_rerun_retries_only_pending_requests(
    spark, tmp_path
):
    rows = [
        ("shaky", None),
        ("shaky", RUN_DATE),
        ("looping", RUN_DATE),
        ("down", RUN_DATE),
        ("deleted", RUN_DATE),
    ]
    watched_df = frame(spark, [*rows, ("not yet", day(1))], WATCHED_PLAYLIST)
    landing_zone = LandingZone(spark, str(tmp_path))
    fetch_run(replace(API, tasks=2), watched_df, RUN_DATE, landing_zone)
    pending_df = fetch_run(API, watched_df, RUN_DATE, landing_zone)
    assert_rows_equal(
        pending_df, [("playlist", "down", None), ("playlist", "deleted", None)]
    )

    pages_df = read_table(spark, landing_zone.path, "playlist_pages")
    lookups_df = read_table(spark, landing_zone.path, "video_pages")
    assert_rows_equal(
        pages_df.groupBy("playlist_id").count(),
        [("shaky", 4), ("looping", 2), ("down", 2 * API.attempts), ("deleted", 2)],
    )
    assert_rows_equal(
        audit_scans(watched_df, pages_df).select("playlist_id", "status"),
        [
            ("shaky", "complete"),
            ("looping", "loop"),
            ("down", "broken"),
            ("deleted", "broken"),
        ],
    )
    details_df = get_latest_details(parse_responses(lookups_df, VIDEOS))
    assert_rows_equal(
        details_df.select("video_id", "views"), [("a", 7), ("b", 7), ("c", 7)]
    )
    assert_rows_equal(
        find_uncollected_videos(pages_df, lookups_df),
        [(RUN_DATE, "gone", 1, 1, "not_returned")],
    )


def test_batched_lookup_response_is_stored_once_and_unmodified(spark, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path))
    fetch_run(
        API, frame(spark, [("shaky", None)], WATCHED_PLAYLIST), RUN_DATE, landing_zone
    )
    _, lookups_df = landing_zone.responses(RUN_DATE)
    base_params = {"key": "made-up", "id": "a,b,gone"}
    expected_bodies = [
        ScriptedTransport()(
            "https://api.invalid/v3/videos", {**base_params, **page_params}, 1
        )[1]
        for page_params in ({}, {"pageToken": "1"})
    ]
    assert_rows_equal(
        lookups_df.select("requested_ids", "body"),
        [(["a", "b", "gone"], body) for body in expected_bodies],
    )
    assert_rows_equal(
        summarize_response_health(lookups_df, VIDEOS).select("responses"), [(2,)]
    )
    assert_rows_equal(
        compute_lookup_savings(lookups_df).select("calls", "videos"), [(2, 3)]
    )


def test_fetch_parses_each_stored_response_once(spark, tmp_path, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda: parse_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        "reeltally.jobs.fetch.parse_responses",
        lambda responses_df, endpoint: parse_responses(
            responses_df.filter(counting_udf()), endpoint
        ),
    )
    watched_df = frame(spark, [("shaky", None), ("looping", None)], WATCHED_PLAYLIST)
    landing_zone = LandingZone(spark, str(tmp_path))
    for transport in (FirstPageOnlyTransport, ScriptedTransport):
        parse_count.value = 0
        fetch_run(
            replace(API, open_transport=transport), watched_df, RUN_DATE, landing_zone
        )
        assert parse_count.value == sum(
            responses_df.count() for responses_df in landing_zone.responses(RUN_DATE)
        )


def test_task_requests_first_pages_then_continuation_pages_in_id_order(spark):
    rows = [
        (["d"], None, None),
        (["b"], "1", []),
        (["a"], "2", []),
        (["c"], None, None),
    ]
    schema = "ids array<string>, page_token string, answered_tokens array<string>"
    attempts_df = fetch_video_pages(
        replace(API, videos_per_call=1), frame(spark, rows, schema)
    )
    assert [row.requested_id for row in attempts_df.collect()] == ["c", "d", "a", "b"]


@pytest.mark.parametrize(
    "limits, call_times",
    [
        ({"calls_per_second": 2, "tasks": 4}, [0, 2, 4, 6]),
        ({"backoff_seconds": 1}, [0, 1, 3, 7]),
    ],
)
def test_tasks_share_the_rate_limit_and_retries_back_off(
    monkeypatch, limits, call_times
):
    sleep_durations = []
    fake_clock = SimpleNamespace(
        sleep=sleep_durations.append, monotonic=lambda: sum(sleep_durations)
    )
    monkeypatch.setattr("reeltally.sources.web_api.time", fake_clock)
    client = RateLimitedClient(replace(API, **limits), "playlistItems")
    assert [
        fake_clock.monotonic() for _ in client.all_pages({"playlistId": "down"})
    ] == call_times


def test_api_key_is_not_leaked_in_errors_or_repr(monkeypatch):
    def fake_get(_session, url, params, timeout):
        if url == "slow":
            raise requests.Timeout(f"{url}?key={params['key']} after {timeout}")
        return SimpleNamespace(status_code=200, content="\N{PEAR}".encode())

    monkeypatch.setattr(requests.Session, "get", fake_get)
    assert HttpTransport()("slow", {"key": "made-up"}, 1) == (None, None)
    assert HttpTransport()("fast", {"key": "made-up"}, 1) == (200, "\N{PEAR}")
    assert "made-up" not in repr(API)
