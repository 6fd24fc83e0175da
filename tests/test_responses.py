"""Tests for response parsing and pagination. The malformed response bodies are synthetic."""

import json
from random import Random

import pytest

from reeltally.jobs.collect import flatten_playlist_pages, publish_run
from reeltally.operators.messages import decode_messages
from reeltally.operators.page_chains import SHORT_SCAN_PAGES, traverse_page_chains
from reeltally.operators.playlists import get_playlist_entries
from reeltally.operators.responses import (
    PLAYLISTS,
    VIDEOS,
    get_latest_details,
    parse_responses,
)
from reeltally.sources.topics import FolderTopic
from tests.builders import (
    RUN_DATE,
    at,
    frame,
    make_playlist_body,
    make_playlist_responses_df,
    make_response,
    make_video_body,
    make_video_item,
    make_video_responses_df,
)
from tests.comparing import assert_rows_equal

PAGE_SCHEMA = (
    "run_date date, playlist_id string, page_token string, next_page_token string, "
    "video_ids array<string>"
)


def follow_page_chain(playlist_id, pages):
    """Traverse one scan's pages in pure Python; ``pages`` maps a token to (next token, video IDs)."""
    tokens = [None] if None in pages else []
    while tokens and pages[tokens[-1]][0] in pages.keys() - set(tokens):
        tokens.append(pages[tokens[-1]][0])
    entry_offset = 0
    for page_no, token in enumerate(tokens, 1):
        final_next_token = pages[tokens[-1]][0]
        status = (
            "complete"
            if final_next_token is None
            else "loop" if final_next_token in pages else "broken"
        )
        yield RUN_DATE, playlist_id, status, page_no, entry_offset, pages[token][1]
        entry_offset += len(pages[token][1])


@pytest.mark.parametrize("short_scan_pages", [0, 6, SHORT_SCAN_PAGES])
def test_both_traversal_strategies_match_reference_implementation(
    spark, short_scan_pages
):
    rng = Random(3)
    scans = {}
    for scan_no in range(120):
        tokens = [None, *rng.sample(["", ">", *"abcdefghijklmnop"], rng.randrange(17))]
        next_tokens = [*tokens[1:], rng.choice([None, None, "lost", *tokens[-3:]])]
        scans[f"p{scan_no}"] = {
            token: (
                rng.choice([next_token] * 20 + tokens[:2]),
                ["v"] * rng.randrange(3),
            )
            for token, next_token in zip(tokens, next_tokens)
            if rng.random() > 0.03
        }
    rows = [
        (RUN_DATE, playlist_id, token, *page)
        for playlist_id in scans
        for token, page in scans[playlist_id].items()
    ]
    expected = [
        row
        for playlist_id, pages in scans.items()
        for row in follow_page_chain(playlist_id, pages)
    ]
    assert {row[2] for row in expected} == {"complete", "loop", "broken"}
    assert_rows_equal(
        traverse_page_chains(frame(spark, rows, PAGE_SCHEMA), short_scan_pages),
        expected,
    )


def test_page_chain_has_no_length_limit(spark):
    tokens = [None, *map(str, Random(1).sample(range(10**6), SHORT_SCAN_PAGES + 5))]
    pages = [
        make_response("p", make_playlist_body([f"v{page_no}"], next_token), token)
        for page_no, (token, next_token) in enumerate(
            zip(tokens, [*tokens[1:], None]), 1
        )
    ]
    entries_df = get_playlist_entries(
        parse_responses(make_playlist_responses_df(spark, *pages), PLAYLISTS)
    )
    assert_rows_equal(
        entries_df, [(RUN_DATE, "p", n, n, f"v{n}") for n in range(1, len(tokens) + 1)]
    )


def test_invalid_responses_are_quarantined_once_and_malformed_items_keep_position(
    spark, tmp_path
):
    mixed_items = [
        1,
        None,
        [],
        {"contentDetails": 5},
        {"contentDetails": {"videoId": "v"}},
    ]
    malformed_bodies = [
        None,
        "<html>",
        "{}",
        '{"items": {}}',
        '{"items": "[]"}',
        '{"items": []} x',
    ]
    responses_df = make_playlist_responses_df(
        spark,
        make_response("p", json.dumps({"items": mixed_items})),
        make_response("p", None, status=None),
        make_response("p", make_playlist_body(["v"]), status=503),
        *(make_response("p", body) for body in malformed_bodies),
    )
    quarantine_path = str(tmp_path / "quarantine")
    flatten_playlist_pages(responses_df, quarantine_path)
    entries_df = flatten_playlist_pages(responses_df, quarantine_path)

    assert_rows_equal(
        entries_df.select("item_no", "video_id"), enumerate([None] * 4 + ["v"], 1)
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("body", "reason"),
        [(None, "no_answer"), (make_playlist_body(["v"]), "http_error")]
        + [(body, "bad_body") for body in malformed_bodies],
    )


def test_missing_counters_default_to_zero_and_invalid_values_to_null(spark):
    items = [
        {"id": "bare"},
        {
            "id": "junk",
            "statistics": {"viewCount": "x", "likeCount": 4, "commentCount": None},
        },
        {
            "snippet": [1, {"title": "no"}],
            "id": "misshapen",
            "statistics": {"viewCount": "5"},
        },
        make_video_item(None),
        make_video_item("huge", 10**1500),
        make_video_item(10**1500),
        json.dumps(make_video_item("a string is no item")),
    ]
    responses_df = make_video_responses_df(
        spark, make_response("v", make_video_body(*items))
    )
    assert_rows_equal(
        get_latest_details(parse_responses(responses_df, VIDEOS)).drop(
            "run_date", "input_time"
        ),
        [
            ("bare", None, 0, 0, 0),
            ("junk", None, None, 4, 0),
            ("misshapen", None, 5, 0, 0),
            ("huge", "t", None, 0, 0),
            (str(10**1500), "t", 1, 0, 0),
        ],
    )


def test_collector_publishes_each_entry_and_reports_unanswered_requests(
    spark, tmp_path
):
    playlist_responses_df = make_playlist_responses_df(
        spark,
        make_response(
            "p", make_playlist_body(["twice", "gone", "failed", None, "twice"], "t")
        ),
        make_response("p", None, token="t", status=None),
    )
    video_responses_df = make_video_responses_df(
        spark,
        make_response("twice", "oops", status=500),
        make_response(
            "twice", make_video_body(make_video_item("twice", "2")), time=at(2)
        ),
        make_response(
            "twice", make_video_body(make_video_item("twice", "1")), time=at(1)
        ),
        make_response("twice", make_video_body(), time=at(3)),
        make_response("gone", make_video_body()),
        make_response("failed", "oops", status=500),
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    empty_responses_df = make_video_responses_df(spark)
    for responses_df in (empty_responses_df, video_responses_df, video_responses_df):
        unanswered_df = publish_run(
            RUN_DATE,
            playlist_responses_df,
            responses_df,
            topic,
            str(tmp_path / "reports"),
        )

    assert_rows_equal(
        decode_messages(topic.read()).select("video_id", "views"), [("twice", 2)] * 2
    )
    assert_rows_equal(
        unanswered_df.select("endpoint", "subject", "page_token"),
        [("playlist", "p", "t"), ("video", "failed", None)],
    )
