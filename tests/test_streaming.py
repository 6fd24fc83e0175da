"""Tests that streaming results do not depend on batch boundaries, restarts, failures or replays."""

import time

import pytest

from reeltally.jobs.fetch import LandingZone
from reeltally.plans import streams, streams_sql
from reeltally.sources.row_writers import make_row_writer
from reeltally.sources.stores import BatchTable, VersionedTable
from reeltally.sources.topics import FolderTopic
from reeltally.streaming import delivery
from reeltally.streaming.job import StreamJob, catch_up
from reeltally.streaming.replay import replay
from reeltally.streaming.responses import EntryLookupJoin, ResponsesToTopic
from tests.builders import (
    at,
    day,
    make_message,
    make_messages_df,
    make_playlist_body,
    make_playlist_responses_df,
    make_response,
    make_video_body,
    make_video_item,
    make_video_responses_df,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.failures import fail_once

BATCH_APPEND = BatchTable, "append"
UPSERT = VersionedTable, "upsert"
REPLACE = VersionedTable, "replace"


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def send(spark, topic):
    delivery_ids = iter(range(100))
    return lambda *values: topic.publish(
        make_messages_df(spark, *values).coalesce(1), str(next(delivery_ids))
    )


@pytest.mark.parametrize(
    "name, steps",
    [
        ("stream_counter_changes", [BATCH_APPEND, UPSERT]),
        ("stream_drop_resends", [BATCH_APPEND]),
        ("stream_enrich_first_seen", [BATCH_APPEND]),
        ("stream_entry_lookup", [BATCH_APPEND, UPSERT]),
        ("stream_fan_out", [BATCH_APPEND]),
        ("stream_hourly_activity", [UPSERT]),
        ("stream_late_messages", [BATCH_APPEND, REPLACE]),
        ("stream_latest_upsert", [UPSERT]),
        ("stream_poll_bursts", [UPSERT]),
        ("stream_responses_to_topic", [(FolderTopic, "publish")]),
        ("stream_running_summary", [REPLACE]),
        ("stream_trending_windows", [BATCH_APPEND, REPLACE]),
    ],
)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, odd_dir, monkeypatch, name, steps
):
    original_run = StreamJob.run
    failures_by_part = iter([[], steps, [], []])

    def run_with_failures(job, *inputs, time_limit):
        for step in next(failures_by_part):
            with fail_once(*step):
                original_run(job, *inputs)
        return original_run(job, *inputs)

    monkeypatch.setattr(StreamJob, "run", run_with_failures)
    result_df = getattr(streams, name)(spark, odd_dir, parts=4)
    assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))


@pytest.mark.parametrize(
    "name", ["stream_hourly_activity", "stream_ingest_first_seen", "stream_poll_bursts"]
)
def test_long_running_query_matches_reference_sql(spark, odd_dir, monkeypatch, name):
    def run_without_restart(job, *inputs, time_limit):
        (query,) = spark.streams.active or [job.start(*inputs, follow=True)]
        catch_up(query)
        return True

    monkeypatch.setattr(StreamJob, "run", run_without_restart)
    try:
        result_df = getattr(streams, name)(spark, odd_dir, parts=4)
    finally:
        for query in spark.streams.active:
            query.stop()
    assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))


def test_tail_prints_only_new_messages_without_truncation(
    spark, topic, send, tmp_path, capsys
):
    send(make_message("retained"))
    job = delivery.LiveTail(spark, str(tmp_path / "job"), keep_transcript=True)
    query = job.start(topic.stream(from_latest=True), follow=True)
    try:
        send(make_message("new", title="uncut " * 20))
        catch_up(query)
    finally:
        query.stop()
    stdout = capsys.readouterr().out
    assert "uncut " * 20 in stdout and "retained" not in stdout
    assert_rows_equal(job.result().select("video_id"), [("new",)])


def test_row_writer_error_fails_batch_and_restart_recovers(
    spark, topic, send, tmp_path
):
    output_dir = tmp_path / "received"
    writer = make_row_writer(
        lambda row: (output_dir / str(row.msg_offset)).write_text(str(row.video_id))
    )
    job = delivery.FanOut(spark, str(tmp_path / "job"), writer)
    send(make_message("a"), b"oops")
    with pytest.raises(Exception, match="FileNotFoundError"):
        job.run(topic.stream())
    output_dir.mkdir()
    job.run(topic.stream())
    assert {file.name: file.read_text() for file in output_dir.iterdir()} == {
        "0": "a",
        "1": "None",
    }
    assert_rows_equal(job.result().select("msg_offset"), [(0,), (1,)])


def test_late_and_on_time_messages_are_routed_to_separate_sinks(
    spark, topic, send, tmp_path
):
    job = delivery.LateMessageRouter(spark, str(tmp_path / "job"))
    for batch in ([at(3601)], [None], [at(1), at(0)]):
        send(*(make_message(time=event_time) for event_time in batch))
        job.run(topic.stream())
    assert_rows_equal(job.result(), [(3, "v", at(0), at(3601), 3601)])
    assert_rows_equal(job.timely().select("msg_offset"), [(0,), (2,)])


def test_late_arriving_lookup_with_earlier_event_time_replaces_match(spark, tmp_path):
    entries_df = make_playlist_responses_df(
        spark, make_response("p", make_playlist_body(["v"]), time=at(10))
    )
    lookups_df = make_video_responses_df(
        spark,
        *(
            make_response("v", make_video_body(make_video_item("v", n)), time=at(n))
            for n in (910, 10, 9)
        ),
    )
    job = EntryLookupJoin(spark, str(tmp_path / "job"))
    joined_df = replay(job, entries_df, lookups_df, position="response_id", parts=3)
    assert_rows_equal(joined_df, [(1, 1, "p", "v", 2, at(10), 10)])


def test_stream_quarantines_invalid_responses(spark, topic, tmp_path):
    responses_df = make_video_responses_df(
        spark,
        make_response("v", "busy", status=429),
        make_response("v", make_video_body()),
    )
    job = ResponsesToTopic(spark, str(tmp_path / "job"), topic)
    assert_rows_equal(replay(job, responses_df, position="response_id", parts=1), [])
    assert_rows_equal(
        job.rejected().select("response_id", "body", "reason"),
        [(1, "busy", "http_error")],
    )


def test_tail_reports_omitted_row_count(spark, topic, send, capsys):
    delivery.tail(
        spark, topic, console_rows=2, during=lambda: send(*[make_message("shown")] * 5)
    )
    stdout = capsys.readouterr().out
    assert "5 rows, 3 not shown" in stdout and stdout.count("|shown") == 2


def corrupt_intermediate_partition(root_dir):
    """Corrupt the Parquet files in the ``day(-180)`` partition so that any read of it fails."""
    files = list(root_dir.rglob(f"*={day(-180)}/*.parquet"))
    assert files
    for file in files:
        file.write_text("not Parquet")


def test_year_old_lookup_does_not_scan_intermediate_partitions(spark, tmp_path):
    job = EntryLookupJoin(spark, str(tmp_path / "job"))
    landing_zone = LandingZone(spark, str(tmp_path))
    logs = landing_zone.playlist_pages, landing_zone.video_pages
    playlist_responses = (
        make_response("p", make_playlist_body(["v"]), time=at(-1, days))
        for days in (-365, -179, 0)
    )
    logs[0].append(make_playlist_responses_df(spark, *playlist_responses), "entries")
    job.run(*(log.stream() for log in logs))
    corrupt_intermediate_partition(tmp_path / "job")
    late_lookups = (
        make_response("v", make_video_body(make_video_item("v")), time=at(1, days))
        for days in (-365, 0)
    )
    logs[1].append(make_video_responses_df(spark, *late_lookups), "lookups")
    job.run(*(log.stream() for log in logs))
    assert_rows_equal(job.result().select("looked_up_at"), [(at(1, -365),), (at(1),)])
