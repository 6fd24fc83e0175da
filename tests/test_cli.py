"""End-to-end CLI tests, from responses in the landing zone to SQL query results."""

import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

from reeltally import cli
from reeltally.jobs.fetch import LandingZone, land_responses
from reeltally.schemas import WATCHED_PLAYLIST
from tests.builders import (
    day,
    frame,
    make_playlist_body,
    make_playlist_responses_df,
    make_response,
    make_video_body,
    make_video_item,
    make_video_responses_df,
)
from tests.comparing import assert_rows_equal
from tests.test_web_api import FirstPageOnlyTransport, ScriptedTransport

VIDEO_ROW = ("v", "a, b", 7, 0, 0, day(0))
DAILY_ARGS = "@topic @table @warehouse @state --database test_cli"


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that expands ``@name`` to ``--name=<tmp_path>/name``."""
    landing = LandingZone(spark, str(tmp_path / "landing"))
    playlist_pages = make_playlist_responses_df(
        spark, make_response("p", make_playlist_body(["v", "v", "failed"]))
    )
    video_pages = make_video_responses_df(
        spark,
        make_response("v", make_video_body(make_video_item("v", "7", "a, b"))),
        make_response("failed", None, status=None),
    )
    land_responses(landing.playlist_pages, playlist_pages, day(0))
    land_responses(landing.video_pages, video_pages, day(0))

    def run_command(command_line, *extra_args):
        args = [
            f"--{arg[1:]}={tmp_path / arg[1:]}" if arg[0] == "@" else arg
            for arg in command_line.split()
        ]
        return cli.main([*args, *extra_args])

    yield run_command
    spark.sql("DROP DATABASE IF EXISTS test_cli CASCADE")


def test_runs_pipeline_stages_individually(spark, run, tmp_path, capsys):
    assert run("collect --run-date 2024-03-10 @landing @topic @state") == cli.INCOMPLETE
    assert run("ingest @topic @table @state") == 0
    assert run("export @table @export") == 0
    assert run("publish @export @warehouse --format parquet --database test_cli") == 0
    assert run("query --database test_cli @output") == 0
    assert_rows_equal(spark.read.parquet(str(tmp_path / "output")), [VIDEO_ROW])

    capsys.readouterr()
    assert run("replay @topic") == 0
    assert capsys.readouterr().out.count("a, b") == 2
    assert run("watch drop-resends @topic @state") == 0
    assert capsys.readouterr().out.count("a, b") == 1
    assert run("tail @topic --time-limit 0.5") == 0


def test_daily_job_output_is_queryable(spark, run, tmp_path):
    run(f"daily-landed --run-date 2024-03-10 @landing {DAILY_ARGS}")
    run("query --database test_cli @output --sql", "SELECT max(views) AS v FROM videos")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "output")), [(7,)])


def test_restores_table_and_topic_from_archive(spark, run, tmp_path):
    run("collect --run-date 2024-03-10 @landing @topic @state")
    run("archive @topic @archive")
    run("backfill @archive @table")
    run("refill @archive --delivery all --topic", str(tmp_path / "refilled"))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "table")), [VIDEO_ROW])
    assert spark.read.parquet(str(tmp_path / "refilled")).count() == 2


def test_relays_responses_and_tracks_latest_counters(spark, run, tmp_path):
    run("relay @landing @topic @state")
    run("ingest @topic @table @state")
    run("track latest-counters @topic @table @state @output")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "output")).drop("msg_offset"), [VIDEO_ROW]
    )


def test_loads_legacy_exports(spark, run, tmp_path):
    partition_dir = tmp_path / "export" / "updated_at=2024-03-10"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.csv").write_text('v,old,1,0,0\nv,"a, b",7,0,0\n')
    assert (
        run("load-lines @export @warehouse @state --database test_cli --compact") == 0
    )
    assert_rows_equal(spark.table("test_cli.videos"), [VIDEO_ROW])


def test_plan_runs_on_landing_directory(run, tmp_path, capsys):
    assert run("plan unavailable_videos --data", str(tmp_path / "landing")) == 0
    assert "|failed|" in capsys.readouterr().out


def test_plan_accepts_parameters(spark, run, odd_dir, tmp_path):
    date_args = "--set first_date=2024-03-10 --set last_date=2024-03-11"
    run(f"plan warehouse_date_range {date_args} @output --data", odd_dir)
    totals = spark.read.parquet(str(tmp_path / "output"))
    assert_rows_equal(totals.select("updated_at"), [(day(0),), (day(1),)])


def test_fetch_requires_api_key(run):
    with pytest.raises(SystemExit, match="api_key"):
        run(
            "fetch --run-date 2024-03-10 @watched @landing --api-url https://api.invalid"
        )


def test_exit_code_reports_incomplete_requests(spark, run, tmp_path, monkeypatch):
    # Dummy API key for this test.
    (tmp_path / "secrets").write_text('api_key = "made-up"')
    frame(spark, [("looping", None)], WATCHED_PLAYLIST).write.parquet(
        str(tmp_path / "watched")
    )
    source_args = (
        "--run-date 2024-03-11 @watched @landing --api-url https://api.invalid/v3"
    )
    api_factory = partial(cli.WebApi, backoff_seconds=0, tasks=1)
    monkeypatch.setattr(
        cli, "WebApi", partial(api_factory, open_transport=FirstPageOnlyTransport)
    )
    assert run(f"@secrets fetch {source_args}") == cli.INCOMPLETE
    monkeypatch.setattr(
        cli, "WebApi", partial(api_factory, open_transport=ScriptedTransport)
    )
    assert run(f"@secrets daily {source_args} {DAILY_ARGS}") == 0
    assert_rows_equal(spark.table("test_cli.videos").select("video_id"), [("c",)])


def test_timed_out_monitor_reports_incomplete_and_writes_no_output(run, tmp_path):
    run("collect --run-date 2024-03-10 @landing @topic @state")
    run("relay @landing @topic @state")
    watch_command = "watch running-summary @topic @state @output"
    assert run(f"{watch_command} --batch-bytes 1 --time-limit 0.001") == cli.INCOMPLETE
    assert not (tmp_path / "output").exists()
    assert run(watch_command) == 0 and (tmp_path / "output").exists()


def test_metastore_persists_table_across_processes(tmp_path, monkeypatch):
    def run_in_subprocess(command_line):
        command = [
            sys.executable,
            "-m",
            "reeltally",
            "--metastore",
            "metastore",
            *command_line.split(),
        ]
        result = subprocess.run(
            command, cwd=tmp_path, capture_output=True, text=True, timeout=300
        )
        assert result.returncode == 0, result.stderr
        return result.stdout

    monkeypatch.setenv("PYTHONPATH", str(Path(cli.__file__).parents[1]))
    partition_dir = tmp_path / "export" / "updated_at=2024-03-10"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.csv").write_text('v,"a, b",7,0,0\n')
    run_in_subprocess("publish --export export --warehouse export --database durable")
    assert "|a, b " in run_in_subprocess("query --database durable")
