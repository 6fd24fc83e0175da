"""Command-line interface with one subcommand per job. See ``python -m reeltally --help``."""

import argparse
import inspect
import textwrap
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import collect, daily, export, fetch, maintenance, warehouse
from reeltally.jobs.topic import (
    archive_messages,
    read_archive,
    replay_topic,
    republish_snapshots,
)
from reeltally.plans.index import get_all_plans
from reeltally.schemas import WATCHED_PLAYLIST
from reeltally.session import build_session, metastore_settings
from reeltally.sources.catalog import WarehouseTable, query_database
from reeltally.sources.console import PREVIEW_ROWS, show_preview
from reeltally.sources.dated_folders import DatePartitionedFolder, read_export_lines
from reeltally.sources.keyed_tables import FolderTable, KeyedTable
from reeltally.sources.sql_tables import SqlTable
from reeltally.sources.topics import FolderTopic, KafkaTopic, Topic
from reeltally.sources.web_api import WebApi
from reeltally.streaming import delivery, ingest, monitors, responses
from reeltally.streaming.job import DEFAULT_TIME_LIMIT, StreamJob

# Exit code for a run that left pending requests or unconsumed messages and should be retried.
INCOMPLETE = 3

_MONITORS = {
    "archive": ingest.SnapshotArchive,
    "counter-changes": monitors.CounterChanges,
    "drop-resends": delivery.MessageDeduplicator,
    "hourly-activity": monitors.HourlyActivity,
    "late-messages": delivery.LateMessageRouter,
    "poll-bursts": monitors.PollBursts,
    "running-summary": monitors.RunningSummary,
    "trending": monitors.TrendingWindows,
}

_TRACKERS = {
    "growth": ingest.GrowthSinceStored,
    "latest-counters": ingest.LatestCounters,
}

_OPTIONS = {
    "--run-date": dict(
        required=True, type=date.fromisoformat, help="the run, as yyyy-mm-dd"
    ),
    "--watched": dict(required=True, help="Parquet list of the playlists to poll"),
    "--api-url": dict(required=True, help="base URL of the web API"),
    "--calls-per-second": dict(
        type=float, default=WebApi.calls_per_second, help="rate limit"
    ),
    "--landing": dict(required=True, help="folder of the landed API responses"),
    "--topic": dict(required=True, help="a folder, or kafka://<servers>/<topic>"),
    "--topic-partitions": dict(
        type=int, default=1, help="number of partitions of a Kafka topic"
    ),
    "--table": dict(required=True, help="the keyed table: a folder or a JDBC URL"),
    "--table-name": dict(
        default="videos", help="name of the keyed table in a SQL database"
    ),
    "--slices": dict(
        type=int, default=SqlTable.slices, help="most connections to a SQL database"
    ),
    "--batch-bytes": dict(
        type=int, help="bytes of a folder topic's files in one micro-batch"
    ),
    "--rows": dict(
        type=int, default=PREVIEW_ROWS, help="rows to show of each micro-batch"
    ),
    "--state": dict(required=True, help="folder for progress, quarantines and reports"),
    "--time-limit": dict(
        type=float, default=DEFAULT_TIME_LIMIT, help="seconds until it stops"
    ),
    "--follow": dict(
        action="store_true", help="wait for more messages when the topic is drained"
    ),
    "--archive": dict(required=True, help="folder of the poll archive"),
    "--delivery": dict(
        required=True, help="a name; a folder topic takes each delivery once"
    ),
    "--export": dict(required=True, help="folder of the exported text files"),
    "--mode": dict(choices=["overwrite", "append", "changed"], default="overwrite"),
    "--warehouse": dict(required=True, help="folder of the warehouse table"),
    "--format": dict(
        choices=["csv", "parquet", "orc"], default="csv", help="of the warehouse"
    ),
    "--database": dict(required=True, help="catalog database of the warehouse table"),
    "--name": dict(default=WarehouseTable.name, help="name of the warehouse table"),
    "--compact": dict(action="store_true", help="keep only each video's newest line"),
    "--catalog": dict(
        help="a catalog that the session has been given, if not its default one"
    ),
    "--sql": dict(default=f"SELECT * FROM {WarehouseTable.name}", help="the query"),
    "--data": dict(required=True, help="folder with one <table>.parquet per table"),
    "--set": dict(
        action="append", default=[], help="a plan's parameter, as in cutoff=2024-05-04"
    ),
    "--output": dict(
        help="new Parquet folder for the result; without it a preview is shown"
    ),
    "monitor": dict(choices=sorted(_MONITORS)),
    "tracker": dict(choices=sorted(_TRACKERS)),
    "plan": dict(
        choices=sorted(get_all_plans()), metavar="plan", help="one of those below"
    ),
}


@dataclass(frozen=True)
class _RunContext:
    """Builds job dependencies from parsed command-line arguments."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def secrets(self) -> dict:
        return tomllib.loads(self.args.secrets.read_text()) if self.args.secrets else {}

    def api(self) -> WebApi:
        if "api_key" not in self.secrets:
            raise SystemExit("Calling the API needs a --secrets file with an api_key.")
        return WebApi(
            self.args.api_url, self.secrets["api_key"], self.args.calls_per_second
        )

    def watched(self) -> DataFrame:
        return self.spark.read.schema(WATCHED_PLAYLIST).parquet(self.args.watched)

    def landing(self) -> fetch.LandingZone:
        return fetch.LandingZone(self.spark, self.args.landing)

    def responses(self) -> tuple[DataFrame, DataFrame]:
        return self.landing().responses(self.args.run_date)

    def topic(self) -> Topic:
        if not self.args.topic.startswith("kafka://"):
            return FolderTopic(self.spark, self.args.topic, self.args.batch_bytes)
        servers, _, name = self.args.topic.removeprefix("kafka://").partition("/")
        options = self.secrets.get("kafka", {})
        return KafkaTopic(
            self.spark, servers, name, self.args.topic_partitions, options
        )

    def table(self) -> KeyedTable:
        if not self.args.table.startswith("jdbc:"):
            return FolderTable(self.spark, self.args.table)
        properties = self.secrets.get("jdbc", {})
        name = self.args.table_name
        num_partitions = self.args.slices
        return SqlTable(self.spark, self.args.table, name, properties, num_partitions)

    def export(self) -> DatePartitionedFolder:
        return DatePartitionedFolder(self.spark, self.args.export)

    def warehouse(self) -> WarehouseTable:
        files = DatePartitionedFolder(self.spark, self.args.warehouse, self.args.format)
        return WarehouseTable(files, self.args.database, self.args.name)

    def locations(self) -> daily.OutputLocations:
        return daily.OutputLocations(
            self.topic(), self.table(), self.warehouse(), self.args.state
        )

    def stream(self, job: StreamJob, source_df: DataFrame) -> daily.RunResult:
        is_drained = job.run(
            source_df, follow=self.args.follow, time_limit=self.args.time_limit
        )
        return daily.RunResult(is_drained=is_drained)

    def stream_and_deliver(self, job: StreamJob) -> daily.RunResult:
        run_result = self.stream(job, self.topic().stream())
        if run_result.is_drained:
            self.deliver(job.result())
        return run_result

    def deliver(self, result_df: DataFrame) -> None:
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            show_preview(result_df)


def _fetch(run: _RunContext) -> daily.RunResult:
    """Fetch the watched playlists and their videos from the web API into the landing zone."""
    api, watched_df = run.api(), run.watched()
    return daily.RunResult(
        fetch.fetch_run(api, watched_df, run.args.run_date, run.landing())
    )


def _collect(run: _RunContext) -> daily.RunResult:
    """Publish one counter message per playlist entry in a run's landed responses."""
    report_dir = f"{run.args.state}/unanswered"
    failed_df = collect.publish_run(
        run.args.run_date, *run.responses(), run.topic(), report_dir
    )
    return daily.RunResult(failed_df)


def _ingest(run: _RunContext) -> daily.RunResult:
    """Insert the first message for each video into the keyed table."""
    job = ingest.FirstSeenIngest(run.spark, f"{run.args.state}/ingest", run.table())
    return run.stream(job, run.topic().stream())


def _tail(run: _RunContext) -> None:
    """Print new messages to the console."""
    delivery.tail(run.spark, run.topic(), run.args.time_limit, run.args.rows)


def _replay(run: _RunContext) -> None:
    """Decode every retained message."""
    run.deliver(replay_topic(run.topic()))


def _archive(run: _RunContext) -> None:
    """Append retained messages that are not yet in the poll archive."""
    archive_messages(run.topic().read(), run.args.archive)


def _refill(run: _RunContext) -> None:
    """Publish the poll archive to a topic."""
    republish_snapshots(
        read_archive(run.spark, run.args.archive), run.topic(), run.args.delivery
    )


def _backfill(run: _RunContext) -> None:
    """Insert archived videos that are missing from the keyed table."""
    maintenance.backfill(read_archive(run.spark, run.args.archive), run.table())


def _export(run: _RunContext) -> None:
    """Export the keyed table as CSV files partitioned by date."""
    if run.args.mode == "changed":
        export.export_changed_dates(run.table(), run.export())
    else:
        export.export_table(run.table(), run.export(), run.args.mode)


def _publish(run: _RunContext) -> None:
    """Register an export as the warehouse table and describe the table."""
    warehouse.publish_export(run.export(), run.warehouse())
    show_preview(run.warehouse().describe())


def _load_lines(run: _RunContext) -> None:
    """Load legacy append-mode exports into the warehouse, quarantining malformed lines."""
    lines = read_export_lines(run.spark, run.args.export)
    quarantine = f"{run.args.state}/bad_lines"
    load_fn = warehouse.compact_lines if run.args.compact else warehouse.publish_lines
    load_fn(lines, run.warehouse(), quarantine)


def _query(run: _RunContext) -> None:
    """Run a read-only SQL query against a catalog database."""
    run.deliver(
        query_database(run.spark, run.args.database, run.args.sql, run.args.catalog)
    )


def _daily(run: _RunContext) -> daily.RunResult:
    """Fetch one day of data from the web API, then publish, ingest, export and register it."""
    sources = run.api(), run.watched(), run.landing()
    return daily.run_day_from_api(
        run.args.run_date, *sources, run.locations(), run.args.time_limit
    )


def _daily_landed(run: _RunContext) -> daily.RunResult:
    """Run the daily job on responses that are already in the landing zone."""
    return daily.run_day(
        run.args.run_date, *run.responses(), run.locations(), run.args.time_limit
    )


def _watch(run: _RunContext) -> daily.RunResult:
    """Run a streaming monitor and output its result once the topic is drained."""
    job = _MONITORS[run.args.monitor](run.spark, f"{run.args.state}/{run.args.monitor}")
    return run.stream_and_deliver(job)


def _track(run: _RunContext) -> daily.RunResult:
    """Track changes to the topic's videos relative to their stored rows and output the result."""
    state_dir = f"{run.args.state}/{run.args.tracker}"
    job = _TRACKERS[run.args.tracker](run.spark, state_dir, run.table().read())
    return run.stream_and_deliver(job)


def _relay(run: _RunContext) -> daily.RunResult:
    """Stream video responses from the landing zone to the topic as counter messages."""
    job = responses.ResponsesToTopic(run.spark, f"{run.args.state}/relay", run.topic())
    return run.stream(job, run.landing().video_pages.stream())


def _plan(run: _RunContext) -> None:
    """Run a predefined plan on a directory of tables."""
    parameters = tomllib.loads("\n".join(run.args.set))
    run.deliver(get_all_plans()[run.args.plan](run.spark, run.args.data, **parameters))


_TOPIC = "--topic --topic-partitions --batch-bytes"
_TABLE = "--table --table-name --slices"
_API = "--run-date --watched --api-url --calls-per-second --landing"
_STREAM = "--state --follow --time-limit"
_WAREHOUSE = "--warehouse --format --database --name"
_DAILY = f"{_TOPIC} {_TABLE} {_WAREHOUSE} --state --time-limit"

_COMMANDS: dict[str, tuple[Callable[[_RunContext], daily.RunResult | None], str]] = {
    "fetch": (_fetch, _API),
    "collect": (_collect, f"--run-date --landing {_TOPIC} --state"),
    "ingest": (_ingest, f"{_TOPIC} {_TABLE} {_STREAM}"),
    "export": (_export, f"{_TABLE} --export --mode"),
    "publish": (_publish, f"--export {_WAREHOUSE}"),
    "daily": (_daily, f"{_API} {_DAILY}"),
    "daily-landed": (_daily_landed, f"--run-date --landing {_DAILY}"),
    "query": (_query, "--catalog --database --sql --output"),
    "load-lines": (_load_lines, f"--export {_WAREHOUSE} --state --compact"),
    "tail": (_tail, f"{_TOPIC} --time-limit --rows"),
    "replay": (_replay, f"{_TOPIC} --output"),
    "archive": (_archive, f"{_TOPIC} --archive"),
    "refill": (_refill, f"--archive {_TOPIC} --delivery"),
    "backfill": (_backfill, f"--archive {_TABLE}"),
    "watch": (_watch, f"monitor {_TOPIC} {_STREAM} --output"),
    "track": (_track, f"tracker {_TOPIC} {_TABLE} {_STREAM} --output"),
    "relay": (_relay, f"--landing {_TOPIC} {_STREAM}"),
    "plan": (_plan, "plan --data --set --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="reeltally")
    parser.add_argument(
        "--secrets", type=Path, help="TOML file with api_key, [jdbc] and [kafka]"
    )
    parser.add_argument(
        "--metastore", help="durable catalog: a thrift:// address or a folder"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    plan_parser = subcommands.choices["plan"]
    plan_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    plan_parser.epilog = "\n\n".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(plan), '    ')}"
        for name, plan in get_all_plans().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    settings = metastore_settings(args.metastore) if args.metastore else {}
    run_result = args.command(
        _RunContext(build_session("reeltally", settings=settings), args)
    )
    return 0 if run_result is None or run_result.announce() else INCOMPLETE
