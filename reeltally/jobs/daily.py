"""Daily pipeline that loads the warehouse table from the web API or from landed responses.

Stages run sequentially and each processes only its outstanding work. Runs are therefore idempotent
and can be retried after a failure at any stage without losing or duplicating rows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from reeltally.jobs.collect import publish_run
from reeltally.jobs.export import export_changed_dates
from reeltally.jobs.fetch import LandingZone, fetch_run, publish_fetched
from reeltally.sources.catalog import WarehouseTable
from reeltally.sources.console import report, show_preview
from reeltally.sources.keyed_tables import KeyedTable
from reeltally.sources.topics import Topic
from reeltally.sources.web_api import WebApi
from reeltally.streaming.ingest import ingest


@dataclass(frozen=True)
class OutputLocations:
    """Outputs of the daily job. ``state_folder`` holds its checkpoint, quarantine and reports."""

    topic: Topic
    table: KeyedTable
    warehouse: WarehouseTable
    state_folder: str


@dataclass(frozen=True)
class RunResult:
    """Status of a run: requests with no usable response and whether all messages were consumed."""

    unanswered: DataFrame | None = None
    is_drained: bool = True

    def announce(self) -> bool:
        """Print any outstanding work and return whether the run is complete."""
        pending_count = 0 if self.unanswered is None else self.unanswered.count()
        if pending_count:
            report(
                f"The run is incomplete: {pending_count} requests have no usable response."
            )
            show_preview(self.unanswered)
        if not self.is_drained:
            report("The run is incomplete: time ran out before all messages were read.")
        return self.is_drained and not pending_count


def run_day_from_api(
    run_date: date,
    api: WebApi,
    watched_df: DataFrame,
    landing: LandingZone,
    locations: OutputLocations,
    time_limit: float | None = None,
) -> RunResult:
    """Fetch and land the day's responses, then load the usable ones into the warehouse."""
    pending_df = fetch_run(api, watched_df, run_date, landing)
    publish_fetched(
        run_date, landing, locations.topic, f"{locations.state_folder}/outbox"
    )
    return RunResult(pending_df, _ingest_and_publish(locations, time_limit))


def run_day(
    run_date: date,
    playlist_responses: DataFrame,
    video_responses: DataFrame,
    locations: OutputLocations,
    time_limit: float | None = None,
) -> RunResult:
    """Run the daily pipeline on responses landed by another collector."""
    topic = locations.topic
    report_dir = f"{locations.state_folder}/unanswered"
    failed_df = publish_run(
        run_date, playlist_responses, video_responses, topic, report_dir
    )
    return RunResult(failed_df, _ingest_and_publish(locations, time_limit))


def _ingest_and_publish(locations: OutputLocations, time_limit: float | None) -> bool:
    """Ingest the topic, then export and register the table. Return whether the topic is drained."""
    topic = locations.topic
    table = locations.table
    warehouse = locations.warehouse
    state_dir = f"{locations.state_folder}/ingest"
    is_drained = ingest(
        warehouse.spark, topic, table, state_dir, time_limit, console_rows=0
    )
    export_changed_dates(table, warehouse.files)
    warehouse.register()
    return is_drained
