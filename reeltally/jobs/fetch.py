"""Live collector that lands API responses for watched playlists and publishes them as messages.

Both steps process only outstanding work, so rerunning them recovers from an outage.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.jobs.collect import filter_by_run_date
from reeltally.operators.messages import encode_messages
from reeltally.operators.open_requests import find_pending_requests
from reeltally.operators.playlists import join_video_details
from reeltally.operators.responses import (
    PLAYLISTS,
    VIDEOS,
    get_first_requested_details,
    parse_responses,
    flatten_playlist_items,
    requested_ids,
)
from reeltally.schemas import PLAYLIST_RESPONSE, VIDEO_RESPONSE
from reeltally.scratch import materialize
from reeltally.sources.folders import exists, list_folder, make_folder
from reeltally.sources.stores import BatchTable, SegmentLog
from reeltally.sources.topics import Topic
from reeltally.sources.web_api import WebApi, fetch_playlist_pages, fetch_video_pages

_ENTRY_KEY = ["response_id", "item_no"]
_PAGINATION_COLUMNS = ["page_token", "next_page_token", "reason"]


@dataclass(frozen=True)
class LandingZone:
    """Directory that stores every raw API response."""

    spark: SparkSession
    path: str

    @property
    def playlist_pages(self) -> SegmentLog:
        path = f"{self.path}/playlist_pages.parquet"
        return SegmentLog(self.spark, path, PLAYLIST_RESPONSE, position="response_id")

    @property
    def video_pages(self) -> SegmentLog:
        path = f"{self.path}/video_pages.parquet"
        return SegmentLog(self.spark, path, VIDEO_RESPONSE, position="response_id")

    def responses(self, run_date: date) -> tuple[DataFrame, DataFrame]:
        """Read one run's playlist and video responses, scanning only that date's files."""
        return _read_landed_responses(
            self.playlist_pages, run_date
        ), _read_landed_responses(self.video_pages, run_date)


def _read_landed_responses(log: SegmentLog, run_date: date) -> DataFrame:
    return filter_by_run_date(log.read(prefix=run_date.isoformat()), run_date)


def land_responses(log: SegmentLog, responses: DataFrame, run_date: date) -> None:
    """Append responses to the log as a new segment prefixed with the run date."""
    segment_name = f"{run_date.isoformat()}.{len(log.names())}"
    log.append(responses.withColumn("run_date", F.lit(run_date)), segment_name)


def fetch_run(
    api: WebApi, watched_df: DataFrame, run_date: date, landing: LandingZone
) -> DataFrame:
    """Fetch and land the run's missing responses for active playlists and their videos.

    Video ids are deduplicated across playlist entries, and successful requests are not repeated.
    Returns the ``endpoint``, ``subject`` and ``page_token`` of the requests that are still pending.
    """
    since = F.col("watched_since")
    active_df = watched_df.filter(since.isNull() | (since <= run_date)).select(
        "playlist_id"
    )

    def fetch_missing(
        log: SegmentLog,
        ids_df: DataFrame,
        fetch_pages: Callable,
        extract_links: Callable,
    ) -> DataFrame:
        """Land missing responses for ``ids_df``. Return all responses' links, parsing each once."""
        existing_df = materialize(extract_links(_read_landed_responses(log, run_date)))
        start_position = log.next_position() or 0
        land_responses(
            log,
            fetch_pages(api, find_pending_requests(ids_df, existing_df, F.col("ids"))),
            run_date,
        )
        new_df = _read_landed_responses(log, run_date).filter(
            F.col(log.position) >= start_position
        )
        return existing_df.union(materialize(extract_links(new_df)))

    playlists_df = fetch_missing(
        landing.playlist_pages, active_df, fetch_playlist_pages, _extract_playlist_links
    )
    video_ids_df = materialize(playlists_df.select(F.explode("video_ids")).distinct())
    videos_df = fetch_missing(
        landing.video_pages, video_ids_df, fetch_video_pages, _extract_video_links
    )

    pending_by_endpoint = {
        PLAYLISTS: find_pending_requests(active_df, playlists_df, F.col("ids")),
        VIDEOS: find_pending_requests(video_ids_df, videos_df, F.col("ids")),
    }
    subject = F.explode("ids").alias("subject")
    pending_playlists_df, pending_videos_df = (
        df.select(F.lit(endpoint.name).alias("endpoint"), subject, "page_token")
        for endpoint, df in pending_by_endpoint.items()
    )
    return materialize(pending_playlists_df.union(pending_videos_df))


def _extract_playlist_links(responses: DataFrame) -> DataFrame:
    """Extract the requested ids, pagination columns and video ids from playlist responses."""
    ids = F.array("playlist_id")
    video_ids = F.col("items.contentDetails.videoId")
    parsed_df = parse_responses(responses, PLAYLISTS)
    return parsed_df.select(
        ids.alias("ids"), *_PAGINATION_COLUMNS, video_ids.alias("video_ids")
    )


def _extract_video_links(responses: DataFrame) -> DataFrame:
    return parse_responses(responses, VIDEOS).select(
        requested_ids().alias("ids"), *_PAGINATION_COLUMNS
    )


def publish_fetched(
    run_date: date, landing: LandingZone, topic: Topic, outbox_dir: str
) -> None:
    """Publish one message for each unpublished playlist entry with matching video details.

    Entries are written to an outbox first, so each is selected only once and a failed delivery is
    retried with the same delivery id.
    """
    spark = landing.spark
    run_dir = f"{outbox_dir}/{run_date.isoformat()}"
    playlists_df, videos_df = landing.responses(run_date)
    entries_df = flatten_playlist_items(parse_responses(playlists_df, PLAYLISTS))
    enriched_df = join_video_details(
        entries_df.select(*_ENTRY_KEY, "run_date", "video_id"),
        get_first_requested_details(parse_responses(videos_df, VIDEOS)),
    )
    outbox = BatchTable(spark, run_dir, enriched_df.schema.toDDL())
    new_batch_id = len(list_folder(spark, run_dir))
    outbox.append(
        enriched_df.join(outbox.read(), _ENTRY_KEY, "left_anti"), new_batch_id
    )
    for batch_id in range(new_batch_id + 1):
        sent_marker = f"{run_dir}/_sent/{batch_id}"
        if not exists(spark, sent_marker):
            batch_df = outbox.read().filter(F.col("batch_id") == batch_id)
            topic.publish(
                encode_messages(batch_df, "input_time"), f"fetch-{run_date}-{batch_id}"
            )
            make_folder(spark, sent_marker)
