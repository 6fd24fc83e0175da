"""Plans over the raw API responses."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import collect
from reeltally.operators.messages import decode_with_exact_time
from reeltally.operators.playlists import get_playlist_entries, join_video_details
from reeltally.operators.responses import (
    PLAYLISTS,
    VIDEOS,
    get_latest_details,
    parse_responses,
)
from reeltally.plans.workspace import create_scratch_topic
from reeltally.reports import collection
from reeltally.scratch import new_scratch_path
from reeltally.sources.console import report
from reeltally.sources.tables import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "playlist_pages"), read_table(
        spark, data_dir, "video_pages"
    )


def collect_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ingested runs to a new topic, then read back and return the decoded messages.

    There is one message per playlist entry whose video was returned, so a video that is listed
    twice is published twice. Poll timestamps keep microsecond precision.
    """
    topic = create_scratch_topic(spark)
    report_dir = new_scratch_path(spark, "unanswered")
    collect.publish_entries(
        *_read_responses(spark, data_dir), topic, "all-runs", report_dir
    )
    report(f"Requests without a usable response are listed in {report_dir}")
    return decode_with_exact_time(topic.read())


def playlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's contents per run, one row per entry in playlist order.

    Each page uses its latest usable response. Pages unreachable through the pagination tokens are
    ignored, while entries before a missing page or a token cycle are kept.
    """
    responses_df = read_table(spark, data_dir, "playlist_pages")
    return get_playlist_entries(parse_responses(responses_df, PLAYLISTS))


def flatten_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw entries of all usable playlist responses, including retries and unreachable pages.

    Unusable responses are quarantined with their failure reason.
    """
    responses_df = read_table(spark, data_dir, "playlist_pages")
    return collect.flatten_playlist_pages(
        responses_df, new_scratch_path(spark, "quarantine")
    )


def video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest details per run and video, with their fetch time.

    Counters hidden by the API default to 0, and non-numeric counters are null.
    """
    return get_latest_details(
        parse_responses(read_table(spark, data_dir, "video_pages"), VIDEOS)
    )


def playlist_video_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the entries of ``playlist_scan`` to the ``video_details`` of the same run.

    Unmatched entries are dropped, and the remaining entries are not renumbered.
    """
    entries_df = playlist_scan(spark, data_dir).drop("page_no")
    return join_video_details(entries_df, video_details(spark, data_dir))


def unavailable_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos listed in a run's playlists for which no counters were collected.

    The ``cause`` is ``not_requested``, ``failed``, or ``not_returned`` if the API response omitted
    the video. Only the first two are collector failures.
    """
    return collection.find_uncollected_videos(*_read_responses(spark, data_dir))


def playlist_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scheduled playlist scan as ``complete``, ``loop``, ``broken`` or ``not_run``.

    Each row also counts the pages and entries read, and the ingested pages that were unreachable.
    """
    watched_df = read_table(spark, data_dir, "watched_playlists")
    return collection.audit_scans(
        watched_df, read_table(spark, data_dir, "playlist_pages")
    )


def api_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API health metrics per endpoint and run.

    Calls are counted by outcome. A request is ``failed`` if none of its attempts were usable, and
    ``shaky`` if only some were.
    """
    playlist_pages_df, video_pages_df = _read_responses(spark, data_dir)
    return collection.summarize_response_health(
        playlist_pages_df, PLAYLISTS
    ).unionByName(collection.summarize_response_health(video_pages_df, VIDEOS))


def lookup_quota_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the API calls each run would save by deduplicating and batching video lookups."""
    return collection.compute_lookup_savings(read_table(spark, data_dir, "video_pages"))


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each video added to or removed from a playlist.

    Only scans that reached their last page are compared, so a failed run is never reported as a
    removal.
    """
    return collection.find_playlist_changes(
        read_table(spark, data_dir, "playlist_pages")
    )


def playlist_reorderings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that a playlist's owner moved since its previous complete scan.

    Entries that shifted only because of additions, removals or other moves are excluded.
    """
    return collection.find_playlist_reorderings(
        read_table(spark, data_dir, "playlist_pages")
    )


def playlist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals over the distinct videos in each playlist, per run.

    ``top_share`` is the fraction of the playlist's views that comes from its most-viewed video.
    """
    return collection.compute_playlist_totals(*_read_responses(spark, data_dir))


def playlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist pairs with three or more videos in common, across all runs.

    Overlapping playlists cause duplicate video lookups. ``similarity`` is the pair's Jaccard
    index.
    """
    return collection.compute_playlist_overlap(
        read_table(spark, data_dir, "playlist_pages")
    )


def playlist_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all playlists into connected components, using ``playlist_overlap`` pairs as edges.

    Collecting a group together lets its playlists share video lookups. The group id is its
    smallest playlist id.
    """
    return collection.group_overlapping_playlists(
        read_table(spark, data_dir, "playlist_pages")
    )
