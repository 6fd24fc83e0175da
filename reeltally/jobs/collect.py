"""Convert landed responses from any collector into messages and flattened playlist entries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.messages import encode_messages
from reeltally.operators.playlists import get_playlist_entries, join_video_details
from reeltally.operators.responses import (
    PLAYLISTS,
    VIDEOS,
    get_latest_details,
    parse_responses,
    flatten_playlist_items,
    find_failed_requests,
    get_unusable_responses,
)
from reeltally.scratch import cached, materialize
from reeltally.sources.folders import append_missing, write_once
from reeltally.sources.topics import Topic


def filter_by_run_date(responses: DataFrame, run_date: date) -> DataFrame:
    """Filter responses to a single daily run."""
    return responses.filter(F.col("run_date") == run_date)


def publish_entries(
    playlist_responses: DataFrame,
    video_responses: DataFrame,
    topic: Topic,
    delivery_id: str,
    report_dir: str,
) -> DataFrame:
    """Publish one counter message for each playlist entry with matching video details.

    Requests with no usable response are written to ``report_dir``, in a subdirectory named after
    ``delivery_id``, and returned.
    """
    report_path = f"{report_dir}/{delivery_id}"
    with (
        cached(
            parse_responses(playlist_responses, PLAYLISTS).drop("body")
        ) as playlists_df,
        cached(parse_responses(video_responses, VIDEOS).drop("body")) as videos_df,
    ):
        polls_df = join_video_details(
            get_playlist_entries(playlists_df), get_latest_details(videos_df)
        )
        topic.publish(encode_messages(polls_df, poll_time="input_time"), delivery_id)
        failed_df = find_failed_requests(playlists_df, PLAYLISTS).unionByName(
            find_failed_requests(videos_df, VIDEOS)
        )
        write_once(failed_df, report_path)
    return failed_df.sparkSession.read.schema(failed_df.schema).parquet(report_path)


def publish_run(
    run_date: date,
    playlist_responses: DataFrame,
    video_responses: DataFrame,
    topic: Topic,
    report_dir: str,
) -> DataFrame:
    """Call :func:`publish_entries` on the responses of a single run.

    The delivery id combines the run date and response count. A rerun on the same input therefore
    publishes nothing, while a run that started before all its responses had landed is republished.
    """
    playlists_df = filter_by_run_date(playlist_responses, run_date)
    videos_df = filter_by_run_date(video_responses, run_date)
    response_count = (
        playlists_df.select("run_date").union(videos_df.select("run_date")).count()
    )
    delivery_id = f"run-{run_date.isoformat()}-{response_count}"
    return publish_entries(playlists_df, videos_df, topic, delivery_id, report_dir)


def flatten_playlist_pages(playlist_responses: DataFrame, quarantine: str) -> DataFrame:
    """Flatten usable responses to one row per playlist entry and quarantine the rest."""
    parsed_df = materialize(parse_responses(playlist_responses, PLAYLISTS))
    append_missing(get_unusable_responses(parsed_df), quarantine, ["response_id"])
    return flatten_playlist_items(parsed_df).select(
        "response_id",
        "item_no",
        "run_date",
        "playlist_id",
        "page_token",
        "video_id",
        "next_page_token",
    )
