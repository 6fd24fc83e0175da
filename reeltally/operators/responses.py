"""Parse, validate and flatten raw web API responses."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.binding import let
from reeltally.functions.counters import counter_or_zero
from reeltally.functions.strict_json import (
    is_object_per_element,
    parse_json,
    parse_object,
)
from reeltally.operators.rows import first_per_key, last_per_key, with_computed_once


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint, with the column identifying the requested resource and the item schema."""

    name: str
    subject: str
    item_type: str


PLAYLISTS = Endpoint(
    "playlist", "playlist_id", "struct<contentDetails struct<videoId string>>"
)
VIDEOS = Endpoint(
    "video",
    "requested_id",
    "struct<id string, snippet struct<title string>, "
    "statistics struct<viewCount string, likeCount string, commentCount string>>",
)


@cache
def _parse_page(item_type: str) -> Column:
    """Parse ``body`` with the full schema, falling back to per-item parsing on a schema mismatch."""
    body = F.col("body")
    typed_page = parse_object(body, f"items array<{item_type}>, nextPageToken string")
    untyped_page = parse_object(body, "items array<string>, nextPageToken string")

    def parse_items(page: Column) -> Column:
        items = F.zip_with(
            page["items"],
            is_object_per_element(body, "items"),
            lambda item, is_object: F.when(is_object, parse_json(item, item_type)),
        )
        return page.withField("items", items)

    return F.coalesce(typed_page, let(untyped_page, parse_items))


def parse_responses(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add ``items``, ``next_page_token`` and ``reason``, which is null for a usable response.

    A response is usable if its status is 200 and its body is a complete JSON object with an
    ``items`` array. Only unusable responses keep their ``body``, so they can be quarantined.
    """
    status = F.col("http_status")
    items = F.col("page.items")
    page = F.when(status == 200, _parse_page(endpoint.item_type))
    failure_reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(items.isNull(), "bad_body")
    )
    parsed_columns = {
        "body": F.when(items.isNull(), F.col("body")),
        "items": items,
        "next_page_token": F.col("page.nextPageToken"),
        "reason": failure_reason,
    }
    return (
        with_computed_once(responses_df, "page", page)
        .withColumns(parsed_columns)
        .drop("page")
    )


def is_usable() -> Column:
    """Return a predicate that is true for usable parsed responses."""
    return F.col("reason").isNull()


def requested_ids() -> Column:
    """Return the array of requested ids for a video response."""
    return F.coalesce("requested_ids", F.array("requested_id"))


def get_unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return unusable responses with their raw columns and failure ``reason``."""
    return parsed_df.filter(~is_usable()).drop("items", "next_page_token")


def find_failed_requests(parsed_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return each run's page requests for which no attempt received a usable response."""
    return (
        parsed_df.groupBy(
            F.lit(endpoint.name).alias("endpoint"),
            "run_date",
            F.col(endpoint.subject).alias("subject"),
            "page_token",
        )
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(is_usable()).alias("answered"),
            F.max("response_id").alias("last_response_id"),
        )
        .filter(~F.col("answered"))
        .drop("answered")
    )


def _explode_items(parsed_df: DataFrame) -> DataFrame:
    items_df = parsed_df.select("*", F.posexplode("items").alias("position", "item"))
    numbered_df = items_df.withColumn("item_no", F.col("position") + 1)
    return numbered_df.drop("position", "items", "http_status", "body", "reason")


def flatten_playlist_items(parsed_df: DataFrame) -> DataFrame:
    """Flatten playlist responses to one row per entry, with ``item_no`` and ``video_id``."""
    video_id = F.col("item.contentDetails.videoId")
    return _explode_items(parsed_df).withColumn("video_id", video_id).drop("item")


def flatten_video_items(parsed_df: DataFrame) -> DataFrame:
    """Flatten video responses to one row per returned video, defaulting hidden counters to 0."""
    video_columns = {
        "video_id": F.col("item.id"),
        "title": F.col("item.snippet.title"),
        "views": counter_or_zero(F.col("item.statistics.viewCount")),
        "likes": counter_or_zero(F.col("item.statistics.likeCount")),
        "comments": counter_or_zero(F.col("item.statistics.commentCount")),
    }
    return (
        _explode_items(parsed_df)
        .withColumns(video_columns)
        .drop("item")
        .dropna(subset=["video_id"])
    )


def get_latest_details(parsed_df: DataFrame) -> DataFrame:
    """Return the latest details per run and video, with the fetch time as ``input_time``."""
    return _select_details(
        flatten_video_items(parsed_df),
        last_per_key,
        ["fetched_at", "response_id", "item_no"],
    )


def get_first_requested_details(parsed_df: DataFrame) -> DataFrame:
    """Like :func:`get_latest_details`, but use the first response to a request for the video.

    Late-arriving responses cannot change the selected details.
    """
    requested_items_df = flatten_video_items(parsed_df).filter(
        F.array_contains(requested_ids(), F.col("video_id"))
    )
    return _select_details(
        requested_items_df, first_per_key, ["response_id", "item_no"]
    )


def _select_details(
    items_df: DataFrame, deduplicate: Callable[..., DataFrame], order: list[str]
) -> DataFrame:
    pruned_df = items_df.drop(
        "requested_id", "requested_ids", "page_token", "next_page_token"
    )
    deduplicated_df = deduplicate(pruned_df, ["run_date", "video_id"], order)
    input_time = F.col("fetched_at").alias("input_time")
    return deduplicated_df.select(
        "run_date", "video_id", "title", "views", "likes", "comments", input_time
    )
