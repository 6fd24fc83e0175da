"""Extract ordered entries from parsed playlist responses and join them to video details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.page_chains import SCAN_KEY, traverse_page_chains
from reeltally.operators.responses import is_usable
from reeltally.operators.rows import last_per_key
from reeltally.operators.skew import skew_safe_join
from reeltally.scratch import materialize


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the latest usable response per scan and page token.

    The result is materialized so that response bodies are not reparsed on every read.
    """
    keys = [*SCAN_KEY, "page_token"]
    order_by = ["fetched_at", "response_id"]
    video_ids = F.col("items.contentDetails.videoId").alias("video_ids")
    pages = responses.filter(is_usable()).select(
        *keys, *order_by, "next_page_token", video_ids
    )
    return materialize(last_per_key(pages, keys, order_by).drop(*order_by))


def get_playlist_entries(responses: DataFrame) -> DataFrame:
    """Return each scan's entries numbered in playlist order, including duplicates and null ids."""
    visited = traverse_page_chains(get_latest_pages(responses))
    entries = visited.select(
        "*", F.posexplode("video_ids").alias("position", "video_id")
    )
    entry_no = (F.col("entries_before") + F.col("position") + 1).alias("entry_no")
    return entries.select(*SCAN_KEY, entry_no, "page_no", "video_id")


def join_video_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Join entries to video details from the same run, dropping unmatched entries."""
    valid_entries = materialize(entries.dropna(subset=["video_id"]))
    join_keys = ["run_date", "video_id"]
    salt_cols = [name for name in entries.columns if name not in join_keys]
    detail_cols = [name for name in details.columns if name not in join_keys]
    return skew_safe_join(valid_entries, details, join_keys, salt_cols).select(
        *entries.columns, *detail_cols
    )
