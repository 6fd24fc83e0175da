"""Reports on the collection quality of daily runs and on playlist contents.

The ``playlist_responses`` and ``video_responses`` arguments are raw, unparsed API responses.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.counters import most_viewed
from reeltally.operators.moves import find_moved_rows
from reeltally.operators.overlap import linked_groups, overlapping_pairs
from reeltally.operators.page_chains import SCAN_KEY, traverse_page_chains
from reeltally.operators.playlists import (
    get_latest_pages,
    get_playlist_entries,
    join_video_details,
)
from reeltally.operators.responses import (
    PLAYLISTS,
    VIDEOS,
    Endpoint,
    is_usable,
    get_latest_details,
    parse_responses,
    flatten_playlist_items,
    requested_ids,
)
from reeltally.operators.skew import skew_safe_join
from reeltally.scratch import materialize

MIN_SHARED_VIDEOS = 3

_COMPARISON_KEY = ["playlist_id", "previous_run_date", "run_date"]


def summarize_response_health(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Count an endpoint's calls, failures by type and affected requests for each run."""
    reason = F.col("reason")
    outcome_counts = {
        "responses": F.count("*"),
        "no_answer": F.count_if(reason == "no_answer"),
        "http_errors": F.count_if(reason == "http_error"),
        "usable": F.count_if(is_usable()),
        "bad_bodies": F.count_if(reason == "bad_body"),
    }
    request_stats = (
        parse_responses(responses, endpoint)
        .groupBy("run_date", endpoint.subject, "page_token")
        .agg(*(count.alias(name) for name, count in outcome_counts.items()))
    )
    usable_count = F.col("usable")
    return request_stats.groupBy(
        F.lit(endpoint.name).alias("endpoint"), "run_date"
    ).agg(
        *(F.sum(name).alias(name) for name in outcome_counts),
        F.count("*").alias("requests"),
        F.count_if(usable_count == 0).alias("failed_requests"),
        F.count_if((usable_count > 0) & (usable_count < F.col("responses"))).alias(
            "shaky_requests"
        ),
    )


def compute_lookup_savings(
    video_responses: DataFrame, ids_per_call: int = 50
) -> DataFrame:
    """Compute the share of each run's video calls that deduplication and batching would save."""
    calls = F.col("calls")
    calls_needed = F.ceil(F.col("videos") / ids_per_call)
    # Attribute a batched call to its first video so that it is counted only once.
    return (
        video_responses.select(
            "run_date", F.posexplode(requested_ids()).alias("place", "video_id")
        )
        .groupBy("run_date", "video_id")
        .agg(
            F.count_if(F.col("place") == 0).alias("calls"), F.count("*").alias("asked")
        )
        .groupBy("run_date")
        .agg(
            F.sum(calls).alias("calls"),
            F.count("*").alias("videos"),
            F.max("asked").alias("most_calls_for_one_video"),
        )
        .withColumns(
            {"calls_needed": calls_needed, "share_saved": 1 - calls_needed / calls}
        )
    )


def audit_scans(
    watched_playlists: DataFrame, playlist_responses: DataFrame
) -> DataFrame:
    """Report whether each run scanned every expected playlist through to its last page."""
    # The collected set holds only one element per run date.
    run_dates = playlist_responses.agg(F.collect_set("run_date")).scalar()
    expected_scans = (
        watched_playlists.withColumn("run_dates", run_dates)
        .withColumn("run_date", F.explode("run_dates"))
        .filter(
            F.col("watched_since").isNull()
            | (F.col("watched_since") <= F.col("run_date"))
        )
        .select(*SCAN_KEY, F.lit(True).alias("is_due"))
    )
    pages = get_latest_pages(parse_responses(playlist_responses, PLAYLISTS))
    requests = playlist_responses.select(*SCAN_KEY, F.lit(True).alias("was_asked"))
    fetched_pages = pages.select(*SCAN_KEY, F.lit(True).alias("is_page"))
    visited_pages = traverse_page_chains(pages).select(
        *SCAN_KEY, "status", F.size("video_ids").alias("entries")
    )

    scan_records = expected_scans
    for df in (requests, fetched_pages, visited_pages):
        scan_records = scan_records.unionByName(df, allowMissingColumns=True)
    fallback_status = F.when(F.bool_or("was_asked"), "broken").otherwise("not_run")
    scan_stats = scan_records.groupBy(*SCAN_KEY).agg(
        F.bool_or("is_due").alias("is_due"),
        F.coalesce(F.max("status"), fallback_status).alias("status"),
        F.count("status").alias("pages"),
        F.zeroifnull(F.sum("entries")).alias("entries"),
        (F.count("is_page") - F.count("status")).alias("unreached_pages"),
    )
    return scan_stats.filter("is_due").drop("is_due")


def find_uncollected_videos(
    playlist_responses: DataFrame, video_responses: DataFrame
) -> DataFrame:
    """Return the playlist videos missing from each run's lookup results, with the cause."""
    join_keys = ["run_date", "video_id"]
    playlist_videos = (
        get_playlist_entries(parse_responses(playlist_responses, PLAYLISTS))
        .dropna(subset=["video_id"])
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("playlist_id").alias("playlists"),
        )
    )
    # Requested IDs precede returned IDs, so the array position distinguishes them.
    all_ids = F.concat(requested_ids(), F.coalesce(F.col("items.id"), F.array()))
    is_returned = F.col("position") >= F.size(requested_ids())
    lookups = (
        parse_responses(video_responses, VIDEOS)
        .select("*", F.posexplode(all_ids).alias("position", "video_id"))
        .groupBy(*join_keys)
        .agg(
            F.bool_or(is_returned).alias("returned"),
            F.bool_or(is_usable()).alias("answered"),
        )
    )
    cause = (
        F.when(F.col("answered").isNull(), "not_requested")
        .when(~F.col("answered"), "failed")
        .when(~F.col("returned"), "not_returned")
    )
    classified = playlist_videos.join(lookups, join_keys, "left").select(
        *playlist_videos.columns, cause.alias("cause")
    )
    return classified.dropna(subset=["cause"])


def _get_comparison_entries(playlist_responses: DataFrame) -> DataFrame:
    """Return the entries of each pair of consecutive complete scans, keyed by ``_COMPARISON_KEY``.

    Incomplete scans are skipped so that a pagination failure is never reported as a change.
    """
    visited_pages = traverse_page_chains(
        get_latest_pages(parse_responses(playlist_responses, PLAYLISTS))
    )
    pages = materialize(visited_pages.filter(F.col("status") == "complete"))
    run_window = Window.partitionBy("playlist_id").orderBy("run_date")
    adjacent_runs = pages.filter(F.col("page_no") == 1).select(
        *SCAN_KEY,
        F.lag("run_date").over(run_window).alias("run_before"),
        F.lead("run_date").over(run_window).alias("run_after"),
    )

    def build_comparison(earlier_col: str, later_col: str, in_later: bool) -> Column:
        return F.struct(
            F.col(earlier_col).alias("previous_run_date"),
            F.col(later_col).alias("run_date"),
            F.lit(in_later).alias("in_later"),
        )

    # Each entry belongs to two comparisons: one with the previous scan and one with the next.
    comparisons = F.array(
        build_comparison("run_before", "run_date", in_later=True),
        build_comparison("run_date", "run_after", in_later=False),
    )
    return (
        skew_safe_join(pages, adjacent_runs, SCAN_KEY, spread_by=["page_no"])
        .select("playlist_id", "video_ids", "entries_before", F.inline(comparisons))
        .select("*", F.posexplode("video_ids").alias("position", "video_id"))
        .withColumn("entry_no", F.col("entries_before") + F.col("position") + 1)
        .select(*_COMPARISON_KEY, "in_later", "entry_no", "video_id")
        .dropna()
    )


def find_playlist_changes(playlist_responses: DataFrame) -> DataFrame:
    """Return the videos added to or removed from each playlist between its complete scans."""
    change_kind = F.when(F.bool_and("in_later"), "added").when(
        ~F.bool_or("in_later"), "removed"
    )
    return (
        _get_comparison_entries(playlist_responses)
        .groupBy("playlist_id", "run_date", "video_id", "previous_run_date")
        .agg(change_kind.alias("change_kind"))
        .dropna(subset=["change_kind"])
    )


def find_playlist_reorderings(playlist_responses: DataFrame) -> DataFrame:
    """Return the fewest moved entries that explain a playlist's reordering between complete scans.

    A video's entries are paired in order if it occurs the same number of times in both scans.
    Other videos are ignored.
    """

    def collect_entry_numbers(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("entry_no"))))

    entry_pairs = (
        _get_comparison_entries(playlist_responses)
        .groupBy(*_COMPARISON_KEY, "video_id")
        .agg(
            collect_entry_numbers(F.col("in_later")).alias("entry_no"),
            collect_entry_numbers(~F.col("in_later")).alias("previous_entry_no"),
        )
        .filter(F.size("entry_no") == F.size("previous_entry_no"))
        .select(
            *_COMPARISON_KEY,
            "video_id",
            F.inline(F.arrays_zip("entry_no", "previous_entry_no")),
        )
    )
    moved_entries = find_moved_rows(
        materialize(entry_pairs), _COMPARISON_KEY, "previous_entry_no", "entry_no"
    )
    return moved_entries.select(
        "playlist_id",
        "run_date",
        "entry_no",
        "video_id",
        "previous_run_date",
        "previous_entry_no",
    )


def compute_playlist_totals(
    playlist_responses: DataFrame, video_responses: DataFrame
) -> DataFrame:
    """Sum counters over distinct videos and find the most viewed video, per playlist and run."""
    entries = get_playlist_entries(parse_responses(playlist_responses, PLAYLISTS))
    details = get_latest_details(parse_responses(video_responses, VIDEOS))
    totals = (
        join_video_details(entries.select(*SCAN_KEY, "video_id").distinct(), details)
        .groupBy(*SCAN_KEY)
        .agg(
            F.count("*").alias("videos"),
            *(F.sum(name).alias(name) for name in ("views", "likes", "comments")),
            most_viewed("views").alias("top"),
        )
    )
    top_video_cols = {
        "top_video_id": F.col("top.video_id"),
        "top_share": F.try_divide("top.views", "views"),
    }
    return totals.withColumns(top_video_cols).drop("top")


def _get_playlist_members(playlist_responses: DataFrame) -> DataFrame:
    """Return the distinct ``(playlist_id, video_id)`` pairs across all runs."""
    items = flatten_playlist_items(parse_responses(playlist_responses, PLAYLISTS))
    return materialize(items.select("playlist_id", "video_id").dropna().distinct())


def compute_playlist_overlap(
    playlist_responses: DataFrame, min_shared: int = MIN_SHARED_VIDEOS
) -> DataFrame:
    """Compute the Jaccard similarity of playlist pairs sharing at least ``min_shared`` videos."""
    members = _get_playlist_members(playlist_responses)
    playlist_sizes = members.groupBy("playlist_id").count()
    pairs = materialize(overlapping_pairs(members, min_shared))
    for side, other_side in ("ab", "ba"):
        side_sizes = playlist_sizes.toDF(f"playlist_{side}", f"videos_{side}")
        pairs = skew_safe_join(
            pairs, side_sizes, [f"playlist_{side}"], [f"playlist_{other_side}"], "left"
        )
    union_size = F.col("videos_a") + F.col("videos_b") - F.col("shared")
    similarity = (F.col("shared") / union_size).alias("similarity")
    return pairs.select(
        "playlist_a", "playlist_b", "shared", "videos_a", "videos_b", similarity
    )


def group_overlapping_playlists(
    playlist_responses: DataFrame, min_shared: int = MIN_SHARED_VIDEOS
) -> DataFrame:
    """Group playlists into connected components by shared videos, with each group's size."""
    members = _get_playlist_members(playlist_responses)
    playlist_groups = materialize(
        playlist_responses.select("playlist_id")
        .distinct()
        .join(linked_groups(members, min_shared), "playlist_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "playlist_id"))
    )
    group_videos = skew_safe_join(
        members, playlist_groups, ["playlist_id"], spread_by=["video_id"]
    )
    group_sizes = (
        playlist_groups.unionByName(
            group_videos.drop("playlist_id"), allowMissingColumns=True
        )
        .groupBy("group_id")
        .agg(
            F.count("playlist_id").alias("playlists"),
            F.count_distinct("video_id").alias("videos"),
        )
    )
    with_sizes = skew_safe_join(
        playlist_groups, group_sizes, ["group_id"], spread_by=["playlist_id"]
    )
    return with_sizes.select("playlist_id", "group_id", "playlists", "videos")
