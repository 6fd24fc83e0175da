"""Exact set-overlap join for playlists sharing ``k`` videos, without a blowup on popular videos.

Each playlist uses the cheaper of two matching strategies. The choice never affects the result.

*Signature matching.* Every ``k``-subset of a playlist's videos is a join key. A shared key
guarantees an overlap, so there are no false positives, but this only scales to short playlists.

*Tail matching.* Sort all playlists' videos in one global order, most frequent first. If two
playlists share ``k`` videos, the last of those follows ``k - 1`` others in both. It is therefore
enough to join on the tail, the videos after the first ``k - 1`` (the head). Head videos are then
looked up for candidate pairs only. Tail-matched playlists are compared with those of both kinds.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.components import connected_components
from reeltally.operators.skew import skew_safe_join, with_group_aggregates
from reeltally.scratch import materialize

_MOST_VIDEOS_FOR_SIGNATURES = 48
_LISTINGS_PER_SALT = 256
_MAX_SALTS = 256


def overlapping_pairs(members: DataFrame, at_least: int) -> DataFrame:
    """Return pairs ``playlist_a`` < ``playlist_b`` with a ``shared`` video count >= ``at_least``.

    ``members`` has one row per ``playlist_id`` and ``video_id``.
    """
    shared_videos = _filter_shared_videos(members)
    playlists = _profile_playlists(shared_videos, at_least)
    signatures = _build_signatures(playlists, at_least)
    # Duplicate playlists match once per signature, producing more join rows than tail matching.
    signature_costs = signatures.groupBy("playlist_id").agg(
        F.expr("sum(listings - 1) AS meetings")
    )
    use_signatures = F.col("is_signed") & (
        F.zeroifnull("meetings") <= F.col("tail_meetings")
    )
    playlists = playlists.join(signature_costs, "playlist_id", "left").withColumn(
        "is_signed", use_signatures
    )
    playlists = materialize(playlists.select("playlist_id", "leading", "is_signed"))

    selected_signatures = signatures.join(
        playlists.filter("is_signed"), "playlist_id", "left_semi"
    )
    # Every shared video except the first k - 1 is the last element of some shared signature.
    shared_count = F.count_distinct(F.element_at("signature", -1)) + at_least - 1
    signature_pairs = (
        _match(
            _add_column_suffix(selected_signatures, "a"),
            _add_column_suffix(selected_signatures, "b"),
            "signature",
        )
        .filter("playlist_a < playlist_b")
        .groupBy("playlist_a", "playlist_b")
        .agg(shared_count.alias("shared"))
    )
    tails = _get_tail_videos(shared_videos, playlists)
    matches = _match(
        _add_column_suffix(tails.filter("NOT is_signed"), "a"),
        _add_column_suffix(tails, "b"),
        "video_id",
    )
    unique_matches = matches.filter("signed_b OR playlist_a < playlist_b")
    tail_pairs = _count_shared_videos(unique_matches, shared_videos, at_least)
    pair_cols = ["playlist_a", "playlist_b"]
    return signature_pairs.union(
        tail_pairs.select(F.least(*pair_cols), F.greatest(*pair_cols), "shared")
    )


def linked_groups(members: DataFrame, at_least: int) -> DataFrame:
    """Assign each playlist a ``group_id``: the smallest id in its component of the overlap graph.

    Isolated playlists may be omitted. Playlists with the same leading ``at_least`` videos are
    guaranteed to overlap, so they form a block and are never compared with each other. Blocks
    that share a signature are linked only to the smallest of them. The cost is therefore linear
    in the number of rows for duplicate playlists.
    """
    shared_videos = _filter_shared_videos(members)
    playlists = _profile_playlists(shared_videos, at_least)
    blocks = materialize(
        with_group_aggregates(
            playlists, ["leading"], ["playlist_id"], block=F.min("playlist_id")
        )
    )
    signatures = _build_signatures(blocks, at_least, "block", smallest=F.min("block"))

    tails = _get_tail_videos(
        shared_videos, blocks.select("playlist_id", "leading", "is_signed", "block")
    )
    tails_b = _add_column_suffix(tails, "b")
    blocks_b = tails_b.select("video_id", "listings", "block_b", "signed_b").distinct()
    candidate_blocks = _match(
        _add_column_suffix(tails.filter("NOT is_signed"), "a"), blocks_b, "video_id"
    ).filter("block_a < block_b OR block_a > block_b AND signed_b")
    matches = _match(candidate_blocks, tails_b, "video_id", "block_b", "signed_b")
    tail_pairs = _count_shared_videos(
        matches, shared_videos, at_least, "block_a", "block_b"
    )

    edges = tail_pairs.select("block_a", "block_b").union(
        signatures.select("block", "smallest")
    )
    roots = connected_components(edges, "block_a", "block_b").withColumnRenamed(
        "node", "block"
    )
    with_roots = skew_safe_join(blocks, roots, ["block"], ["playlist_id"], "left")
    return with_roots.select(
        "playlist_id", F.coalesce("root", "block").alias("group_id")
    )


def _filter_shared_videos(members: DataFrame) -> DataFrame:
    """Keep videos that appear in multiple playlists, with the playlist count as ``listings``."""
    with_counts = with_group_aggregates(
        members, ["video_id"], ["playlist_id"], listings=F.count("*")
    )
    return materialize(with_counts.filter(F.col("listings") > 1))


def _profile_playlists(shared_videos: DataFrame, k: int) -> DataFrame:
    """Profile playlists with at least ``k`` videos; ``leading`` holds the ``k`` most frequent.

    ``is_signed`` flags short playlists with fewer signatures than ``tail_meetings``, their number
    of tail matches with other playlists. For these, the ``videos`` array is never truncated.
    """
    popularity_window = Window.partitionBy("playlist_id").orderBy(
        F.desc("listings"), "video_id"
    )
    rank, size = F.col("place"), F.size("videos")
    num_signatures = math.prod((size - i) / (i + 1) for i in range(k))
    use_signatures = (size <= _MOST_VIDEOS_FOR_SIGNATURES) & (
        num_signatures < F.col("tail_meetings")
    )
    return materialize(
        shared_videos.withColumn("place", F.row_number().over(popularity_window))
        .filter(rank <= max(_MOST_VIDEOS_FOR_SIGNATURES + 1, k))
        .groupBy("playlist_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "video_id")))[
                "video_id"
            ].alias("videos"),
            F.sum(F.when(rank >= k, F.col("listings") - 1)).alias("tail_meetings"),
        )
        .filter(size >= k)
        .withColumns({"leading": F.slice("videos", 1, k), "is_signed": use_signatures})
    )


def _build_signatures(
    playlists: DataFrame, k: int, *extra_cols: str, **aggregates: Column
) -> DataFrame:
    """Enumerate the ``k``-video subsets that occur in more than one ``is_signed`` playlist."""
    subsets = playlists.filter("is_signed").select(
        "playlist_id", *extra_cols, F.slice("videos", 1, 0).alias("signature"), "videos"
    )
    for _ in range(k):
        subsets = subsets.select(
            "*", F.posexplode("videos").alias("place", "video_id")
        ).select(
            "playlist_id",
            *extra_cols,
            F.array_append("signature", F.col("video_id")).alias("signature"),
            F.slice("videos", F.col("place") + 2, F.size("videos")).alias("videos"),
        )
    with_counts = with_group_aggregates(
        subsets.drop("videos"),
        ["signature"],
        ["playlist_id"],
        listings=F.count("*"),
        **aggregates,
    )
    return materialize(with_counts.filter(F.col("listings") > 1))


def _get_tail_videos(shared_videos: DataFrame, leading: DataFrame) -> DataFrame:
    """Return the tail videos to join on, each with its playlist's excluded ``head`` videos."""
    head = F.slice("leading", 1, F.size("leading") - 1)
    heads = leading.withColumn("head", head).drop("leading")
    with_heads = skew_safe_join(shared_videos, heads, ["playlist_id"], ["video_id"])
    return materialize(with_heads.filter(~F.array_contains("head", F.col("video_id"))))


def _add_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    names = {
        "playlist_id": "playlist",
        "head": "head",
        "block": "block",
        "is_signed": "signed",
    }
    return rows.withColumnsRenamed(
        {old: f"{new}_{suffix}" for old, new in names.items()}
    )


def _match(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on ``keys``, salting hot keys in proportion to their ``listings`` to reduce skew."""
    num_salts = F.least(
        F.ceil(F.col("listings") / _LISTINGS_PER_SALT), F.lit(_MAX_SALTS)
    )
    salted = left.withColumn("salt", F.pmod(F.xxhash64("playlist_a"), num_salts))
    replicated = right.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "listings", "salt"])


def _count_shared_videos(
    matches: DataFrame, shared_videos: DataFrame, at_least: int, *extra_cols: str
) -> DataFrame:
    """Count tail matches plus shared head videos per pair; keep pairs reaching ``at_least``."""
    pair_cols = ["playlist_a", "playlist_b", *extra_cols]
    head_a, head_b = F.col("head_a"), F.col("head_b")
    in_both_heads = F.array_intersect(head_a, head_b)
    in_one_head = F.array_except(F.array_union(head_a, head_b), in_both_heads)
    is_from_a = F.array_contains(head_a, F.col("video_id"))
    other_playlist = F.when(is_from_a, F.col("playlist_b")).otherwise(
        F.col("playlist_a")
    )
    return (
        matches.groupBy(*pair_cols, head_a, head_b)
        .agg((F.count("*") + F.size(in_both_heads)).alias("certain"))
        .withColumn("video_id", F.explode_outer(in_one_head))
        .withColumn("playlist_id", other_playlist)
        .join(shared_videos, ["playlist_id", "video_id"], "left")
        .groupBy(*pair_cols)
        .agg((F.max("certain") + F.count("listings")).alias("shared"))
        .filter(F.col("shared") >= at_least)
    )
