"""Test that the skew-handling operators return exact results and balance the work for hot keys."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from reeltally.operators import overlap, pruning
from reeltally.operators.components import connected_components
from reeltally.operators.overlap import linked_groups, overlapping_pairs
from reeltally.operators.skew import skew_safe_join, with_group_aggregates
from reeltally.session import default_settings
from tests.builders import frame
from tests.comparing import assert_rows_equal

MEMBERSHIP_SCHEMA = "playlist_id string, video_id string"


@pytest.fixture
def values(spark):
    rng = Random(5)
    rows = [
        (
            rng.choice("hhhhhhabcd"),
            position,
            rng.choice([None, None, None, *range(-5, 9)]),
        )
        for position in rng.sample(range(1000), 400)
    ]
    edge_cases = [
        ("single", 1001, 1),
        ("pair", 1002, 1),
        ("pair", 1003, 2),
        ("void", 1004, None),
    ]
    return frame(spark, rows + edge_cases, "key string, at bigint, value bigint")


@pytest.fixture
def lopsided(spark):
    """Yield skewed data with half its rows on one key, disabling auto-broadcast and AQE to force shuffle joins."""
    key = F.when(F.col("id") < 200_000, -1).otherwise(F.col("id"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, settings):
        yield spark.range(400_000).withColumn("key", key)


def compute_max_partition_share(df, *partition_cols):
    sizes = [row["count"] for row in df.groupBy(*partition_cols).count().collect()]
    return max(sizes) / sum(sizes)


def test_skew_safe_join_spreads_hot_key_across_partitions(lopsided):
    key_counts = lopsided.groupBy("key").agg(F.count("*").alias("size"))
    joined = skew_safe_join(lopsided, key_counts, ["key"], spread_by=["id"])
    assert_rows_equal(
        joined.groupBy("size").count(), [(1, 200_000), (200_000, 200_000)]
    )
    assert compute_max_partition_share(joined, F.spark_partition_id()) < 0.25


def test_group_aggregates_spread_hot_key_across_partitions(lopsided):
    joined = with_group_aggregates(lopsided, ["key"], ["id"], size=F.count("*"))
    assert_rows_equal(
        joined.groupBy("size").count(), [(1, 200_000), (200_000, 200_000)]
    )
    assert compute_max_partition_share(joined, F.spark_partition_id()) < 0.25


def test_prefilter_applies_only_within_broadcast_key_limit(spark, monkeypatch):
    df = spark.range(100)
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 3)
    assert_rows_equal(
        pruning.prefilter_for_join(df, spark.range(3), ["id"]), [(0,), (1,), (2,)]
    )
    assert pruning.prefilter_for_join(df, spark.range(4), ["id"]) is df


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 200)),
        (200, 201),
        (201, 200),
    ]
    roots = connected_components(frame(spark, edges, "a int, b int"), "a", "b")
    assert_rows_equal(
        roots, [(node, node - node % 100) for node in range(202) if node % 100]
    )


def test_connected_components_converges_on_long_chain(spark):
    chain = Random(4).sample(range(40_000), 40_000)
    roots = connected_components(
        frame(spark, pairwise(chain), "a int, b int"), "a", "b"
    )
    assert_rows_equal(roots.groupBy("root").count(), [(0, 39_999)])


@pytest.mark.parametrize("at_least", [1, 3])
def test_overlaps_and_groups_match_brute_force(spark, small_splits, at_least):
    rng = Random(7)
    weights = [1 / rank for rank in range(1, 400)]
    playlists = {
        f"p{number:03}": set(rng.choices(range(399), weights, k=rng.randrange(1, 12)))
        for number in range(150)
    }
    playlists |= {f"copy{number}": {500, 501, 502, 503 + number} for number in range(5)}
    playlists |= {
        f"long{number}": set(rng.sample(range(399), 70)) for number in range(3)
    }
    playlists |= {
        f"short{number}": set(rng.sample(range(600, 640), 4)) for number in range(200)
    }
    members = frame(
        spark,
        [(name, str(video)) for name in playlists for video in playlists[name]],
        MEMBERSHIP_SCHEMA,
    )

    overlap_counts = {
        (a, b): len(playlists[a] & playlists[b])
        for a, b in combinations(sorted(playlists), 2)
    }
    pairs = [
        (*pair, count) for pair, count in overlap_counts.items() if count >= at_least
    ]
    assert_rows_equal(overlapping_pairs(members, at_least), pairs)

    groups = {name: {name} for name in playlists}
    for a, b, _ in pairs:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    actual = dict(linked_groups(members, at_least).collect())
    assert {name: actual.get(name, name) for name in playlists} == {
        n: min(g) for n, g in groups.items()
    }


@pytest.mark.parametrize("find", [overlapping_pairs, linked_groups])
def test_candidate_count_is_bounded_for_uniform_video_popularity(
    spark, monkeypatch, find
):
    rng = Random(8)
    candidate_counts = []
    original_match = overlap._match

    def match_spy(*args):
        candidate_counts.append(original_match(*args).count())
        return original_match(*args)

    monkeypatch.setattr(overlap, "_match", match_spy)
    rows = [
        (f"p{n}", str(video))
        for n in range(8000)
        for video in rng.sample(range(200), 5)
    ]
    rows += [("long", str(video)) for video in range(200)]
    result_count = find(frame(spark, rows, MEMBERSHIP_SCHEMA), 3).count()
    assert result_count > 8000 and sum(candidate_counts) < len(rows) + 2 * result_count


def make_skewed_memberships(spark, num_playlists, *common_videos):
    """Build playlists that all contain ``common_videos``, plus one video shared by each consecutive pair."""
    videos = F.array(
        *map(F.lit, common_videos), F.floor(F.col("id") / 2).cast("string")
    )
    playlist_id = F.format_string("p%06d", "id")
    return (
        spark.range(num_playlists)
        .select(playlist_id, F.explode(videos))
        .toDF("playlist_id", "video_id")
    )


def test_videos_in_every_playlist_do_not_cause_join_explosion(spark):
    assert (
        overlapping_pairs(
            make_skewed_memberships(spark, 100_000, "x", "y"), at_least=3
        ).count()
        == 50_000
    )


def test_groups_near_duplicate_playlists_without_enumerating_all_pairs(spark):
    groups = linked_groups(
        make_skewed_memberships(spark, 100_000, "w", "x", "y", "z"), at_least=3
    )
    assert Counter(row.group_id for row in groups.collect()) == {"p000000": 100_000}
