"""Test that pair joins agree across broadcast thresholds and shuffle large values only once."""

import pytest
from pyspark.sql import functions as F

from reeltally.llm.frames import BROADCAST_BYTES_SETTING
from reeltally.llm.pairing import join_pair_values
from reeltally.session import default_settings
from tests.builders import frame
from tests.comparing import assert_rows_equal

# Both join keys are skewed: id 0 is a hot key in `first`, and id 1000 in `second`.
PAIRS = [*((0, n) for n in range(1, 1000)), *((n, 1000) for n in range(500)), (7, 3)]
TEXTS = {n: f"t{n}" for n in range(1100)} | {5: None, 7: ""}

ALL_FIT = 2**24
ONLY_IDS_FIT = 2**20
NOTHING_FITS = -1


def join_pair_texts(spark, broadcast_bytes, pairs=PAIRS):
    rows = [(n, 0, text) for n, text in TEXTS.items()]
    rows += [*rows[:9], (0, 1, "outranked"), (3, 1, None), (None, 0, "no id")]
    texts_df = frame(spark, rows, "id long, tie long, text string")
    pairs_df = frame(spark, pairs, "first long, second long")
    with default_settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        joined_df = join_pair_values(
            pairs_df, texts_df, "text", row_bytes=4096, tie="tie"
        )
    return joined_df.select("first", "second", "first_text", "second_text")


@pytest.mark.parametrize("broadcast_bytes", [ALL_FIT, ONLY_IDS_FIT, NOTHING_FITS])
def test_joins_both_values_to_each_pair(spark, small_splits, broadcast_bytes):
    assert_rows_equal(
        join_pair_texts(spark, broadcast_bytes),
        [(a, b, TEXTS[a], TEXTS[b]) for a, b in PAIRS],
    )


def test_large_values_are_shuffled_once(spark):
    plan = (
        join_pair_texts(spark, ONLY_IDS_FIT)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_keys_are_distributed_across_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            join_pair_texts(spark, ONLY_IDS_FIT)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < len(PAIRS) / 3


def test_no_pairs(spark):
    assert_rows_equal(join_pair_texts(spark, ONLY_IDS_FIT, pairs=[]), [])
