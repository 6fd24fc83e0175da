"""Detect items that were reordered within a list, as opposed to shifted by other changes.

The unmoved items form a longest common subsequence of the two versions. Finding one is sequential,
so lists are compressed first: items that are consecutive in both versions stay or move together,
and are collapsed into a single run. A task then holds only three numbers per run.
"""

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Runs are also split at multiples of this, so that a long list is compressed in parallel.
_LONGEST_STRETCH = 2**16


def find_moved_rows(
    pairs: DataFrame, keys: Sequence[str], old: str, new: str
) -> DataFrame:
    """Return the moved rows, given their ``old`` and ``new`` positions in lists keyed by ``keys``.

    If several subsequences tie for longest, the one with the earliest new positions is unmoved.
    """

    @F.pandas_udf("array<boolean>")
    def flag_unmoved_runs(
        old_positions: pd.Series, run_lengths: pd.Series
    ) -> pd.Series:
        return pd.Series(map(heaviest_rising, old_positions, run_lengths))

    partition_cols = [
        *keys,
        F.col(new) - F.col(old),
        F.floor(F.col(new) / _LONGEST_STRETCH),
    ]
    run_id = F.col(new) - F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(new)
    )
    runs = (
        pairs.withColumn("skipped", run_id)
        .groupBy(*partition_cols, "skipped")
        .agg(
            F.min(new).alias("first"),
            F.min(old).alias("was"),
            F.count("*").alias("size"),
        )
    )
    old_positions = F.col("stretches.was")
    moved_positions = (
        runs.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("first", "was", "size"))).alias(
                "stretches"
            )
        )
        .where(old_positions != F.sort_array(old_positions))
        .withColumn("stayed", flag_unmoved_runs(old_positions, F.col("stretches.size")))
        .select(
            *keys, F.inline(F.filter("stretches", lambda _, i: ~F.col("stayed")[i]))
        )
        .select(
            *keys, F.explode(F.expr("sequence(first, first + size - 1)")).alias(new)
        )
    )
    return pairs.join(moved_positions, [*keys, new], "left_semi")


def heaviest_rising(values: Sequence[int], weights: Sequence[int]) -> list[bool]:
    """Return a mask of the earliest max-weight increasing subsequence of distinct ``values``."""
    ranks = {
        value: rank for rank, value in enumerate(sorted(values, reverse=True), start=1)
    }
    # A Fenwick tree gives the maximum weight so far of a subsequence starting at a greater value.
    tree = [0] * (len(values) + 1)
    max_weight_from = [0] * len(values)
    for i in reversed(range(len(values))):
        node, suffix_weight = ranks[values[i]], 0
        while node:
            suffix_weight = max(suffix_weight, tree[node])
            node = node & (node - 1)
        max_weight_from[i], node = weights[i] + suffix_weight, ranks[values[i]]
        while node < len(tree):
            tree[node], node = max(tree[node], max_weight_from[i]), node + (
                node & -node
            )

    mask = []
    remaining_weight = max(max_weight_from, default=0)
    last_value = None
    for value, weight, total in zip(values, weights, max_weight_from):
        mask.append(
            bool(
                total == remaining_weight and (last_value is None or value > last_value)
            )
        )
        if mask[-1]:
            remaining_weight = remaining_weight - weight
            last_value = value
    return mask
