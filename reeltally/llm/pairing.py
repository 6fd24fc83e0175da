"""Join wide columns, such as document text, to both sides of id pairs.

When the values are too large to broadcast, joining each side in turn would shuffle them once per
side and again in the intermediate result. Instead, pairs with the same ``first`` are grouped into
small batches, and each value is sent directly to the batches that need it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.frames import (
    broadcast_or_salted_join,
    join_wide_table,
    is_broadcastable,
)
from reeltally.operators.rows import first_per_key
from reeltally.scratch import save_step

_BATCH_KEY = ["first", "batch"]

# A task holds one batch's values at a time, and the value for ``first`` is sent once per batch.
_PAIRS_PER_BATCH = 16


def join_pair_values(
    pairs: DataFrame,
    lookup: DataFrame,
    column: str,
    row_bytes: float,
    tie: str | None = None,
) -> DataFrame:
    """Add ``first_<column>`` and ``second_<column>`` to distinct pairs of two different ids.

    ``lookup`` must be materialized and contain every ``id`` in ``pairs``; ``row_bytes`` is its
    average row size. If it may contain duplicate ids, pass a tie-breaker column as ``tie`` to use
    the row with the lowest value.
    """

    def deduplicate(keys: list[str], df: DataFrame) -> DataFrame:
        return first_per_key(df, keys, [tie]) if tie else df

    if is_broadcastable(lookup, row_bytes):
        values = F.broadcast(deduplicate(["id"], lookup).select("id", column))
        for side in ("second", "first"):
            pairs = pairs.join(values.toDF(side, f"{side}_{column}"), side)
        return pairs

    first_value = F.first(
        F.when(F.col("id") == F.col("first"), F.col(column)), ignorenulls=True
    )
    return (
        deduplicate([*_BATCH_KEY, "id"], _join_to_pair_batches(pairs, lookup))
        .select(
            "first",
            F.col("id").alias("second"),
            F.col(column).alias(f"second_{column}"),
            first_value.over(Window.partitionBy(*_BATCH_KEY)).alias(f"first_{column}"),
        )
        .filter("first != second")
    )


def _join_to_pair_batches(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join each row of ``lookup`` to every batch of pairs that references its ``id``."""
    n_batches = F.ceil(F.count("*") / _PAIRS_PER_BATCH).alias("batches")
    hot_keys = save_step(pairs.groupBy("first").agg(n_batches).filter("batches > 1"))
    batch_members = broadcast_or_salted_join(
        pairs, hot_keys, "first", ["second"], "left"
    ).select(
        "first",
        F.pmod(F.hash("second"), F.coalesce("batches", F.lit(1))).alias("batch"),
        F.explode(F.array("first", "second")).alias("id"),
    )
    return join_wide_table(
        save_step(batch_members.distinct()), lookup, "id", _BATCH_KEY
    ).repartition(*_BATCH_KEY)
