"""DataFrame helpers shared by corpus operators. Table sizes affect query plans, never results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.skew import skew_safe_join

# Broadcast threshold for a materialized table's estimated size (row count times row width).
BROADCAST_BYTES_SETTING = "spark.reeltally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 2**24

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_NARROW_ROW_BYTES = 128


def is_broadcastable(df: DataFrame, row_bytes: float) -> bool:
    """Return whether ``df`` is small enough to broadcast at this mean row size. Runs a count."""
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return df.count() * max(row_bytes, _NARROW_ROW_BYTES) <= int(threshold)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    row_bytes: float = _NARROW_ROW_BYTES,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df``, broadcasting it if small, else salting hot keys.

    ``row_bytes`` is an upper bound on the mean row size of ``lookup_df``. ``salt_cols``
    distinguish rows that share a join key.
    """
    if is_broadcastable(lookup_df, row_bytes):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return skew_safe_join(df, lookup_df, [join_key], salt_cols, how)


def join_wide_table(
    narrow_df: DataFrame, wide_df: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join a materialized ``narrow_df`` to a ``wide_df`` that is expensive to shuffle.

    If ``narrow_df`` is small it is broadcast, and ``wide_df`` is filtered without a shuffle.
    """
    if is_broadcastable(narrow_df, _NARROW_ROW_BYTES):
        return F.broadcast(narrow_df).join(wide_df, join_key)
    return skew_safe_join(narrow_df, wide_df, [join_key], salt_cols)


def semi_join_ids(df: DataFrame, join_key: Column, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``join_key`` is in ``ids_df``, one integer column that is cheap to count."""
    return _filter_by_ids(df, join_key, ids_df, "left_semi")


def anti_join_ids(df: DataFrame, join_key: Column, ids_df: DataFrame) -> DataFrame:
    """Keep rows with no match in ``ids_df``, the complement of :func:`semi_join_ids`."""
    return _filter_by_ids(df, join_key, ids_df, "left_anti")


def _filter_by_ids(
    df: DataFrame, join_key: Column, ids_df: DataFrame, how: str
) -> DataFrame:
    temp_col = "listed" + "_" * max(map(len, df.columns))
    lookup_df = ids_df.toDF(temp_col)
    lookup_df = (
        F.broadcast(lookup_df)
        if is_broadcastable(lookup_df, _NARROW_ROW_BYTES)
        else lookup_df.distinct()
    )
    return df.join(lookup_df, join_key == F.col(temp_col), how)


def bounded_sample(df: DataFrame, hash_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``hash_cols``, so retries are deterministic."""
    row_hash = F.shiftrightunsigned(F.xxhash64(*hash_cols), 2)
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(row_hash < int(2**62 * fraction))
        .orderBy(row_hash, *hash_cols)
        .limit(max_rows)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over a key's preceding rows, by ``bucket_col`` then ``order_col``.

    The caller must split each key into buckets. Only the bucket totals of a key are shuffled to a
    single task.
    """
    bucket_window = Window.partitionBy(*keys).orderBy(bucket_col)
    row_window = Window.partitionBy(*keys, bucket_col).orderBy(order_col)

    def sum_preceding(amount: Column, window) -> Column:
        return F.zeroifnull(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals_df = df.groupBy(*keys, bucket_col).agg(F.sum(value).alias("carried"))
    offsets_df = totals_df.withColumn(
        "carried", sum_preceding(F.col("carried"), bucket_window)
    )
    local_sums_df = df.withColumn(output_col, sum_preceding(value, row_window)).join(
        offsets_df, [*keys, bucket_col]
    )
    return local_sums_df.withColumn(
        output_col, F.col(output_col) + F.col("carried")
    ).drop("carried")
