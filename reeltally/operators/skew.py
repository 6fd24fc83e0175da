"""Salted joins for skewed keys.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the join
key. That is the common case here, so hot keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sampling interval: a key gets at most about one split point per this many rows.
SPLIT_ROWS_SETTING = "spark.reeltally.splitRows"
DEFAULT_SPLIT_ROWS = 512

MAX_SPLIT_POINTS = 65_535
_POINTS_PER_PARTITION = 15
_MERGE_TASKS = 64
_GROUP_SALTS = 1024


def get_split_point_limit(spark: SparkSession) -> int:
    """Return the number of split points needed to balance the session's shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(num_partitions * _POINTS_PER_PARTITION, MAX_SPLIT_POINTS)


def sample_split_points(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uniformly sample at most ``MAX_SPLIT_POINTS`` distinct values of ``columns`` from ``rows``.

    A key receives split points in proportion to its size, so hot keys get many and most keys get
    none. Split points affect only partitioning, never the result. Sampling is hash-based, so it is
    deterministic across task retries and recomputation.
    """
    spark = rows.sparkSession
    rows_per_split = int(spark.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS)))
    sample_hash = F.shiftrightunsigned(F.xxhash64(*columns), 2)
    sampled_df = (
        rows.select(*columns).filter(sample_hash < 2**62 // rows_per_split).distinct()
    )
    return (
        sampled_df.coalesce(_MERGE_TASKS)
        .orderBy(sample_hash, *columns)
        .limit(get_split_point_limit(spark))
    )


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``lookup_df`` of any size that has one row per key.

    ``spread_by`` names columns that distinguish rows with the same join key. Their hash salts a hot
    key's rows, with one extra salt per split point. Only lookup rows for hot keys are replicated.
    """
    hot_keys_df = (
        sample_split_points(rows, [*keys, *spread_by])
        .groupBy(*keys)
        .agg(F.count("*").alias("last_salt"))
    )
    max_salt = F.coalesce("last_salt", F.lit(0))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys_df), list(keys), "left")
        return joined_df.select(*df.columns, salt.alias("salt"))

    salted_df = add_salt(rows, F.pmod(F.hash(*spread_by), max_salt + 1))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key ``aggregates`` to each row without shuffling a key's rows into one partition.

    The aggregation also collects the salts present in each group, and its result is replicated
    only for those salts.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(_GROUP_SALTS))
    )
    aggregated_df = salted_df.groupBy(*keys).agg(
        F.collect_set("salt").alias("salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    replicated_df = aggregated_df.select(
        *keys, F.explode("salts").alias("salt"), *aggregates
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")
