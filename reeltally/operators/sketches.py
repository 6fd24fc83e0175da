"""Fixed-size, mergeable sketches for approximate aggregation.

Sketches are merged in two stages. With a single stage, one task would receive a sketch from every
input split, which on a very large table is itself a large amount of data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256

# A KLL sketch of this size has a rank error of at most about 0.04 percent.
_QUANTILE_SKETCH_SIZE = 8192

# A HyperLogLog sketch of 2**14 buckets takes 8 KB and has a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14

# Tracking this many items keeps each item's count error below 0.03 percent of the total row count.
_FREQUENT_ITEMS_TRACKED = 10_000


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of the integer ``value_columns`` per group in a single pass.

    Returns ``keys``, ``column_name``, ``pct``, the exact ``n`` and ``max_value``, and ``estimate``,
    which is an observed value, or null if the group has no non-null values.
    """
    sketch_size = _QUANTILE_SKETCH_SIZE
    ranks = F.lit([percentile / 100 for percentile in percentiles])

    def build_partial_summary(name: str) -> Column:
        sketch = F.kll_sketch_agg_bigint(name, sketch_size).alias("sketch")
        return F.struct(
            F.count(name).alias("n"), F.max(name).alias("top"), sketch
        ).alias(name)

    def merge_partial_summaries(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum(f"{name}.n")).alias("n"),
            F.max(f"{name}.top").alias("max_value"),
            F.kll_merge_agg_bigint(f"{name}.sketch", sketch_size).alias("sketch"),
        )

    estimates = F.when(
        F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        df.withColumn("merge_group", _merge_group())
        .groupBy(*keys, "merge_group")
        .agg(*map(build_partial_summary, value_columns))
        .groupBy(*keys)
        .agg(F.array(*map(merge_partial_summaries, value_columns)).alias("columns"))
        .select(*keys, F.inline("columns"))
        .withColumn("estimates", estimates)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .withColumn("estimate", F.get("estimates", "position"))
        .select(*keys, "column_name", "pct", "n", "max_value", "estimate")
    )


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's exact row count (``rows``) and an HLL ``sketch`` of its distinct values."""
    # Hash first, because the sketch would ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(value_column), _DISTINCT_SKETCH_BITS)
    return (
        df.withColumn("merge_group", _merge_group())
        .groupBy(*keys, "merge_group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch"))
    )


def find_frequent_items(
    df: DataFrame, value_column: str, min_share: float
) -> DataFrame:
    """Find values whose estimated share of the non-null rows is at least ``min_share``.

    Returns ``item``, its estimated ``count`` and the exact ``total``, without shuffling raw values.
    """
    max_items_tracked = F.lit(_FREQUENT_ITEMS_TRACKED)
    top_k = F.lit(int(2 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col(value_column), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        df.dropna(subset=[value_column])
        .withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Combining zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(F.lit(value_column))
        .agg(F.sum("rows").alias("total"), merged_sketch.alias("sketch"))
        .select(F.inline(estimates), "total")
        .filter(F.col("count") >= min_share * F.col("total"))
    )
