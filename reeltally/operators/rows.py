"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key, and add per-key ``aggregates``.

    Partial aggregation means each task shuffles one row per key, so hot keys do not cause skew.
    """
    return _deduplicate_by_key(rows, keys, order, F.min, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the highest ``order``. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, order, F.max, aggregates)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *value_columns)).alias("chosen"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = [
        name if name in keys else f"chosen.{name}" for name in rows.columns
    ]
    return aggregated_df.select(*output_columns, *aggregates)


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once and reused by later filters and projections.

    Catalyst would inline a plain projection into each pushed-down predicate, parsing a document
    several times. The generator acts as an optimization barrier.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))
