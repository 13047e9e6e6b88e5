"""Deduplicate to one row per key.

Uses aggregates rather than windows, so each task pre-aggregates its rows before the shuffle, regardless of key skew.
Each column is aggregated separately so that Spark can prune unused ones; rows that tie on `order_by` must therefore be
exact duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key."""
    return _select_per_key(min_by, df, keys, order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` value for each key."""
    return _select_per_key(max_by, df, keys, order_by)


def _select_per_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    # A single ordering column must be non-null; with multiple columns, nulls sort first.
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return df.groupBy(*keys).agg(
        *(agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys)
    )
