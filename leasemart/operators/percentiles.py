"""Compute exact percentiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, log1p, signum, when

from leasemart.operators.joins import join_on
from leasemart.storage.scratch import materialize

# Buckets per unit of ln(1 + |value|): each is 0.1% wide, and magnitudes up to a billion span about 40,000 buckets.
BUCKET_DENSITY = 1_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return `n_values` and the named percentiles of each group's non-null values, using linear interpolation.

    A histogram locates the buckets that contain the target ranks. Only the distinct values in those buckets are sorted.
    """
    value = col(value_column)
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKET_DENSITY)
    value_counts = materialize(
        df.dropna(subset=value_column).groupBy(*keys, value_column).count()
    ).withColumn("_bucket", bucket)

    def fractional_rank(fraction: float) -> Column:
        return (col("n_values") - 1) * fraction

    def contains_rank(rank: Column) -> Column:
        return (col("_first_rank") <= rank) & (rank < col("_first_rank") + col("count"))

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col("count")

    def value_at(rank: Column) -> Column:
        return F.max(when(contains_rank(rank), value))

    def percentile(fraction: float) -> Column:
        lower = value_at(floor(fractional_rank(fraction)))
        upper = value_at(ceil(fractional_rank(fraction)))
        return lower + (upper - lower) * (
            fractional_rank(fraction) - floor(fractional_rank(fraction))
        )

    target_ranks = [
        round_fn(fractional_rank(fraction))
        for fraction in fractions.values()
        for round_fn in (floor, ceil)
    ]
    target_buckets = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("_first_rank", count_preceding(keys, "_bucket"))
        .withColumn("n_values", F.sum("count").over(Window.partitionBy(*keys)))
        .filter(greatest(*map(contains_rank, target_ranks)))
        .drop("count")
    )
    return (
        join_on(value_counts, target_buckets, ["_bucket"], null_safe=keys)
        .withColumn(
            "_first_rank",
            col("_first_rank") + count_preceding([*keys, "_bucket"], value_column),
        )
        .groupBy(*keys, "n_values")
        .agg(
            *(percentile(fraction).alias(name) for name, fraction in fractions.items())
        )
    )
