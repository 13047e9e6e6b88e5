"""Compute running aggregates and lead values per key, without sending a hot key to a single task.

A non-hot key is one window partition. A hot key is split into slices: consecutive ranges of its ordering column. Each
slice is a separate window partition, and one summary row per slice carries values over between them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    lead,
    lit,
    min_by,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from leasemart.functions.columns import ColumnOrName, as_column
from leasemart.operators.hot_keys import SALT_COUNT_COLUMN, SALT_COLUMN, hot_keys
from leasemart.storage.scratch import materialize

_RANGES_PER_KEY = 64
_ID_BITS_PER_SLICE = 14
_BEFORE_ALL_SLICES = -(2**62)


@dataclass(frozen=True)
class RunningAggregate:
    """A window expression that can be computed per slice and merged across consecutive slices.

    `over` is the window function, applied both to a slice's rows and to the slice summaries. `summarize` aggregates a
    slice's values, given their sort key. `combine` merges a row's within-slice result with the other slices' carry-over.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        as_column(value),
        over=lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, _sort_key: F.sum(column),
        combine=lambda partial_sum, carry_over: zeroifnull(partial_sum)
        + zeroifnull(carry_over),
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum over the preceding rows; null for the first row."""
    return RunningAggregate(
        as_column(value),
        over=lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, _sort_key: F.max(column),
        combine=greatest,
    )


def lead_struct(*column_names: str) -> RunningAggregate:
    """Build a struct of the given columns from the next row; null for the last row."""
    return RunningAggregate(
        struct(*column_names),
        lambda column, window: lead(column).over(window),
        min_by,
        coalesce,
    )


def with_slice_id(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Add `SALT_COLUMN`: for hot keys, a slice id that is non-decreasing in the numeric `order_by`; otherwise null.

    Ids can be clustered, for example on both sides of a large gap. A hot key is therefore split into a few ranges
    first, and each range that is still hot is split again between its own minimum and maximum id.
    """
    position = col(order_by).cast("double")
    low = col("_low")
    high = col("_high")
    relative_position = when(
        high > low, zeroifnull((position - low) / (high - low))
    ).when(high == low, 0)

    def split_hot_keys(
        input_df: DataFrame, group_keys: list[str], n_splits: Column, output_column: str
    ) -> DataFrame:
        hot = hot_keys(
            input_df.dropna(subset=group_keys),
            group_keys,
            F.min(position).alias("_low"),
            F.max(position).alias("_high"),
        )
        return input_df.join(hot, group_keys, "left").select(
            *input_df.columns, floor(relative_position * n_splits).alias(output_column)
        )

    ranged_df = split_hot_keys(df, list(keys), lit(_RANGES_PER_KEY), "_range")
    sliced_df = split_hot_keys(
        ranged_df, [*keys, "_range"], col(SALT_COUNT_COLUMN), SALT_COLUMN
    )
    return sliced_df.withColumn(
        SALT_COLUMN, shiftleft("_range", 32) + zeroifnull(SALT_COLUMN)
    ).drop("_range")


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    hot: DataFrame | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the named running columns per key, ordered by the id column `order_by` ascending with nulls first.

    Rows with a null key belong to no sequence and are dropped. The rest are shuffled once and read three times: for
    hot key detection (unless `hot` is given), for the slice summaries, and for the result. Slices are fixed id ranges,
    so assigning them needs no extra scan. Their summaries are materialized, and sliced again if a key has many.
    """
    keyed_df = df.dropna(subset=list(keys))
    hot = (
        broadcast(materialize(hot_keys(keyed_df, keys)))
        if hot is None
        else hot.select(*keys, SALT_COUNT_COLUMN)
    )
    id_range = coalesce(
        shiftright(order_by, _ID_BITS_PER_SLICE), lit(_BEFORE_ALL_SLICES)
    )
    slice_if_hot = when(isnotnull(SALT_COUNT_COLUMN), id_range).alias(SALT_COLUMN)
    sliced_df = keyed_df.join(hot, list(keys), "left").select(*df.columns, slice_if_hot)

    summaries = materialize(
        _aggregate_slices(sliced_df, keys, order_by, columns).withColumnRenamed(
            SALT_COLUMN, "_id_range"
        )
    )
    carry_aggregates = {
        _carry_column_name(name): replace(agg, value=col(name))
        for name, agg in columns.items()
    }
    carry_df = with_sliced_running_columns(
        with_slice_id(summaries, keys, "_id_range"),
        keys,
        "_id_range",
        **carry_aggregates,
    )
    return _apply_carry_over(
        sliced_df,
        carry_df.withColumnRenamed("_id_range", SALT_COLUMN),
        keys,
        order_by,
        columns,
    )


def with_sliced_running_columns(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    **columns: RunningAggregate,
) -> DataFrame:
    """Like `with_running_columns`, for rows that already have `SALT_COLUMN`.

    Each key's slice summaries must fit in a single task.
    """
    across_slices = Window.partitionBy(*keys).orderBy(SALT_COLUMN)
    carry_df = _aggregate_slices(sliced_df, keys, order_by, columns).withColumns(
        {
            _carry_column_name(name): agg.over(col(name), across_slices)
            for name, agg in columns.items()
        }
    )
    return _apply_carry_over(sliced_df, carry_df, keys, order_by, columns)


def _aggregate_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    aggregates = [
        agg.summarize(agg.value, struct(order_by)).alias(name)
        for name, agg in columns.items()
    ]
    return (
        sliced_df.filter(isnotnull(SALT_COLUMN))
        .groupBy(*keys, SALT_COLUMN)
        .agg(*aggregates)
    )


def _apply_carry_over(
    sliced_df: DataFrame,
    carry_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    """Merge within-slice results with the carry-over values. The join reuses the window's partitioning."""
    within_slice = Window.partitionBy(*keys, SALT_COLUMN).orderBy(order_by)
    partial_df = sliced_df.withColumns(
        {name: agg.over(agg.value, within_slice) for name, agg in columns.items()}
    )
    combined = [
        agg.combine(col(name), col(_carry_column_name(name))).alias(name)
        for name, agg in columns.items()
    ]
    return partial_df.join(
        carry_df.drop(*columns), [*keys, SALT_COLUMN], "left"
    ).select(*sliced_df.drop(SALT_COLUMN).columns, *combined)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
