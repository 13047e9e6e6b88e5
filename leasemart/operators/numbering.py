"""Assign gapless row numbers across a whole table without a single-partition window."""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from leasemart.operators.sizing import estimate_row_count
from leasemart.storage.scratch import ScratchFolder

ROWS_PER_RANGE = 250_000
SOURCE_ROWS_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 100

# `monotonically_increasing_id` starts each partition at a multiple of this value.
_POSITIONS_PER_PARTITION = 2**33

_KEY = "_key"
_PARTITION = "_partition"
_POSITION = "_position"


def range_sort(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows by `order_by`, ascending with nulls last."""
    return rows.orderBy(*map(asc_nulls_last, order_by))


def partition_by_range(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows like `range_sort`, without sorting within partitions.

    Broadcast joins preserve this partitioning, so their larger output needs no further shuffle for a sort that starts
    with the same columns. After any other join, Spark shuffles again.

    Spark would size the partitions by compressed bytes, which greatly underestimates the memory that sort needs. A
    large input therefore gets one partition per `SOURCE_ROWS_PER_RANGE` source rows, rounded up to use all cores.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_wave = n_cores * SOURCE_ROWS_PER_RANGE
    n_waves = math.ceil(estimate_row_count(rows, rows_per_wave) / rows_per_wave)
    sort_columns = map(asc_nulls_last, order_by)
    return (
        rows.repartitionByRange(n_waves * n_cores, *sort_columns)
        if n_waves > 1
        else rows.repartitionByRange(*sort_columns)
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str], scratch: ScratchFolder, first: int = 1
) -> DataFrame:
    """Set `id` to consecutive numbers starting at `first`, ordered by `order_by` ascending with nulls last.

    A range sort spreads even a skewed value of the leading column across partitions. The sorted rows are materialized
    once to make their positions stable; a per-partition offset then converts positions to row numbers.
    """
    position_columns = {
        _PARTITION: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    indexed_df = scratch.keep(range_sort(rows, order_by).withColumns(position_columns))
    partition_stats = sorted(
        indexed_df.groupBy(_PARTITION).agg(F.min(_POSITION), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][_PARTITION] + 1 if partition_stats else 1)
    for partition_id, first_position, n_rows in partition_stats:
        offsets[partition_id] = first - first_position
        first += n_rows
    return indexed_df.withColumn(
        "id", col(_POSITION) + _lookup_by_partition(offsets)
    ).drop(_PARTITION, _POSITION)


def number_stored_rows(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like `number_rows` but without materializing, for rows read from Parquet files and ordered by id columns.

    The rows in each range are counted first, which scans only the id columns. The other columns are read once.
    """
    ranged_df, n_ranges = _with_range_id(rows, order_by)
    counts = dict(ranged_df.groupBy(_PARTITION).count().collect())
    offsets = list(
        accumulate((counts.get(range_id, 0) for range_id in range(n_ranges)), initial=1)
    )
    sorted_df = ranged_df.repartitionById(n_ranges, _PARTITION).sortWithinPartitions(
        *map(asc_nulls_last, order_by)
    )
    position = monotonically_increasing_id() % _POSITIONS_PER_PARTITION
    return sorted_df.withColumn("id", position + _lookup_by_partition(offsets)).drop(
        _PARTITION
    )


def _with_range_id(rows: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with a range id column added, and the number of ranges.

    Spark's own range boundaries vary between actions. These are fixed; sampling only balances the range sizes.
    """
    n_rows = estimate_row_count(rows, 1)
    n_ranges = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_RANGE),
    )
    nulls_last_fields = [
        field
        for name in order_by
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    keyed_df = rows.withColumn(_KEY, struct(*nulls_last_fields))
    is_sampled = (
        xxhash64(*order_by) % math.ceil(n_rows / (n_ranges * SAMPLES_PER_RANGE)) == 0
    )
    sample = sorted(
        key for (key,) in keyed_df.filter(is_sampled).select(_KEY).distinct().collect()
    )
    lower_bounds = [
        key.asDict() for key in sample[:: math.ceil(len(sample) / n_ranges) or 1]
    ]

    # Binary search for the last range whose lower bound is <= the sort key. Keys below all bounds go to range 0.
    boundaries = from_json(
        lit(json.dumps(lower_bounds)), ArrayType(keyed_df.schema[_KEY].dataType)
    )
    keyed_df = keyed_df.withColumn(_PARTITION, lit(0))
    for bit in reversed(range((len(lower_bounds) - 1).bit_length())):
        candidate_id = col(_PARTITION) + 2**bit
        meets_lower_bound = get(boundaries, candidate_id) <= col(_KEY)
        keyed_df = keyed_df.withColumn(
            _PARTITION, when(meets_lower_bound, candidate_id).otherwise(col(_PARTITION))
        )
    return keyed_df.drop(_KEY), len(lower_bounds) or 1


def _lookup_by_partition(values: list[int]) -> Column:
    return get(from_json(lit(str(values)), "array<bigint>"), _PARTITION)
