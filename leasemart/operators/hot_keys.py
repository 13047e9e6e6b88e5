"""Detect hot keys, which have too many rows for one task, and salt them to avoid join skew.

Adaptive query execution cannot split the nullable side of an outer join, or a join fed directly by an aggregate.
Parent-to-child joins are usually one or the other, so they are salted here, and only for the keys that need it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from leasemart.functions.columns import ColumnOrName
from leasemart.operators.joins import join_on
from leasemart.operators.sizing import estimate_row_count

HOT_KEY_SETTING = "spark.leasemart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000

# A hot key must also account for more than 1 / MAX_HOT_KEYS of all rows, which bounds the broadcast size.
MAX_HOT_KEYS = 1_000_000

ROW_COUNT_COLUMN = "_n_rows"
SALT_COUNT_COLUMN = "_n_slices"
SALT_COLUMN = "_slice"
_IS_CHILD = "_is_child"


def hot_keys(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return the hot keys with their salt counts and any extra aggregates, marked for broadcast."""
    return hot_keys_from_counts(
        df.groupBy(*keys).agg(count("*").alias(ROW_COUNT_COLUMN), *aggregates), df
    )


def hot_keys_from_counts(counts: DataFrame, source_df: DataFrame) -> DataFrame:
    """Like `hot_keys`, but use a precomputed `ROW_COUNT_COLUMN`. `source_df` must not fan out its input files' rows.

    A key with n rows gets sqrt(n) salt values, which keeps both the rows per salt and the number of salts small. The
    result depends only on the data, so it is identical everywhere it appears in a plan and across retries.
    """
    min_threshold = int(
        source_df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    threshold = (
        estimate_row_count(source_df, min_threshold * MAX_HOT_KEYS) // MAX_HOT_KEYS
    )
    hot = counts.filter(col(ROW_COUNT_COLUMN) > threshold)
    return broadcast(
        hot.withColumn(SALT_COUNT_COLUMN, ceil(sqrt(ROW_COUNT_COLUMN))).drop(
            ROW_COUNT_COLUMN
        )
    )


def salted_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    how: str = "inner",
    *,
    child_id: ColumnOrName,
    null_safe: Sequence[str] = (),
    parent_id: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a one-to-many join, salting hot keys to spread their child rows across tasks.

    `how` is inner, left (keep unmatched parents) or right (keep unmatched children). Nulls never match in `key`, but
    do match in the additional `null_safe` join keys. `child_id` identifies a child within its parent. If many parents
    have a null `key`, pass `parent_id` to spread those across tasks as well.

    Hot key detection scans the child keys a second time. Callers that can compute the children's hot keys more
    cheaply can pass them as `hot`.
    """
    has_key = col(key).isNotNull()
    hot = (
        hot_keys(children.filter(has_key), [key, *null_safe])
        if hot is None
        else hot.select(key, *null_safe, SALT_COUNT_COLUMN)
    )

    # Non-hot keys always get salt 0. Null keys never match, so any well-distributed salt works for them.
    child_hash = xxhash64(child_id)
    child_salt = when(
        has_key, pmod(child_hash, coalesce(SALT_COUNT_COLUMN, lit(1)))
    ).otherwise(child_hash)
    salted_children = (
        join_on(children, hot, [key], "left", null_safe=null_safe)
        .withColumns({SALT_COLUMN: child_salt, _IS_CHILD: lit(True)})
        .drop(SALT_COUNT_COLUMN)
    )

    exploded_salts = explode_outer(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
    default_salt = when(has_key, 0).otherwise(xxhash64(parent_id or key))
    replicated_parents = (
        join_on(parents, hot, [key], "left", null_safe=null_safe)
        .withColumn(SALT_COLUMN, exploded_salts)
        .withColumn(SALT_COLUMN, coalesce(SALT_COLUMN, default_salt))
    )

    joined_df = join_on(
        replicated_parents,
        salted_children,
        [key, SALT_COLUMN],
        how,
        null_safe=null_safe,
    )
    if how == "left":
        # A hot parent always has children, so its unmatched replicas are salting artifacts and must be dropped.
        joined_df = joined_df.filter(isnull(SALT_COUNT_COLUMN) | isnotnull(_IS_CHILD))
    return joined_df.drop(SALT_COUNT_COLUMN, SALT_COLUMN, _IS_CHILD)
