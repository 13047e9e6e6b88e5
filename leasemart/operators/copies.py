"""Detect duplicate rows that differ only in their id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, sha2, to_json, unhex

from leasemart.operators.hot_keys import salted_join
from leasemart.storage.scratch import ScratchFolder


def content_digest(df: DataFrame) -> Column:
    """Return a SHA-256 digest of all columns except `id`, to compare rows without shuffling their contents.

    JSON encoding distinguishes nulls from empty strings and preserves column boundaries.
    """
    content_columns = [col(name).cast("string") for name in df.columns if name != "id"]
    return unhex(sha2(to_json(array(*content_columns)), 256))


def find_duplicate_rows(
    df: DataFrame, extra_columns: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Return the rows that duplicate a row with a lower id.

    The result has `id`, `kept_id` (the lowest id with the same content), `extra_columns` and `n_copies`.
    """
    hashed_df = scratch.keep(
        df.select("id", *extra_columns, content_digest(df).alias("_digest"))
    )
    duplicate_groups = (
        hashed_df.groupBy("_digest")
        .agg(F.min("id").alias("kept_id"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    return (
        salted_join(duplicate_groups, hashed_df, "_digest", child_id="id")
        .filter(col("id") > col("kept_id"))
        .select("id", "kept_id", *extra_columns, "n_copies")
    )
