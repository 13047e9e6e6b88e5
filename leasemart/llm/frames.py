"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from leasemart.operators.sizing import broadcast_ids_if_small

BITMAP_ADDRESS_BITS = 21


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, prefixed with underscores as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key (`doc_id`, `text_hash`) that identifies a document even with null or duplicate ids."""
    return F.struct(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(text_column).alias("text_hash"),
    )


def join_by_row_key(
    docs: DataFrame, join_key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Join `docs` to materialized `results` keyed by `row`. Small results are broadcast to avoid shuffling the text."""
    key_column = unique_column_name(docs, "row")
    lookup = broadcast_ids_if_small(
        results.withColumnRenamed("row", key_column), results.count()
    )
    return docs.join(lookup, join_key == col(key_column), how).drop(key_column)


def prefilter_by_hash(df: DataFrame, lookup: DataFrame, hash_column: str) -> DataFrame:
    """Keep the rows whose 64-bit hash may be in `lookup`, without shuffling `df`.

    The lookup hashes are aggregated into a bitmap of at most 2^21 words, so the broadcast size is bounded regardless of
    their number. False positives are possible, so follow this with an exact join.
    """
    address = shiftrightunsigned(hash_column, 64 - BITMAP_ADDRESS_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), col(hash_column).bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(address.alias("_address")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (address == col("_address")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")
