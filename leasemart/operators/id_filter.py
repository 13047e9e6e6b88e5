"""A Bloom filter for pre-filtering a table before a shuffle join when there are too many ids to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from leasemart.operators.sizing import MAX_BROADCAST_IDS, estimate_row_count

FILE_ROWS_PER_WORD = 16
MIN_WORDS = 1024

_WORD = "_word"
_BITS = "_bits"


def with_bloom_filter_flag(
    df: DataFrame, column: str, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true where `column` is in the single-column DataFrame `ids`, and false for most other rows.

    Each id sets one bit in a table of 64-bit words. The table is capped at the broadcast limit, beyond which more ids
    only increase the false positive rate.
    """
    n_file_rows = estimate_row_count(ids, MIN_WORDS * FILE_ROWS_PER_WORD)
    n_words = min(n_file_rows // FILE_ROWS_PER_WORD, MAX_BROADCAST_IDS)
    bit_index = pmod(xxhash64(col(column).cast("long")), lit(64 * n_words))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bloom_filter = (
        ids.toDF(column)
        .groupBy(word_index.alias(_WORD))
        .agg(bit_or(bit_mask).alias(_BITS))
    )
    return (
        df.join(broadcast(bloom_filter), word_index == col(_WORD), "left")
        .withColumn(flag_column, zeroifnull(_BITS).bitwiseAND(bit_mask) != 0)
        .drop(_WORD, _BITS)
    )
