"""Choose broadcast and repartitioning strategies based on input size.

Spark often discovers that one side of a join is small only after shuffling the large side. These checks decide up
front. Inputs above the thresholds fall back to a shuffle join, where adaptive query execution handles skew.
"""

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from leasemart.storage.folders import file_sizes

MAX_BROADCAST_IDS = 3_000_000
MAX_BROADCAST_FILE_BYTES = 32 * 1024 * 1024
MAX_REPARTITION_FILE_BYTES = 256 * 1024 * 1024
MAX_ROWS_PER_FILE_BYTE = 8


def broadcast_ids_if_small(ids: DataFrame, max_rows: int) -> DataFrame:
    """Mark `ids` for broadcast if `max_rows`, a known upper bound on its row count, is within the limit."""
    return broadcast(ids) if max_rows <= MAX_BROADCAST_IDS else ids


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark `df` for broadcast if its input files are small. `df` must not fan out those files' rows."""
    return broadcast(df) if _is_input_size_within(df, MAX_BROADCAST_FILE_BYTES) else df


def repartition_if_small(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition an input that is too small to be split on read, so expensive per-row work uses all cores."""
    if not _is_input_size_within(df, MAX_REPARTITION_FILE_BYTES):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, id_column)


def estimate_row_count(df: DataFrame, min_rows: int) -> int:
    """Return the row count of the DataFrame's input Parquet files, or `min_rows` if that is greater.

    Reads only the file footers, and skips even those if the files are too small to exceed `min_rows`.
    """
    files = df.inputFiles()
    if not files or _is_input_size_within(df, min_rows // MAX_ROWS_PER_FILE_BYTE):
        return min_rows
    return max(
        min_rows,
        df.sparkSession.read.schema(StructType()).parquet(*map(unquote, files)).count(),
    )


def _is_input_size_within(df: DataFrame, max_bytes: int) -> bool:
    files = df.inputFiles()
    return bool(files) and all(
        total <= max_bytes for total in accumulate(file_sizes(df.sparkSession, files))
    )
