"""Run NumPy code on size-bounded Arrow batches of text."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from leasemart.llm.worker_memory import release_stale_caches
from leasemart.session import defaulting_to, is_single_process

BATCH_BYTES = 4 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Word-level processing needs many times the input size in memory, so it handles each batch in smaller slices.
SLICE_BYTES = 512 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about `BATCH_BYTES`, unless the session already configures a limit.

    By default a batch is often a task's entire input, with two off-heap copies in the JVM and a third in Python.
    """
    return defaulting_to(spark, {BATCH_BYTES_SETTING: str(BATCH_BYTES)})


def arrow_column(
    df: DataFrame,
    input_column: str,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> Column:
    """Apply `func` to `input_column` as an Arrow UDF. The other columns stay in the JVM."""
    _set_worker_import_path(df.sparkSession)

    def apply(values: pa.Array) -> pa.Array:
        release_stale_caches()
        return func(values)

    return arrow_udf(apply, data_type)(input_column)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    _set_worker_import_path(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_stale_caches()
        return func(batches)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    _set_worker_import_path(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        release_stale_caches()
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary())
    binary = pc.fill_null(binary, b"") if binary.null_count else binary
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and the byte offsets of its values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the n + 1 offsets that delimit each text's words."""
    data, offsets = utf8_buffer(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_bytes = np.frombuffer(lowercased, np.uint8)[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. This makes one call per word, so deduplicate the input first."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def text_slices(texts: pa.Array, n_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts. Each slice fits in `n_bytes`, excluding its last text."""
    return slices_by_weight(np.diff(utf8_buffer(texts)[1]), n_bytes)


def slices_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices of items. Each slice's total weight fits in `budget`, excluding its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n lengths to n + 1 cumulative offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def _set_worker_import_path(spark: SparkSession) -> None:
    """Add this library to the workers' PYTHONPATH in local mode. On a cluster, install it or use `--py-files`."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if is_single_process(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
