"""Write and read a corpus as entropy-coded token ids, sorted by document id.

A token directory contains three tables. They are written through Spark, so any file system is supported and failed
tasks leave no partial output.

    frequencies   the token frequency table shared by all blocks, computed over the whole corpus
    blocks        one row per independent rANS block (see `rans`), with the ids and lengths of its documents
    parts         each range partition's start offset in the token stream; written last as the completion marker
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    asc_nulls_last,
    col,
    inline,
    spark_partition_id,
    xxhash64,
)

from leasemart.llm.batches import map_batches, lengths_to_offsets, text_slices
from leasemart.llm.rans import FrequencyTable, decode_block, encode_block
from leasemart.llm.tokenizing import pack_token_ids, worker_encoder
from leasemart.operators.sizing import broadcast_if_small
from leasemart.storage.scratch import ScratchFolder

_INDEX_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, lengths array<long>"
_STAGED_BLOCK_SCHEMA = (
    f"{_INDEX_SCHEMA}, vocabulary array<long>, counts array<long>, ranks binary"
)
_BLOCK_SCHEMA = f"{_INDEX_SCHEMA}, part int, block binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

# Blocks are already compressed and about 2 MB each. Keep row groups small, since readers buffer a whole row group.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the tokens in document id order to a new directory at `path`.

    Texts are shuffled and tokenized once. Token ids are staged in compressed blocks until the frequencies are known.
    A null or empty text encodes to just `end_id`, and a very long text produces an oversized block. Null ids sort last.
    Rows with duplicate ids are all written, ordered by text hash. Empty input produces a directory with no blocks.
    Other columns are ignored, and an existing directory is never overwritten.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with ScratchFolder(spark) as scratch:
        staged = map_batches(
            sorted_texts,
            partial(_build_staged_blocks, tokenizer_path, end_id),
            _STAGED_BLOCK_SCHEMA,
        )
        staged = scratch.keep(
            staged.withColumn("part", spark_partition_id()), **_BLOCK_FILE_OPTIONS
        )
        table = _build_frequency_table(staged)
        used_ids = np.flatnonzero(table.frequencies)
        frequencies = pa.table(
            {
                "token_id": used_ids,
                "frequency": table.frequencies[used_ids].astype(np.int64),
            }
        )
        spark.createDataFrame(frequencies).coalesce(1).write.parquet(
            f"{path}/frequencies"
        )

        blocks = map_batches(
            staged, partial(_encode_staged_blocks, table), _BLOCK_SCHEMA
        )
        id_bounds = {"first_id": array_min("doc_ids"), "last_id": array_max("doc_ids")}
        writer = (
            blocks.withColumns(id_bounds)
            .sortWithinPartitions("part", "offset")
            .write.partitionBy("part")
        )
        writer.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")

    part_sizes = (
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's `doc_id`, stream offset `start`, `n_tokens` and `token_ids` (little-endian uint32).

    Blocks are decoded in parallel, and a corrupt block fails the read. If an inclusive (min, max) `id_range` is given,
    only overlapping blocks are read, each decoded from the last checkpoint before its first matching document.
    """
    frequencies = spark.read.parquet(f"{path}/frequencies").toArrow()
    table = FrequencyTable(
        frequencies["token_id"].to_numpy(), frequencies["frequency"].to_numpy()
    )
    blocks = _read_blocks(spark, path).join(
        broadcast_if_small(spark.read.parquet(f"{path}/parts")), "part"
    )
    if id_range:
        blocks = blocks.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, lengths, block in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            doc_slice = _id_range_slice(doc_ids.values, id_range)
            offsets = lengths_to_offsets(lengths.values.to_numpy())[
                doc_slice.start : doc_slice.stop + 1
            ]
            token_ids = decode_block(block.as_py(), table, offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values[doc_slice],
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pack_token_ids(token_ids, np.diff(offsets)).cast(
                        pa.binary()
                    ),
                }
            )

    positioned = blocks.select(
        (col("part_start") + col("offset")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    return map_batches(positioned, decode_batches, _DOCUMENT_SCHEMA)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, first_id long, last_id long").parquet(
        f"{path}/blocks"
    )


def _build_staged_blocks(
    tokenizer_path: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into staged blocks.

    Token ids are stored as per-block frequency ranks split into byte planes, which zstd compresses quickly.
    """
    offset = 0
    for batch in batches:
        for doc_slice in text_slices(batch["text"]):
            token_ids, lengths = worker_encoder(tokenizer_path).encode(
                batch["text"][doc_slice], end_id
            )
            counts = np.bincount(token_ids)
            vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
            ranks = np.zeros(len(counts), np.min_scalar_type(len(vocabulary)))
            ranks[vocabulary] = np.arange(len(vocabulary))
            byte_planes = (
                ranks.take(token_ids)
                .view(np.uint8)
                .reshape(len(token_ids), -1)
                .T.ravel()
            )
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(lengths)], batch["doc_id"][doc_slice]
                    ),
                    "lengths": [lengths],
                    "vocabulary": [vocabulary],
                    "counts": [counts[vocabulary]],
                    "ranks": [pa.compress(byte_planes, "zstd", asbytes=True)],
                }
            )
            offset += len(token_ids)


def _build_frequency_table(staged: DataFrame) -> FrequencyTable:
    """Build the shared frequency table. Collects one row per token id, so the vocabulary size bounds driver memory."""
    counts = staged.select(inline(arrays_zip("vocabulary", "counts"))).toDF(
        "token_id", "n"
    )
    totals = (
        counts.groupBy("token_id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("token_id")
    )
    return FrequencyTable.from_counts(
        totals["token_id"].to_numpy(), totals["n"].to_numpy()
    )


def _encode_staged_blocks(
    table: FrequencyTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for staged_block in (
        batch.slice(i, 1) for batch in batches for i in range(len(batch))
    ):
        vocabulary = staged_block["vocabulary"][0].values.to_numpy()
        n_tokens = staged_block["n_tokens"][0].as_py()
        rank_dtype = np.min_scalar_type(len(vocabulary))
        byte_planes = pa.decompress(
            staged_block["ranks"][0].as_buffer(), n_tokens * rank_dtype.itemsize, "zstd"
        )
        ranks = (
            np.column_stack(np.frombuffer(byte_planes, np.uint8).reshape(-1, n_tokens))
            .view(rank_dtype)
            .ravel()
        )
        block = pa.array([encode_block(vocabulary.take(ranks), table)])
        yield staged_block.drop_columns(
            ["vocabulary", "counts", "ranks"]
        ).append_column("block", block)


def _id_range_slice(sorted_ids: pa.Array, id_range: tuple[int, int] | None) -> slice:
    if not id_range:
        return slice(0, len(sorted_ids))
    non_null_ids = pc.drop_null(sorted_ids).to_numpy()
    start = int(np.searchsorted(non_null_ids, id_range[0]))
    return slice(
        start, max(start, int(np.searchsorted(non_null_ids, id_range[1], "right")))
    )
