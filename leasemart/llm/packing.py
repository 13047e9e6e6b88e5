"""Bin-pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into pools of bounded size. Each pool is packed with best-fit decreasing and compared with
a lower bound. Pools that exceed their bound are reshuffled and repacked. Packing uses only the lengths; the token ids
are joined to their placements once at the end.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from leasemart.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    concat_ranges,
    map_batches,
    map_groups,
    text_slices,
)
from leasemart.llm.bins import best_fit_decreasing, bin_count_lower_bound
from leasemart.llm.frames import unique_column_name
from leasemart.llm.tokenizing import pack_token_ids, worker_encoder
from leasemart.storage.scratch import ScratchFolder, materialize

POOL_PIECES = 50_000
MAX_EXCHANGES = 3

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = "row long, length long, sequence_id long, offset long, pool long, pool_gap long, is_final boolean"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "pool", "pool_gap")


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of `capacity` ids. The first piece may be shorter.

    Returns one row per piece: `doc_id`, a zero-based `piece` index, its `start` in the document, `length`, and
    `token_ids` as little-endian 32-bit integers. A null or empty text yields one piece containing `end_id`. Rows with
    null or duplicate ids are also processed. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], SLICE_BYTES):
                ids, doc_lengths = worker_encoder(tokenizer_path).encode(
                    batch["text"][rows], end_id
                )
                n_pieces = -(-doc_lengths // capacity)
                doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
                piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
                ends = (
                    doc_lengths[doc_index]
                    - (n_pieces[doc_index] - 1 - piece_index) * capacity
                )
                lengths = np.minimum(ends, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "token_ids": pack_token_ids(ids, lengths).cast(pa.binary()),
                    }
                )

    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"), col(text_column).alias("text")
    )
    return map_batches(texts, chunk_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    pool_pieces: int = POOL_PIECES,
    max_exchanges: int = MAX_EXCHANGES,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within that sequence.

    `pool` identifies the pieces that were last packed together, and `pool_gap` is their optimality gap: repacking them
    can save at most that many sequences, so 0 proves the packing optimal. Each exchange reshuffles whole sequences and
    keeps the new packing only if it is no worse. Sequences filled exactly by one or two pieces are excluded from
    exchanges, since some optimal packing always contains them.

    Duplicate rows are placed separately, and empty input yields no sequences. Other columns are preserved unless they
    share a name with one of the four new columns. Raises ValueError if a length is null, below 1 or above `capacity`.
    """
    row_id_column = unique_column_name(pieces, "row")
    with limit_arrow_batch_size(pieces.sparkSession):
        numbered = materialize(
            pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
                row_id_column, monotonically_increasing_id()
            )
        )
    n_pending, n_valid = numbered.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pending:
        raise ValueError(
            f"{n_pending - n_valid} pieces have no length between 1 and {capacity}"
        )

    singleton_sequences = numbered.select(
        row_id_column, col("length").cast("long"), row_id_column, lit(0).cast("long")
    )
    pending = singleton_sequences.toDF("row", "length", "sequence_id", "offset")
    needs_repacking = (col("pool_gap") > 0) & ~col("is_final")
    finalized, first_pool = [], 0
    with ScratchFolder(pieces.sparkSession) as scratch:
        for _ in range(1 + max_exchanges):
            n_pools = max(1, math.ceil(n_pending / pool_pieces))
            pooled = pending.withColumn(
                "pool", first_pool + pmod(xxhash64("sequence_id"), lit(n_pools))
            )
            packed = scratch.keep(
                map_groups(
                    pooled, ["pool"], partial(_pack_pool, capacity), _PLACEMENT_SCHEMA
                )
            )
            first_pool += n_pools
            finalized.append(packed.filter(~needs_repacking))
            pending = packed.filter(needs_repacking)
            n_pending, n_pending_pools = pending.agg(
                count("*"), count_distinct("pool")
            ).first()
            if n_pending_pools < 2:
                break
        placements = reduce(DataFrame.unionByName, [*finalized, pending])
        placements = materialize(
            placements.select(col("row").alias(row_id_column), *_PLACEMENT_COLUMNS)
        )
    # Build the hash table on the narrow placements so the token ids stream through the join with no sort or spill.
    return numbered.join(placements.hint("shuffle_hash"), row_id_column).drop(
        row_id_column
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, and collect the `doc_ids` and `offsets` for an attention mask."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_pool(capacity: int, pieces: pa.Table) -> pa.Table:
    """Repack one pool, keeping the previous packing if it uses fewer sequences, and compute the optimality gap."""
    pieces = pieces.sort_by("row")
    lengths = pieces["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    _, previous_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
    if previous_bins.max() < bins.max():
        bins, offsets = previous_bins, pieces["offset"]
    is_final = (np.bincount(bins, lengths) == capacity) & (np.bincount(bins) <= 2)
    return pa.table(
        {
            "row": pieces["row"],
            "length": lengths,
            "sequence_id": pieces["pool"].to_numpy() << 32 | bins,
            "offset": offsets,
            "pool": pieces["pool"],
            "pool_gap": np.full(
                len(bins), len(is_final) - bin_count_lower_bound(lengths, capacity)
            ),
            "is_final": is_final[bins],
        }
    )
