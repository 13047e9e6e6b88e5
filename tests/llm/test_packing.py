"""Tests for bin-packing bounds against the exact optimum, and packed sequences against the source token IDs."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasemart.llm.bins import best_fit_decreasing, bin_count_lower_bound
from leasemart.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from leasemart.llm.queries import packed_pieces
from tests.comparing import assert_same_rows
from tests.extracts import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def optimal_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    size, *remaining = sizes
    options = {
        (*loads[:i], *loads[i + 1 :], load + size) for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(remaining, capacity, tuple(sorted(option)))
        for option in options
        if option[-1] <= capacity
    )


def split_into_chunks(token_ids: list[int], capacity: int) -> list[tuple[int, bytes]]:
    spans = [
        (max(end - capacity, 0), end)
        for end in reversed(range(len(token_ids), 0, -capacity))
    ]
    return [
        (start, np.array(token_ids[start:end], "<u4").tobytes()) for start, end in spans
    ]


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=8)
        )
    )
)
def test_best_fit_matches_reference_and_lower_bound_never_exceeds_optimum(case):
    capacity, sizes = case
    bins, _ = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    assert sorted(np.bincount(bins, sizes)) == sorted(loads)
    assert (
        sum(sizes) / capacity
        <= bin_count_lower_bound(np.array(sizes, np.int64), capacity)
        <= optimal_bin_count(sizes, capacity)
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [31] * 3), 100) == 5


def test_exchanges_between_pools_reduce_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = spark.createDataFrame(
        [(rng.randint(1, 200),) for _ in range(3_000)], "length int"
    ).coalesce(2)
    baseline, with_exchanges = (
        pack_pieces(pieces_df, 200, pool_pieces=300, max_exchanges=n).collect()
        for n in (0, 3)
    )
    assert sorted(row.length for row in baseline) == sorted(
        row.length for row in with_exchanges
    )
    assert validate_and_count_sequences(
        with_exchanges, 200
    ) < validate_and_count_sequences(baseline, 200)
    for pool in {row.pool for row in baseline}:
        pool_rows = [row for row in baseline if row.pool == pool]
        lower_bound = bin_count_lower_bound(
            np.array([row.length for row in pool_rows]), 200
        )
        assert {row.pool_gap for row in pool_rows} == {
            validate_and_count_sequences(pool_rows, 200) - lower_bound
        }


def test_sequences_preserve_all_tokens_of_edge_case_long_and_duplicate_rows(
    spark, tokenizer_path, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(1, 20_000),
    ] * 2
    doc_ids = [None, *range(len(texts) // 2 - 1)] * 2
    pieces_df = chunk_documents(
        with_conflicting_columns(documents(spark, texts, doc_ids), "length"),
        tokenizer_path,
        2,
        64,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), 64, pool_pieces=500
    )
    actual = [
        (doc_id, bytes(row.token_ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, piece)
            for doc_id, text in zip(doc_ids, texts)
            for _, piece in split_into_chunks(ids_of(text), 64)
        ],
    )
    assert packed_df.first()["row"] == "mine"
    assert pack_pieces(pieces_df.limit(0), 64).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(spark.createDataFrame([(1,), (length,)], "length long"), 64)


def test_sample_chunks_match_reference_and_pack_near_lower_bound(
    spark, sample_dir, ids_of
):
    rows = packed_pieces(spark, sample_dir).collect()
    expected = [
        (doc["doc_id"], piece_index, start, len(piece) // 4, zlib.crc32(piece))
        for doc in read_rows(sample_dir, "documents")
        for piece_index, (start, piece) in enumerate(
            split_into_chunks(ids_of(doc["text"]), 1024)
        )
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert validate_and_count_sequences(rows, 1024) <= 1.005 * bin_count_lower_bound(
        np.array([row.length for row in rows]), 1024
    )


def test_placement_join_plan_has_no_sort(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    pack_pieces(session.createDataFrame([(1,), (64,)], "length long"), 64).explain()
    assert "Sort" not in capsys.readouterr().out
