"""Tests for lossless round trips through the rANS codec and token files. Some blocks are deliberately corrupted."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from leasemart.llm.queries import token_file_round_trip
from leasemart.llm.rans import (
    SCALE_BITS,
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from leasemart.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_same_rows
from tests.extracts import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def build_frequency_table(token_ids: np.ndarray) -> FrequencyTable:
    return FrequencyTable.from_counts(*np.unique(token_ids, return_counts=True))


def generate_skewed_ids(n_ids: int) -> np.ndarray:
    return (np.random.default_rng(1).zipf(1.3, n_ids) % 5_000).astype("<u4")


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 70_000]) | st.integers(0, 500), max_size=300),
    st.integers(1, 9),
    st.data(),
)
def test_block_round_trips_for_any_range(values, steps, data):
    token_ids = np.array(values, "<u4")
    table = build_frequency_table(token_ids)
    block = encode_block(token_ids, table, steps)
    start, end = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert table.frequencies.sum() == (1 << SCALE_BITS if values else 0)
    assert decode_block(block, table).tolist() == values
    assert decode_block(block, table, start, end).tolist() == values[start:end]


def test_encoded_size_is_within_three_percent_of_entropy():
    token_ids = generate_skewed_ids(300_000)
    _, counts = np.unique(token_ids, return_counts=True)
    assert 8 * len(
        encode_block(token_ids, build_frequency_table(token_ids))
    ) <= -1.03 * np.sum(counts * np.log2(counts / len(token_ids)))


def test_detects_corruption_and_decodes_intact_segments():
    token_ids = generate_skewed_ids(4_096)
    table = build_frequency_table(token_ids)
    block = encode_block(token_ids, table)
    for offset in (0, 9, 17, 25, 29, 33, 40, 500):
        corrupted = block[:offset] + bytes([block[offset] ^ 0x10]) + block[offset + 1 :]
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted, table)
    assert np.array_equal(decode_block(corrupted, table, 2_048), token_ids[2_048:])
    for truncated in (block[:5], block[:-4]):
        with pytest.raises(CorruptBlockError):
            decode_block(truncated, table)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        decode_block(block, build_frequency_table(token_ids[:100]))
    with pytest.raises(ValueError, match="lacks"):
        encode_block(token_ids, build_frequency_table(token_ids[:100]))


def test_edge_case_long_and_duplicate_rows_round_trip_in_order_across_parts(
    spark, tmp_path, tokenizer_path, ids_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "twice", "twice", "no id"]
    doc_ids = [-(2**62), *range(0, 10 * len(EDGE_CASE_TEXTS), 10), 2**62, 2**62, None]
    docs_df = with_conflicting_columns(
        documents(session, texts[::-1], doc_ids[::-1]), "part", "offset"
    )
    write_token_files(docs_df, tmp_path, tokenizer_path, 2)

    encoded = [np.array(ids_of(text), "<u4") for text in texts]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(tokens), tokens.tobytes())
        for doc_id, offset, tokens in zip(doc_ids, offsets, encoded)
    ]
    assert session.read.parquet(f"{tmp_path}/parts").count() > 1
    assert_same_rows(read_token_files(session, tmp_path).collect(), expected)
    assert_same_rows(
        read_token_files(session, tmp_path, (15, 60)).collect(), expected[3:8]
    )
    assert read_token_files(session, tmp_path, (1, 9)).isEmpty()


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(
    spark, tmp_path, tokenizer_path
):
    write_token_files(documents(spark, []), tmp_path, tokenizer_path, 2)
    assert read_token_files(spark, tmp_path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["new"]), tmp_path, tokenizer_path, 2)


def test_sample_round_trip_matches_tokenizer_output(spark, sample_dir, ids_of):
    encoded = sorted(
        (doc["doc_id"], ids_of(doc["text"]))
        for doc in read_rows(sample_dir, "documents")
    )
    offsets = accumulate((len(tokens) for _, tokens in encoded), initial=0)
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for (doc_id, tokens), offset in zip(encoded, offsets)
    ]
    assert_same_rows(token_file_round_trip(spark, sample_dir).collect(), expected)
