"""Tests for the Python worker memory usage of the corpus operators, using synthetic text."""

import gc
import os
import tracemalloc

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from leasemart.llm import jaccard, language_id, packing
from leasemart.llm.batches import BATCH_BYTES, arrow_column, map_batches
from leasemart.llm.shingles import shingle_sets
from leasemart.llm.token_counts import count_tokens
from leasemart.llm.tokenizing import Encoder, worker_encoder
from leasemart.llm.word_memo import WordCache
from tests.llm.corpora import generate_text

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT = generate_text(1, 2_000)
N_TEXTS = 2 * BATCH_BYTES // len(TEXT)


@pytest.fixture
def one_long_partition(spark):
    return spark.range(N_TEXTS, numPartitions=1).select(
        col("id").alias("doc_id"), lit(TEXT).alias("text"), lit("aa").alias("lang")
    )


@pytest.fixture
def many_short_partitions(spark):
    return spark.range(48, numPartitions=48).select(
        col("id").cast("string").alias("text")
    )


@pytest.fixture
def n_in_small_batches(spark, monkeypatch):
    """Count the texts sent to Python in batches within the byte limit, allowing each batch's last text to exceed it."""
    n_texts = spark.sparkContext.accumulator(0)
    max_bytes = BATCH_BYTES + 2 * len(TEXT)

    def track_batch(batch):
        n_texts.add(len(batch) if batch.nbytes <= max_bytes else 0)
        return batch

    def arrow_column_spy(df, source, function, data_type):
        return arrow_column(
            df, source, lambda texts: function(track_batch(texts)), data_type
        )

    def map_batches_spy(df, function, schema):
        return map_batches(
            df, lambda batches: function(map(track_batch, batches)), schema
        )

    monkeypatch.setattr(language_id, "arrow_column", arrow_column_spy)
    monkeypatch.setattr(jaccard, "arrow_column", arrow_column_spy)
    monkeypatch.setattr(packing, "map_batches", map_batches_spy)
    return n_texts


def test_language_scoring_respects_batch_size_limit(
    spark, one_long_partition, n_in_small_batches
):
    assert language_id.drop_unknown_languages(one_long_partition).count() == N_TEXTS
    assert n_in_small_batches.value == N_TEXTS
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_shingling_respects_batch_size_limit(one_long_partition, n_in_small_batches):
    assert (
        jaccard.cluster_near_duplicates(one_long_partition)
        .filter("component_id = 0")
        .count()
        == N_TEXTS
    )
    assert n_in_small_batches.value == N_TEXTS


def test_chunking_respects_batch_size_limit(
    one_long_partition, n_in_small_batches, tokenizer_path, ids_of
):
    packed_df = packing.pack_pieces(
        packing.chunk_documents(one_long_partition, tokenizer_path, 2, 1_024), 1_024
    )
    assert packed_df.agg(F.sum("length")).first()[0] == N_TEXTS * len(ids_of(TEXT))
    assert n_in_small_batches.value == N_TEXTS


def test_shingling_peak_memory_is_under_four_times_batch_size():
    texts = pa.array([TEXT] * (BATCH_BYTES // len(TEXT)))
    single_text_shingles = shingle_sets(texts[:1], 5)
    tracemalloc.start()
    try:
        batch_shingles = shingle_sets(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert batch_shingles.equals(pa.concat_arrays([single_text_shingles] * len(texts)))
    assert peak_bytes < 4 * BATCH_BYTES


def test_workers_release_tokenizer_between_stages(
    many_short_partitions, tokenizer_path
):
    def count_encoders(texts):
        return pa.repeat(
            sum(type(obj) is Encoder for obj in gc.get_objects()), len(texts)
        )

    docs_df = many_short_partitions
    count_tokens(docs_df, tokenizer_path).collect()
    assert {
        count
        for (count,) in docs_df.select(
            arrow_column(docs_df, "text", count_encoders, "long")
        ).collect()
    } == {0}


def test_worker_loads_tokenizer_once_per_stage(many_short_partitions, tokenizer_path):
    def tag_encoder(texts):
        tag = vars(worker_encoder(tokenizer_path)).setdefault(
            "first_text", texts[0].as_py()
        )
        return pa.array([{"worker": os.getpid(), "mark": tag}] * len(texts))

    docs_df = many_short_partitions
    rows = docs_df.select(
        arrow_column(docs_df, "text", tag_encoder, "struct<worker long, mark string>")
    ).collect()
    assert len(set(rows)) == len({encoder.worker for (encoder,) in rows})


def test_word_cache_has_eight_byte_entry_overhead_and_handles_overflow():
    miss_counts = []

    def reverse_words(words):
        miss_counts.append(len(words))
        return pc.binary_reverse(words)

    cache = WordCache(reverse_words, max_bytes=10 * (4 + 4 + 8))
    for numbers in (
        range(5),
        range(10),
        range(10),
        range(100),
        range(10),
        range(5, 15),
        range(10, 15),
        range(5),
    ):
        words = [b"%04d" % number for number in numbers]
        assert cache.look_up(pa.array(words, pa.large_binary())).to_pylist() == [
            word[::-1] for word in words
        ]
    assert miss_counts == [5, 5, 90, 5, 5]


@pytest.mark.parametrize("highest_id", [255, 256, 65_535, 65_536])
def test_cache_preserves_token_ids_for_any_vocabulary_size(tmp_path, highest_id):
    tokenizer = Tokenizer(WordLevel({"?": 0, "ka": 1, "lo": highest_id}, unk_token="?"))
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(str(tmp_path / "words.json"))
    encoder = Encoder(str(tmp_path / "words.json"))
    for _ in range(2):
        token_ids, _ = encoder.encode(pa.array(["lo ka mi lo"]), 2)
        assert (token_ids.dtype.str, token_ids.tolist()) == (
            "<u4",
            [highest_id, 1, 0, highest_id, 2],
        )
