"""Queries that run each corpus operator on a full source table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
)

from leasemart.llm.chat import render_perspectives
from leasemart.llm.decontamination import find_leaks, flag_contaminated
from leasemart.llm.jaccard import cluster_near_duplicates
from leasemart.llm.language_id import fit_language_identifier
from leasemart.llm.license_templates import BASE_TEMPLATES, NOTICE_TEMPLATES
from leasemart.llm.licenses import scan_licenses
from leasemart.llm.neighbours import find_nearest_neighbours
from leasemart.llm.packing import chunk_documents, pack_pieces
from leasemart.llm.sharding import Shard, ShardTree, shard_rows
from leasemart.llm.token_counts import count_tokens
from leasemart.llm.token_files import read_token_files, write_token_files
from leasemart.llm.tokenizing import resolve_tokenizer_path
from leasemart.storage.folders import resolve_output_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2_048

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1_024

N_FOLDS = 5
SHARD_TREE = ShardTree.regular(n_regions=2, racks_per_region=2, shards_per_rack=2)
NEXT_SHARD = Shard(8, "region-0", "rack-2")
QUERY_STRIDE = 20
N_NEIGHBOURS = 20


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    docs = read_corpus_table(spark, source_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training on documents with a non-null id outside the 20% holdout set."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % N_FOLDS == 0
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license labels, top score, and the count and position range of base template matches."""

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    notices = col("notices")
    base_notices = F.filter(
        notices, lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )
    docs = read_corpus_table(spark, source_dir, "documents")
    return scan_licenses(docs, (*BASE_TEMPLATES, *NOTICE_TEMPLATES)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["first_word"]).alias("first_word"),
        array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in the training sequences, with a checksum instead of its token ids."""
    docs = read_corpus_table(spark, source_dir, "documents")
    pieces = chunk_documents(
        docs,
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, and report the item with the highest coverage for each."""
    docs = read_corpus_table(spark, source_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, source_dir, "benchmark"))
    return flag_contaminated(docs, leaks).select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage"
    )


def token_file_round_trip(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's stream position and checksum."""
    docs = read_corpus_table(spark, source_dir, "documents")
    path = resolve_output_path(spark, output_dir, "tokens")
    write_token_files(
        docs, path, resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return render_perspectives(read_corpus_table(spark, source_dir, "conversations"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard after `NEXT_SHARD` is added."""
    text = coalesce("text", lit(""))
    manifest = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    rebalanced_shard = SHARD_TREE.grown(NEXT_SHARD).shard_of(col("doc_id"))
    return shard_rows(manifest, SHARD_TREE, tie_breakers=["text_crc32"]).select(
        *manifest.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its connected component of near-duplicates."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return cluster_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )
