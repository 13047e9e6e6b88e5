"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. Its output is checkpointed to
Parquet, so losing an executor only requires recomputing the current stage. The filter stages preserve the input
columns, regardless of their names, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from leasemart.llm.decontamination import drop_contaminated, find_leaks
from leasemart.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from leasemart.llm.language_id import drop_unknown_languages
from leasemart.llm.packing import chunk_documents, pack_pieces
from leasemart.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    TRAINING_TOKENIZER,
    read_corpus_table,
)
from leasemart.llm.tokenizing import resolve_tokenizer_path
from leasemart.storage.scratch import ScratchFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no labelled language. Null labels are allowed."""
    return drop_unknown_languages(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Keep all texts without words."""
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text quotes or re-parameterises an item from the corpus's benchmark table."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and assign each a sequence and offset. Treat null text as empty."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_deduplication", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, deleting each checkpoint as soon as the next one is written."""
    scratch = ScratchFolder.until_exit(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
        scratch.release(*checkpoints)
        checkpoints = [docs]
    return docs
