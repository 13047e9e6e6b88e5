"""Tests for token counts and IDs against the tokenizer libraries run on unsplit text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from leasemart.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    document_token_counts,
)
from leasemart.llm.token_counts import count_tokens
from leasemart.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r,.'aZé1Σ́ 　\u0085▁",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "<s>",
    "👍",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_matches_reference_encoder(path: str) -> None:
    encoder = Encoder(path, memo_bytes=20_000)
    reference_encode = load_reference_encoder(path)

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(TEXTS | st.sampled_from(EDGE_CASE_TEXTS), max_size=5),
        st.sampled_from([40, 1_000_000]),
    )
    def check_batch(texts, batch_bytes):
        expected = [reference_encode(text or "") for text in texts]
        batch = pa.array(["skipped", *texts], pa.string())[1:]
        assert encoder.lengths(batch, batch_bytes).tolist() == list(map(len, expected))
        assert encoder.encode(batch, 2, batch_bytes)[0].tolist() == [
            token for token_ids in expected for token in (*token_ids, 2)
        ]

    check_batch()


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER, "piece_bpe_32k.model"]
)
def test_word_splitting_and_caching_preserve_token_ids(name):
    assert_matches_reference_encoder(resolve_tokenizer_path(name))


def test_skips_splits_that_would_change_token_ids(tmp_path, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    assert_matches_reference_encoder(str(tmp_path / "spaced.json"))


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    reference_encode = load_reference_encoder(path)
    expected = [
        (len((text or "").encode()), len(reference_encode(text or "")), "mine")
        for text in texts
    ]
    assert_same_rows(
        collect_sorted_rows(
            count_tokens(docs_df, path, batch_bytes=100_000),
            "n_bytes",
            "n_tokens",
            "row",
        ),
        expected,
    )
    assert count_tokens(docs_df.limit(0), path).isEmpty()


def test_sample_token_counts_match_reference_encoder(spark, sample_dir):
    reference_encode = load_reference_encoder(
        resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    counts = [
        (doc, len(reference_encode(doc["text"])))
        for doc in read_rows(sample_dir, "documents")
    ]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 2048)
        for doc, n_tokens in counts
    ]
    assert_same_rows(document_token_counts(spark, sample_dir).collect(), expected)
