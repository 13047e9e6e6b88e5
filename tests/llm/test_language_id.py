"""Tests for the character models against the Kneser-Ney formula, and language ID on held-out and unknown-language text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from leasemart.llm.batches import arrow_column
from leasemart.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, iter_char_ngrams
from leasemart.llm.language_id import drop_unknown_languages, fit_language_identifier
from leasemart.llm.queries import document_languages
from tests.comparing import collect_sorted_rows
from tests.extracts import read_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

# Synthetic languages used only for testing.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "brü sch ung eck öl tz",
    "cc": "กา น้ำ ไป มี",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(i, 20 + i, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(80)
    ]
    edge_cases = [(None, "aa"), ("", "zz"), ("12 + 3", "zz"), ("unlabelled", None)]
    return spark.createDataFrame(
        rows + edge_cases + rows[:1] * 100, LABELLED_SCHEMA
    ).coalesce(2)


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled)


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n_once, n_twice = (
        max(list(counts.values()).count(frequency), 1) for frequency in (1, 2)
    )
    discount = n_once / (n_once + 2 * n_twice)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_hashed_model_probabilities_match_reference_and_sum_to_one():
    (ngrams,) = iter_char_ngrams(["The cat, 2 hats; THE that!"], 3)
    model = CharacterModel.from_counts(ngrams.distinct, np.bincount(ngrams.occurrences))
    normalised_text = "  the cat hats the that "
    counts = Counter(
        normalised_text[i : i + 3] for i in range(len(normalised_text) - 2)
    )
    for context in ("th", "at", " c", "xx"):
        query_ngrams = [
            context + character for character in [*sorted(set(normalised_text)), "z"]
        ]
        bits = model.bits(
            np.array([list(map(ord, ngram)) for ngram in query_ngrams], np.uint32)
        )
        assert bits.tolist() == pytest.approx(
            [-math.log2(reference_probability(counts, ngram)) for ngram in query_ngrams]
        )
        assert np.exp2(-bits).sum() + (ALPHABET_SIZE - len(query_ngrams)) * 2 ** -bits[
            -1
        ] == pytest.approx(1)


def test_identifies_held_out_sample_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(sample_dir, "documents")}
    rows = document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.99
    assert np.mean([row.rejected for row in held_out]) <= 0.02


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    cases = [
        (generate_text(901, 30, SYLLABLES["aa"]).upper(), "aa", False),
        (generate_text(902, 30, SYLLABLES["cc"]), "cc", False),
        (
            generate_text(903, 1_000, SYLLABLES["aa"])
            + generate_text(904, 400_000, SYLLABLES["bb"]),
            "bb",
            False,
        ),
        (generate_text(905, 30, "ak ol im en us at x"), "aa", True),
        (None, "und", True),
        ("", "und", True),
        ("12 + 3 = 15 👍 ́", "und", True),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for text, _, _ in cases]), "lang_pred"
    )
    actual = (
        identifier.identify(docs_df)
        .orderBy("doc_id")
        .select("lang_pred", "rejected", "score", "fields")
        .collect()
    )
    assert [row[:2] for row in actual] == [case[1:] for case in cases]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.fields == "mine"
        for row in actual
    )
    accepted_df = identifier.drop_rejected(docs_df)
    assert accepted_df.columns == docs_df.columns and collect_sorted_rows(
        accepted_df, "doc_id", "rejected"
    ) == [(i, "mine") for i in range(3)]


def test_max_training_chars_limits_model_size(labelled, identifier):
    capped_identifier = fit_language_identifier(labelled, max_training_chars=30)
    assert capped_identifier.languages == identifier.languages == ["aa", "bb", "cc"]
    assert len(capped_identifier.models[0].shares[-1].hashes) < len(
        identifier.models[0].shares[-1].hashes
    )


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = spark.createDataFrame(
        [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
    )
    assert (
        collect_sorted_rows(
            fit_language_identifier(docs_df).identify(docs_df), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    docs_df = spark.createDataFrame([("words", None), ("...", None)], LABELLED_SCHEMA)
    untrained = fit_language_identifier(docs_df)
    assert collect_sorted_rows(
        untrained.identify(docs_df), "lang_pred", "rejected"
    ) == [("und", False), ("und", True)]
    assert untrained.identify(docs_df.limit(0)).isEmpty()


def test_drop_unknown_languages_scores_each_text_once(spark, labelled, monkeypatch):
    unknown_language_rows = [(generate_text(i, 80, "xq zw fj"), None) for i in range(3)]
    rows = [
        (i % 5 or None, *row)
        for i, row in enumerate([*labelled.collect(), *unknown_language_rows])
    ]
    docs_df = spark.createDataFrame(rows, f"doc_id long, {LABELLED_SCHEMA}").coalesce(2)
    expected = collect_sorted_rows(
        fit_language_identifier(docs_df).drop_rejected(docs_df)
    )
    assert 0 < len(expected) <= len(rows) - 6

    def arrow_column_spy(df, source, function, data_type):
        return arrow_column(
            df,
            source,
            lambda texts: n_scored.add(len(texts)) or function(texts),
            data_type,
        )

    n_scored = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("leasemart.llm.language_id.arrow_column", arrow_column_spy)
    assert collect_sorted_rows(drop_unknown_languages(docs_df)) == expected
    assert n_scored.value == len(rows)
