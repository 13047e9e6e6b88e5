"""Tests for benchmark leak detection on synthetic questions, and on the sample data against a naive n-gram search."""

import re

import pytest

from leasemart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from leasemart.llm.queries import benchmark_contamination
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market before noon. Then {3} meets {4} and they walk {5} {6} to the river together. "
    "How many {7} has {8} walked when {9} goes home?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Tom", "Ann", 2, "miles", "miles", "Tom", "Ann"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "1,200.5", "km", "Zoë", "Raj", "seven", "km", "km", "Zoë", "Raj"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", 9, "km", "Bob", "Raj", 7, "hours", "kg", "Kim", "Lee"
)

# Each case is a text and its expected leaks as (item_id, is_reparameterised) tuples.
CASES = [
    (f"{generate_text(1, 50_000)} {ORIGINAL} {generate_text(2, 30)}", [(1, False)]),
    (ORIGINAL.upper().replace(" ", "  \n"), [(1, False)]),
    (ORIGINAL.lower().replace(".", ""), [(1, False)]),
    (ORIGINAL.title(), [(1, False)]),
    (" ".join(ORIGINAL.split()[3:16]), [(1, False)]),
    (" ".join(ORIGINAL.split()[3:15]), []),
    (f"Exercise: {CONSISTENT_VARIANT}", [(1, True)]),
    (CONSISTENT_VARIANT.replace("they walk", "they slowly walk"), [(1, True)]),
    (f"{ORIGINAL} {CONSISTENT_VARIANT}", [(1, False), (1, True)]),
    (INCONSISTENT_VARIANT, []),
    ("Ask: what is the capital of Peru? Thanks.", [(2, False)]),
    ("Say yes.", []),
    (" ".join(map(str, range(100, 140))), []),
    (" ".join(map(str, range(40))), [(None, False)]),
    *((text, []) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, ORIGINAL),
        (1, ORIGINAL),
        (2, "What is the capital of Peru?"),
        (3, "yes"),
        (4, None),
        (5, ""),
    ]
    return spark.createDataFrame(
        [*rows, (None, " ".join(map(str, range(20))))], "item_id long, text string"
    )


def test_detects_only_verbatim_matches_and_consistent_variants(spark, items):
    leaks_df = find_leaks(documents(spark, [text for text, _ in CASES]), items)
    expected = [
        (doc_id, *leak)
        for doc_id, (_, expected_leaks) in enumerate(CASES)
        for leak in expected_leaks
    ]
    assert_same_rows(
        collect_sorted_rows(leaks_df, "row.doc_id", "item_id", "is_reparameterised"),
        expected,
    )
    span = collect_sorted_rows(
        leaks_df.filter("row.doc_id = 0"),
        "first_word",
        "last_word",
        "coverage",
        "slot_consistency",
    )
    assert span == [(50_000, 49_999 + len(ORIGINAL.split()), 1.0, 1.0)]


def test_detects_reparameterised_questions_with_many_slots(spark):
    def format_numbers(start: int, count: int, unit: str = "") -> str:
        return ", ".join(f"{start + 3 * i} {unit}" for i in range(count))

    race_question = (
        "Raj walks 9 km in 4 hours and Mia walks 8 km in 6 hours. Who is faster?"
    )
    mean_prompt = "Work out the mean of all these numbers"
    questions = [
        (
            1,
            "Tom walks 5 miles in 2 hours and Ann walks 7 miles in 3 hours. Who is faster?",
        ),
        (2, f"{mean_prompt}: {format_numbers(1, 32)}"),
        (3, f"Add up the weights {format_numbers(1, 9, 'kg')} and round the sum."),
        (4, f"{format_numbers(1, 12)} and 99"),
    ]
    cases = [
        (race_question, [1]),
        (race_question.title(), [1]),
        ("Raj Sells 9 Kg In 4 Days And Mia Buys 8 Kg In 6 Days. Who Is Richer?", []),
        (f"{mean_prompt}: {format_numbers(200, 32)}", [2]),
        (f"{mean_prompt} below: {format_numbers(200, 32)}", [2]),
        (f"{mean_prompt}: {format_numbers(200, 500)}", [2]),
        (
            f"{mean_prompt}: {format_numbers(200, 32)}. {mean_prompt}: {format_numbers(500, 32)}",
            [2, 2],
        ),
        (f"{mean_prompt}: {format_numbers(200, 9)}", []),
        (f"{mean_prompt} below: {format_numbers(200, 9)}", []),
        (
            f"Add up the weights {format_numbers(200, 9, 'pounds')} and round the sum.",
            [3],
        ),
        (f"{format_numbers(200, 12)} and 7", []),
        (format_numbers(200, 500), []),
    ]
    benchmark_df = spark.createDataFrame(questions, "item_id long, text string")
    leaks_df = find_leaks(documents(spark, [text for text, _ in cases]), benchmark_df)
    actual = collect_sorted_rows(
        leaks_df,
        "row.doc_id",
        "item_id",
        "coverage",
        "slot_consistency",
        "is_reparameterised",
    )
    assert_same_rows(
        actual,
        [
            (i, item_id, 1.0, 1.0, True)
            for i, (_, item_ids) in enumerate(cases)
            for item_id in item_ids
        ],
    )


def test_flags_rows_by_text_when_ids_are_null_or_duplicated(spark, items):
    texts = [ORIGINAL, ORIGINAL, "clean", ORIGINAL, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, 1, None, None]), "item_id", "text_hash"
    )
    leaks_df = find_leaks(docs_df, items)
    flags = collect_sorted_rows(
        flag_contaminated(docs_df, leaks_df), "text", "contaminated", "item_id", "row"
    )
    assert_same_rows(
        flags,
        [
            (text, text == ORIGINAL, 1 if text == ORIGINAL else None, "mine")
            for text in texts
        ],
    )
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == [(1, "clean"), (None, None)]


def test_empty_documents_or_benchmark_yield_no_leaks(spark, items):
    assert find_leaks(documents(spark, []), items).isEmpty()
    assert find_leaks(documents(spark, [ORIGINAL]), items.limit(0)).isEmpty()


def test_sample_flags_are_bounded_by_13_gram_and_8_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str, width: int) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(width))))

    def find_overlapping_doc_ids(width: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item["text"], width)
                for item in read_rows(sample_dir, "benchmark")
            )
        )
        return {
            doc["doc_id"]
            for doc in read_rows(sample_dir, "documents")
            if extract_ngrams(doc["text"], width) & benchmark_ngrams
        }

    rows = benchmark_contamination(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in rows if row.contaminated}
        <= find_overlapping_doc_ids(8)
    )
