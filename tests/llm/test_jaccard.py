"""Tests for the grouped prefix-filter similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from leasemart.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from leasemart.llm.queries import near_duplicate_classes
from leasemart.llm.statements import NEAR_DUPLICATE_CLASSES
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= min_similarity * len(left | right)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts derived from each other by small edits, many near the threshold and some with a shared footer."""
    rng = random.Random(seed)
    footer = generate_text(99, 40).split()
    texts = [
        generate_text(i, rng.choice([3, 8, 30, 60, 120])).split() + footer * (i % 2)
        for i in range(12)
    ]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, len(words) - 1, rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("threshold", "width", "tile_shingles"), [(0.75, 5, 400), (0.5, 2, 100_000)]
)
def test_clusters_match_brute_force(spark, threshold, width, tile_shingles):
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A b\tc d e f g h",
        "É",
        "é",
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = list(range(len(texts)))
    for left, right in brute_force_similar_pairs(shingle_sets, threshold):
        low, high = sorted([component_ids[left], component_ids[right]])
        component_ids = [low if label == high else label for label in component_ids]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), threshold, width, tile_shingles=tile_shingles
    )
    expected = [(i, len(shingle_sets[i]), component_ids[i]) for i in range(len(texts))]
    assert_same_rows(
        collect_sorted_rows(clusters_df, "doc_id", "n_shingles", "component_id"),
        expected,
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(3)
    shingle_sets = [shingles(text, 5) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), tile_shingles=1_000
    )
    assert_same_rows(
        pairs_df.collect(),
        [
            (i, j)
            for i, j in brute_force_similar_pairs(shingle_sets, 0.75)
            if (canonical_ids[i], canonical_ids[j]) == (i, j)
        ],
    )
    assert_same_rows(
        members_df.collect(),
        [(i, canonical_ids[i]) for i in range(len(shingle_sets)) if shingle_sets[i]],
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 100_000)
    expected = [
        (1, long_text),
        (1, "same id"),
        (3, "twice"),
        (None, "no id"),
        (9, "with id"),
        (4, ""),
        (4, ""),
        (5, None),
    ]
    duplicates = [
        (2, f"{generate_text(2, 5_000)} {long_text}"),
        (3, "twice"),
        (None, "no id"),
        (None, "WITH ID"),
    ]
    doc_ids, texts = zip(*duplicates, *expected)
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "component_id", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs_df, cluster_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), expected)


def test_empty_input_yields_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_clusters_match_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_classes(spark, sample_dir), NEAR_DUPLICATE_CLASSES, sample_dir
    )
