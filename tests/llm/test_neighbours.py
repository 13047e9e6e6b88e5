"""Tests for Hilbert curve coverage and adjacency, and for nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from leasemart.llm.hilbert import hilbert_index
from leasemart.llm.neighbours import find_nearest_neighbours
from leasemart.llm.queries import embedding_neighbours
from tests.extracts import read_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    return len(
        {(row[0], *row[2:4]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("n_axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)), np.uint8)
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[np.argsort(index)].astype(int), axis=0)).sum(axis=1)
    ) == {1}


def test_sample_recall_is_at_least_90_percent(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(data_dir / "sf0.1", "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(embedding_neighbours(spark, data_dir / "sf0.1").collect(), expected)
        >= 0.9
    )


@pytest.mark.parametrize(("n_clusters", "widest"), [(200, 256), (12_000, 3_000)])
def test_search_window_adapts_to_vectors_with_varying_norms(spark, n_clusters, widest):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((n_clusters, 48))[np.arange(12_000) % n_clusters]
    matrix = (centroids + 0.2 * rng.standard_normal(centroids.shape)) * rng.uniform(
        0.7, 1.3, (12_000, 1)
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 17 = 0"), 10
    ).collect()
    assert (
        recall(actual, brute_force_neighbours(vectors, list(range(0, 12_000, 17)), 10))
        >= 0.9
    )
    assert actual[0].window <= widest


def test_multi_pass_search_matches_single_pass(spark):
    # Small integer components make many scores tie with the score threshold set by earlier passes.
    matrix = np.random.default_rng(2).integers(-2, 3, (4_000, 12)).astype(float)
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    single_pass, multi_pass = (
        sorted(
            find_nearest_neighbours(
                vectors_df,
                vectors_df.filter("vec_id % 9 = 0"),
                5,
                n_curves=5,
                curves_per_pass=n,
            ).collect()
        )
        for n in (5, 2)
    )
    assert multi_pass == single_pass and len(single_pass) == 5 * 445


def test_handles_ties_duplicates_and_invalid_rows(spark):
    valid_vectors = {
        **dict.fromkeys(range(100, 2_000), [1.0, 1.0]),
        1: [2.0, 0.0],
        2: [0.0, 2.0],
        3: [-1.0, -3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 9.0],
        [float("inf"), 9.0],
    ]
    rows = [
        *{**valid_vectors, 1: [2.0]}.items(),
        (2, [0.0, 2.0]),
        (3, [-5.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_vectors, 4)
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "point"
    )
    actual = find_nearest_neighbours(vectors_df, vectors_df, 4).drop("window").collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_neighbours(valid_vectors, list(valid_vectors), 4)
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k(spark, n_vectors):
    vectors = {i: [1.0, i - 1.0] for i in range(n_vectors)}
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    actual = (
        find_nearest_neighbours(vectors_df, vectors_df, 20).drop("window").collect()
    )
    assert sorted(map(tuple, actual)) == brute_force_neighbours(
        vectors, list(vectors), 20
    )
