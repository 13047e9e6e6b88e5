"""Test the operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, lit, spark_partition_id, when

from leasemart.operators.calendar import fill_calendar
from leasemart.operators.components import find_component_roots
from leasemart.operators.fixed_point import solve_fixed_point
from leasemart.operators.hot_keys import SALT_COLUMN, hot_keys, salted_join
from leasemart.operators.key_sets import KeySet
from leasemart.operators.numbering import number_rows
from leasemart.operators.ordered import (
    with_running_columns,
    max_before,
    lead_struct,
    sum_before,
    with_slice_id,
)
from leasemart.operators.percentiles import exact_percentiles
from leasemart.operators.shaping import normalize_null_values
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import ScratchFolder
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import table

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
keys = st.sampled_from([None, 1, 1, 1, 2, 3])
any_id = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark) as folder:
        yield folder


@pytest.fixture
def cluster_like(spark):
    """Return a session that shuffles every join into many partitions, as it would with large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "right"])
@few_examples
@given(
    parent_keys=st.lists(st.tuples(keys, keys), min_size=3, max_size=8),
    child_keys=st.lists(st.tuples(keys, keys), min_size=25),
)
def test_salted_join_matches_nested_loop_join(spark, how, parent_keys, child_keys):
    parents = [(*key, parent_id) for parent_id, key in enumerate(parent_keys)]
    children = [(*key, child_id) for child_id, key in enumerate(child_keys)]
    matched = [
        (*p, c[2])
        for p in parents
        for c in children
        if p[0] is not None and p[:2] == c[:2]
    ]
    unmatched = {
        "inner": [],
        "left": [
            (*p, None) for p in parents if p[2] not in {row[2] for row in matched}
        ],
        "right": [
            (*c[:2], None, c[2])
            for c in children
            if c[2] not in {row[3] for row in matched}
        ],
    }
    joined_df = salted_join(
        spark.createDataFrame(parents, "a long, b long, parent long"),
        spark.createDataFrame(children, "a long, b long, child long"),
        "a",
        how,
        child_id="child",
        null_safe=["b"],
        parent_id="parent",
    )
    assert_same_rows(
        collect_sorted_rows(joined_df, "a", "b", "parent", "child"),
        matched + unmatched[how],
    )


def test_salted_join_avoids_skew_from_hot_and_null_keys(cluster_like):
    parents_df = cluster_like.range(20_000).select(
        when(col("id") % 2 == 0, col("id")).alias("key"), col("id").alias("parent")
    )
    children_df = cluster_like.range(30_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    joined_df = salted_join(
        parents_df, children_df, "key", "left", child_id="id", parent_id="parent"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


@pytest.mark.parametrize("jump", [0, 2**50])
def test_hot_key_slices_are_bounded_and_ordered(spark, jump):
    ids_df = spark.range(0, 500_000, 100).union(
        spark.range(jump + 500_000, jump + 1_000_000, 100)
    )
    df = ids_df.withColumn("key", lit(1))
    slices_df = (
        with_slice_id(df, ["key"], "id")
        .groupBy(SALT_COLUMN)
        .agg(F.min("id"), F.max("id"), count("*"))
    )
    slice_stats = sorted(slices_df.collect())
    assert max(size for *_, size in slice_stats) <= 101
    assert all(
        previous[2] < current[1]
        for previous, current in zip(slice_stats, slice_stats[1:])
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(keys, any_id, st.none() | st.integers(-9, 9)),
        min_size=20,
        unique_by=lambda row: row[1],
    )
)
def test_running_columns_match_per_key_loop(spark, rows):
    expected = []
    for key in {row[0] for row in rows} - {None}:
        sorted_rows = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[1]
        )
        for index, row in enumerate(sorted_rows):
            preceding_values = [
                value for *_, value in sorted_rows[:index] if value is not None
            ]
            next_id = (
                sorted_rows[index + 1][1] if index + 1 < len(sorted_rows) else None
            )
            expected.append(
                (
                    *row,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                    next_id,
                )
            )
    result_df = with_running_columns(
        spark.createDataFrame(rows, "key long, id long, value long"),
        ["key"],
        "id",
        total=sum_before("value"),
        highest=max_before("value"),
        following=lead_struct("id"),
    )
    assert_same_rows(
        collect_sorted_rows(
            result_df, "key", "id", "value", "total", "highest", "following.id"
        ),
        expected,
    )


@few_examples
@given(
    rows=st.lists(
        st.tuples(
            keys,
            st.none()
            | st.floats(-1e9, 1e9)
            | st.sampled_from([0.0, 1.0, 1.0001, 1.0002]),
        ),
        min_size=15,
    ),
)
def test_exact_percentiles_match_numpy(spark, rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    quantiles = {"low": 0.0, "median": 0.5, "p99": 0.99, "high": 1.0}
    expected = [
        (key, len(values), *map(float, np.quantile(values, list(quantiles.values()))))
        for key, values in groups.items()
    ]
    result_df = exact_percentiles(
        spark.createDataFrame(rows, "key long, value double"),
        ["key"],
        "value",
        quantiles,
    )
    assert_same_rows(result_df.collect(), expected)


def test_rows_are_numbered_across_partitions_with_nulls_last(cluster_like):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, 2, None]), rng.choice([None, *range(300)]))
        for _ in range(1000)
    ]
    with ScratchFolder(cluster_like) as scratch:
        numbered_df = number_rows(
            cluster_like.createDataFrame(rows, "a long, b long"),
            ["a", "b"],
            scratch,
            first=11,
        )
        sorted_rows = sorted(
            rows, key=lambda row: [(value is None, value or 0) for value in row]
        )
        assert_same_rows(
            numbered_df.collect(),
            [(*row, row_number) for row_number, row in enumerate(sorted_rows, 11)],
        )


def test_connected_components_of_chain_star_and_cycle(spark, scratch):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1050, leaf) for leaf in range(1000, 1100)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    expected = [
        *((node, -100) for node in range(-99, 100)),
        *((node, 1000) for node in range(1001, 1100)),
        (2001, 2000),
    ]
    assert_same_rows(
        find_component_roots(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("block_unknowns", [1, 10])
def test_fixed_point_is_independent_of_block_size(spark, block_unknowns):
    constants_df = spark.createDataFrame(
        [(2**60, 1.0, 0.0), (2**60 + 1, 1.0, 2.0), (5, 1.0, 0.5)],
        "node long, x double, y double",
    )
    weights_df = spark.createDataFrame(
        [(2**60, 2**60 + 1, 0.5), (2**60 + 1, 5, 0.25), (5, 5, 0.01)],
        "node long, from_node long, weight double",
    )
    solution_df = solve_fixed_point(
        constants_df, weights_df, block_unknowns=block_unknowns
    )
    last = (1 / 0.99, 0.5 / 0.99)
    middle = (1 + last[0] / 4, 2 + last[1] / 4)
    assert_same_rows(
        solution_df.collect(),
        [(5, *last), (2**60 + 1, *middle), (2**60, 1 + middle[0] / 2, middle[1] / 2)],
    )


def test_fixed_point_converges_on_cross_block_cycles_and_retains_one_table(spark):
    weights = np.random.default_rng(0).uniform(0, 0.02, (12, 12))
    edges = [
        (node, from_node, float(weight))
        for (node, from_node), weight in np.ndenumerate(weights)
    ]
    solution_df = solve_fixed_point(
        spark.range(12, numPartitions=1).select(
            col("id").alias("node"), lit(1.0).alias("x")
        ),
        spark.createDataFrame(
            edges, "node long, from_node long, weight double"
        ).coalesce(1),
        block_unknowns=4,
    )
    assert_same_rows(
        solution_df.collect(),
        list(enumerate(np.linalg.solve(np.eye(12) - weights, np.ones(12)).tolist())),
    )
    assert (
        len(list(Path(urlparse(solution_df.inputFiles()[0]).path).parents[1].iterdir()))
        == 1
    )


def test_hot_keys_are_bounded_and_include_all_keys_above_threshold(
    spark, extract, monkeypatch
):
    deal_ids = [1] * 41 + [2] * 26 + [3] * 25 + [4] * 8
    tasks_df = read_crm(
        spark, extract(deal_tasks=table("id deal_id", *enumerate(deal_ids)))
    ).tasks
    assert collect_sorted_rows(hot_keys(tasks_df, ["deal_id"]), "deal_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    monkeypatch.setattr("leasemart.operators.hot_keys.MAX_HOT_KEYS", 4)
    assert collect_sorted_rows(hot_keys(tasks_df, ["deal_id"]), "deal_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_key_set_filters_same_rows_with_or_without_broadcast(
    spark, scratch, max_broadcast
):
    key_set = KeySet(
        spark.createDataFrame([(1,), (1,), (None,), (9,)], "key long"),
        scratch,
        max_broadcast,
    )
    rows = [*((row_id, 1) for row_id in range(5)), (4, 1), (6, 2), (7, None)]
    filtered_df = key_set.restrict(
        spark.createDataFrame(rows, "id long, parent long"), "parent"
    )
    assert key_set.size == 2
    assert Counter(collect_sorted_rows(filtered_df)) == Counter(rows[:6])


def test_calendar_spans_date_range_of_all_keys(spark):
    counts_df = spark.createDataFrame(
        [("a", date(2024, 2, 28), 5), (None, date(2024, 3, 1), 7)],
        "key string, day date, n long",
    )
    filled_df = fill_calendar(counts_df, "key", "day").select(
        "key", dayofmonth("day"), "n"
    )
    assert_same_rows(
        filled_df.collect(),
        [
            ("a", 28, 5),
            ("a", 29, 0),
            ("a", 1, 0),
            (None, 28, 0),
            (None, 29, 0),
            (None, 1, 7),
        ],
    )


def test_only_exact_null_sentinels_and_nan_become_null(spark):
    df = spark.createDataFrame(
        [("NaN", float("nan")), ("NaT", 1.0), ("nan", 2.0), ("", 3.0)],
        "text string, hours double",
    )
    assert_same_rows(
        normalize_null_values(df).collect(),
        [(None, None), (None, 1.0), ("nan", 2.0), ("", 3.0)],
    )
