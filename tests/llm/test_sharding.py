"""Tests for row distribution, rebalancing and slot assignment in the weighted hash tree."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from leasemart.llm.queries import document_shards
from leasemart.llm.sharding import Shard, ShardTree, shard_rows, write_shards
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import read_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

N_KEYS = 60_000
TREE = ShardTree.regular(3, 2, 2)


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    assignments_df = spark.range(N_KEYS).select(
        old_tree.shard_of(col("id")).alias("old"),
        new_tree.shard_of(col("id")).alias("new"),
    )
    return Counter(
        {
            (row.old, row.new): row["count"]
            for row in assignments_df.groupBy("old", "new").count().collect()
        }
    )


def assert_contiguous_slots(rows: list) -> None:
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = TREE.reweighted(0, 4).reweighted(5, 0).reweighted(11, 0.5)
    counts = count_shard_moves(spark, tree, tree)
    for shard in tree.shards:
        assert counts[shard.number, shard.number] == pytest.approx(
            N_KEYS * shard.weight / 13.5, rel=0.07
        )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    tree = TREE
    for shard_number in (12, 13, 14):
        old_tree, tree = tree, tree.grown(Shard(shard_number, "region-0", "rack-0"))
        moves = {
            pair: count
            for pair, count in count_shard_moves(spark, old_tree, tree).items()
            if pair[0] != pair[1]
        }
        assert {new_shard for _, new_shard in moves} == {shard_number}
        assert sum(moves.values()) == pytest.approx(
            N_KEYS / (shard_number + 1), rel=0.07
        )


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    for old_shard, new_shard in count_shard_moves(spark, TREE, TREE.reweighted(0, 3)):
        for subtree_size in (4, 2, 1):
            if old_shard // subtree_size != new_shard // subtree_size:
                assert new_shard // subtree_size == 0
                break


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "a", -1),), (Shard(0, "a", "a"), Shard(0, "b", "b"))]
)
def test_rejects_invalid_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_null_and_duplicate_keys_get_unique_slots(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "z" * 1_000_000] * 3
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * 10 + [7] * 10 + list(range(10))), "shard"
    )
    sharded_df = shard_rows(docs_df, TREE, tie_breakers=["text"])
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_contiguous_slots(rows)
    assert_same_rows(
        [(row.doc_id, row.text, row.run) for row in rows],
        collect_sorted_rows(docs_df, "doc_id", "text", "run"),
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == 11
    assert shard_rows(docs_df.limit(0), TREE).isEmpty()


def test_sample_shard_assignment_depends_only_on_doc_id(spark, sample_dir, tmp_path):
    rows = document_shards(spark, sample_dir).collect()
    docs = read_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
            "key",
        )
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}

    documents(spark, [None] * 50).write.parquet(str(tmp_path / "documents.parquet"))
    null_text_rows = collect_sorted_rows(
        document_shards(spark, tmp_path), "doc_id", "size", "text_crc32", "shard"
    )
    assert_same_rows(
        null_text_rows,
        [(row.doc_id, 1, 0, row.shard) for row in rows if row.doc_id < 50],
    )
