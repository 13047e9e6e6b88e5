"""Test atomic publishing, table patches, and that cleanup removes only the writer's own files."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from leasemart.storage import store as store_module
from leasemart.storage.folders import prepare_shared_folder, get_shared_folder
from leasemart.storage.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    ScratchFolder,
    releasing_shuffles,
)
from leasemart.storage.store import TableStore
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key long, value string"
    ).coalesce(1)


def test_tables_are_published_atomically(spark, tmp_path, pairs):
    store = TableStore(spark, tmp_path)
    with store.publishing() as draft:
        draft.replace("one", pairs((1, "a")))
        assert "one" in draft and "one" not in store.current()
        draft.replace("two", pairs((2, "b")))
        draft.progress["step"] = 7
    release = TableStore(spark, tmp_path).current()
    assert (
        collect_sorted_rows(release.read("one")),
        collect_sorted_rows(release.read("two")),
        release.progress,
    ) == ([(1, "a")], [(2, "b")], {"step": 7})


def test_failed_publish_is_rolled_back(spark, tmp_path, pairs):
    store = TableStore(spark, tmp_path)
    with store.publishing() as draft:
        draft.replace("one", pairs((1, "old")))
    initial_files = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), store.publishing() as draft:
        draft.replace("one", pairs((1, "new")))
        raise ZeroDivisionError
    assert collect_sorted_rows(store.read("one")) == [(1, "old")]
    assert set(tmp_path.rglob("*")) == initial_files


def test_rejects_second_concurrent_commit(spark, tmp_path, pairs):
    with pytest.raises(FileExistsError), TableStore(
        spark, tmp_path
    ).publishing() as slow_draft:
        slow_draft.replace("one", pairs((1, "slow")))
        with TableStore(spark, tmp_path).publishing() as fast_draft:
            fast_draft.replace("one", pairs((1, "fast")))
    assert collect_sorted_rows(TableStore(spark, tmp_path).read("one")) == [(1, "fast")]


@pytest.mark.parametrize("rewrite_share", [0.0, 1000.0])
def test_upserts_replace_all_rows_per_key_before_and_after_compaction(
    spark, tmp_path, pairs, monkeypatch, rewrite_share
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", rewrite_share)
    store = TableStore(spark, tmp_path)
    expected = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")]
    with store.publishing() as draft:
        draft.replace("one", pairs(*expected))
    for rows, deleted_keys in [
        ([(1, "e")], [2]),
        ([(None, "f"), (None, "g")], [1]),
        ([(1, "h")], [1, 9]),
        ([(4, "i")], [None]),
    ]:
        with store.publishing() as draft:
            draft.upsert(
                "one",
                pairs(*rows),
                ["key"],
                clear=pairs(*((key, None) for key in deleted_keys)),
            )
        expected = [
            row for row in expected if row[0] not in {*deleted_keys, *dict(rows)}
        ] + rows
        assert_same_rows(store.read("one").collect(), expected)
        assert len(store.current().folders()) <= 3


def test_store_removes_only_its_own_folders(spark, tmp_path, pairs):
    def publish(store: TableStore, value: str) -> Path:
        with store.publishing() as draft:
            draft.replace("one", pairs((1, value)))
        return tmp_path / draft.name

    previous_run_folder = publish(TableStore(spark, tmp_path), "earlier")
    store = TableStore(spark, tmp_path)
    folders = [publish(store, value) for value in "abc"]
    assert [folder.exists() for folder in (previous_run_folder, *folders)] == [
        True,
        False,
        True,
        True,
    ]
    assert store.superseded() == [f"file:{previous_run_folder}"]


def test_folder_is_not_superseded_while_referenced_by_any_table(spark, tmp_path, pairs):
    for name in ("written_once", "rewritten", "rewritten"):
        with TableStore(spark, tmp_path).publishing() as draft:
            draft.replace(name, pairs((1, "a")))
    assert TableStore(spark, tmp_path).superseded() == []


def test_scratch_tables_use_shared_folder_and_are_removed_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert Path(urlparse(get_shared_folder(spark).path).path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_default_shared_folder_is_used_only_when_none_is_configured(
    spark, tmp_path, monkeypatch
):
    prepare_shared_folder(spark, tmp_path / "default")
    assert not (tmp_path / "default").exists()

    session, checkpoint_dirs = spark.newSession(), []
    monkeypatch.setattr(session.conf, "get", lambda *_: None)
    monkeypatch.setattr(
        session.sparkContext, "setCheckpointDir", checkpoint_dirs.append
    )
    monkeypatch.setattr(
        session.sparkContext,
        "getCheckpointDir",
        lambda: next(iter(checkpoint_dirs), None),
    )
    prepare_shared_folder(session, tmp_path / "default")
    assert (
        get_shared_folder(session).path == f"file:{tmp_path}/default"
        and (tmp_path / "default").is_dir()
    )


def test_shuffle_files_are_removed_after_materialization(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def wait_for_shuffle_cleanup() -> bool:
        deadline = time.monotonic() + 5
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.05)
        return not list_shuffle_files() - initial_files

    initial_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    counts_df = spark.range(1_000).selectExpr("id % 100 AS key").groupBy("key").count()
    sums_df = (
        counts_df.selectExpr("key % 7 AS key", "count AS n")
        .groupBy("key")
        .sum("n")
        .toDF("key", "n")
    )
    with ScratchFolder(spark) as scratch, releasing_shuffles(spark):
        assert sum(row.n for row in scratch.keep(sums_df).collect()) == 1_000
        assert wait_for_shuffle_cleanup()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_tables_and_patches_are_compressed_with_zstd(spark, tmp_path, pairs):
    with TableStore(spark, tmp_path).publishing() as draft:
        draft.replace("plain", pairs((1, "a")))
        draft.replace("clustered", pairs((1, "a")), ["key"])
        draft.upsert("patched", pairs((1, "a")), ["key"])
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.glob("*/*/part-*")
    ]
    assert codecs == ["ZSTD"] * 3
