"""Test mart refreshes: validation, failures, restarts and the CLI."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leasemart.cli import STREAMS, main
from leasemart.plans.marts import MARTS
from leasemart.settings import load_settings
from leasemart.sources.crm import read_crm
from leasemart.storage.store import TableStore
from tests.extracts import table, build_example_tables


def count_stored_rows(spark, folder) -> list[int]:
    release = TableStore(spark, folder).current()
    return [release.read(mart.name).count() for mart in MARTS]


@pytest.fixture
def command(extract, tmp_path):
    """Return a CLI runner that reads the example tables and writes marts to `warehouse` and the default schema."""
    settings = {
        "source_dir": extract(**build_example_tables()),
        "target_dir": str(tmp_path / "warehouse"),
        "target_catalog_schema": "default",
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    return lambda *args: main(
        ["--settings", str(tmp_path / "settings.json"), *map(str, args)]
    )


def test_stream_bootstraps_from_single_database_snapshot(
    spark, extract, tmp_path, monkeypatch
):
    snapshots = [read_crm(spark, extract(**build_example_tables()))]
    monkeypatch.setattr(
        "leasemart.settings.read_database_crm", lambda *_: snapshots.pop()
    )
    settings = {
        "source_database": {"url": "jdbc:mysql://made-up.example.com/crm"},
        "target_dir": str(tmp_path),
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    for _ in range(2):
        main(
            [
                "--settings",
                str(tmp_path / "settings.json"),
                "follow",
                "comments",
                str(tmp_path / "inbox"),
                "--once",
            ]
        )
    assert (
        TableStore(spark, tmp_path / "live/comments").read("deal_comments").count() == 7
    )


@pytest.mark.parametrize("job", [name for name in STREAMS if name != "marts"])
def test_cli_starts_each_stream_with_empty_inbox(spark, command, tmp_path, job):
    command("follow", job, tmp_path / "inbox", "--once")
    assert TableStore(spark, tmp_path / "warehouse/live" / job).current().number == 1


def test_settings_load_secrets_from_environment_and_hide_them_in_repr(monkeypatch):
    conf_dir = Path(__file__).parent.parent / "conf"
    env_vars = [
        f"LEASEMART_{database}_{field}"
        for database in ("SOURCE", "TARGET")
        for field in ("USER", "PASSWORD")
    ]
    for env_var in env_vars:
        monkeypatch.delenv(env_var, raising=False)
    with pytest.raises(ValueError, match="LEASEMART_SOURCE_PASSWORD"):
        load_settings(conf_dir / "production.json")

    # This is a dummy password for the test.
    for env_var in env_vars:
        monkeypatch.setenv(env_var, "made-up-secret")
    settings_by_env = {
        file.stem: load_settings(file) for file in conf_dir.glob("*.json")
    }
    assert (
        settings_by_env["production"].source_database.properties["password"]
        == "made-up-secret"
    )
    assert "made-up-secret" not in repr(settings_by_env)
