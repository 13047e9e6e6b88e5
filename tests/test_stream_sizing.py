"""Test the settings that let large streams use all cores and keep their state off-heap."""

import pyarrow.parquet as pq
from leasemart.session import STATE_SETTINGS
from leasemart.streaming.staff_activity import stream_staff_activity
from tests.comparing import collect_sorted_rows
from tests.extracts import at, table


def test_state_store_defaults_to_rocksdb_when_not_configured(spark, extract, tmp_path):
    session = spark.newSession()
    for conf_key in STATE_SETTINGS:
        session.conf.unset(conf_key)
    source_dir = extract(
        deal_comments=table("id user_id created_at", (1, 7, at(0)), (2, 7, at(0)))
    )
    assert (
        collect_sorted_rows(
            stream_staff_activity(session, source_dir, tmp_path), "n_comments"
        )
        == [(1,)] * 7
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert all(session.conf.get(conf_key, None) is None for conf_key in STATE_SETTINGS)
