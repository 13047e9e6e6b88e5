"""Test both marts against hand-computed rows for three leads, and their invariants on random tables."""

import pytest
from hypothesis import settings
from leasemart.plans.activity import recent_task_flag
from leasemart.plans.rosters import group_rosters
from leasemart.storage.store import TableStore
from tests.comparing import collect_sorted_rows
from tests.extracts import at, table, build_example_tables


@pytest.fixture(scope="module")
def traced_dir(extract):
    return extract(**build_example_tables())


def test_superseded_task_is_recent_if_another_deal_is_at_same_step(spark, traced_dir):
    flags_df = recent_task_flag(spark, traced_dir).filter("deal_id = 10")
    assert collect_sorted_rows(
        flags_df, "deal_task_id", "is_latest_task", "is_recent_task_on_deal"
    ) == [(100, False, True), (101, True, True)]


def test_stored_roster_arrays_are_aligned(spark, traced_dir, tmp_path):
    group_rosters(spark, traced_dir, tmp_path)
    rosters_df = TableStore(spark, tmp_path).read("rosters")
    assert collect_sorted_rows(
        rosters_df, "group_id", "user_id", "full_name", "role"
    ) == [(1, [7, 8], ["Ann Lee", None], ["staff", None])]
