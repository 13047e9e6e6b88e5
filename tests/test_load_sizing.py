"""Test that loads prune data the marts don't need before shuffling, without changing the results."""

import pytest
from leasemart.plans import user_performance
from leasemart.plans.deals import aggregate_threads
from leasemart.plans.marts import USER_PERFORMANCE
from leasemart.sources.crm import read_crm
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import table


@pytest.fixture(scope="module")
def deal_of_many_tasks(spark, extract):
    source_dir = extract(
        leads=table("id", (1,)),
        deals=table("id lead_id", (10, 1)),
        deal_tasks=table("id deal_id", *((n, 10) for n in range(50))),
        deal_comments=table(
            "id deal_id deal_task_id text", *((n, 10, n, str(n)) for n in range(50))
        ),
    )
    return read_crm(spark, source_dir)


def test_user_performance_joins_only_latest_task_comments(
    deal_of_many_tasks, monkeypatch
):
    def spy_with_comments(tasks_df, comments_df, hot):
        joined_texts.extend(collect_sorted_rows(comments_df, "text"))
        return original_with_comments(tasks_df, comments_df, hot)

    joined_texts = []
    original_with_comments = user_performance.with_comments
    monkeypatch.setattr(user_performance, "with_comments", spy_with_comments)
    assert (
        collect_sorted_rows(
            USER_PERFORMANCE.build_for_sorting(deal_of_many_tasks), "text"
        )
        == joined_texts
        == [("49",)]
    )


def test_lean_threads_keep_milestones_but_drop_text_for_earlier_tasks(
    deal_of_many_tasks,
):
    threads_df = aggregate_threads(deal_of_many_tasks, lean=True).select(
        "first_comment_id", "text"
    )
    assert_same_rows(
        threads_df.collect(), [*((n, None) for n in range(49)), (49, "49")]
    )
