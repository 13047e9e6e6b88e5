"""The staff mart: who handled each deal's current task and how quickly, or who is eligible to claim it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leasemart.functions.labels import person_name
from leasemart.functions.statuses import is_unclaimed
from leasemart.operators.joins import join_on
from leasemart.operators.numbering import partition_by_range
from leasemart.operators.sizing import broadcast_if_small
from leasemart.plans.activity import (
    find_hot_threads,
    compute_thread_stats,
    with_comments,
    with_task_durations,
    with_thread_stats,
)
from leasemart.plans.deals import (
    DEAL_KEY,
    left_join_on_deal,
    get_latest_tasks,
    join_leads_with_deals,
    prune_earlier_task_comments,
)
from leasemart.plans.rosters import build_assignment_rows
from leasemart.schemas import USER_PERFORMANCE_SCHEMA
from leasemart.sources.crm import Crm, read_crm

USER_PERFORMANCE_COLUMNS = tuple(
    name for name in USER_PERFORMANCE_SCHEMA.names if name != "id"
)


def build_current_activity(crm: Crm) -> DataFrame:
    """Return one row per lead, deal and comment on the deal's latest task, with the task's response times.

    The latest task is selected before comments are joined. A deal's last task is always the last task of its step.
    """
    thread_stats = compute_thread_stats(crm)
    deals = left_join_on_deal(
        join_leads_with_deals(crm),
        with_thread_stats(get_latest_tasks(crm), thread_stats),
    )
    return with_task_durations(
        with_comments(deals, crm.comments, find_hot_threads(thread_stats, crm)),
        ends_its_step=lit(True),
    )


def with_staffing(rows: DataFrame, crm: Crm) -> DataFrame:
    """Fan out the rows of an unclaimed task to each group member, who replaces the comment author in `user_id`.

    All rows get the name, code and type of the task's group, which are null for a group without a roster.
    """
    return (
        rows.withColumn("is_unclaimed", is_unclaimed())
        .join(
            broadcast_if_small(build_assignment_rows(crm)),
            ["assigned_group", "is_unclaimed"],
            "left",
        )
        .withColumn(
            "user_id",
            when(col("is_unclaimed"), col("member")).otherwise(col("user_id")),
        )
        .drop("is_unclaimed", "member")
    )


def with_group_malls(rows: DataFrame, crm: Crm) -> DataFrame:
    """Fan out rows to each mall with the group's code. The join is null-safe, so null codes match each other."""
    malls = crm.malls.select(
        "code",
        "mall_id",
        col("mall_region").alias("region"),
        "area_code",
        col("mall_province").alias("province"),
    )
    return join_on(rows, broadcast_if_small(malls), how="left", null_safe=["code"])


def with_user_profiles(rows: DataFrame, crm: Crm) -> DataFrame:
    """Add the user's name, creation time and last active date, joined on `user_id`."""
    profiles = crm.users.select(
        "user_id",
        col("last_active_date").alias("user_comment_last_active_date"),
        "first_name",
        "last_name",
        col("user_created_at").alias("user_comment_created_at"),
        person_name().alias("user_comment_first_last"),
    )
    return rows.join(broadcast_if_small(profiles), "user_id", "left")


def staffed_activity(crm: Crm, for_sorting: bool = False) -> DataFrame:
    """Return the staff mart's rows, including the `mall_id` that each was joined to.

    `for_sorting` range-partitions the rows for a downstream sort before they fan out per member and mall. It also
    scans the task ids once more to prune comments on earlier tasks before the shuffles.
    """
    activity = build_current_activity(
        prune_earlier_task_comments(crm) if for_sorting else crm
    )
    if for_sorting:
        activity = partition_by_range(activity, [*DEAL_KEY, "comment_id"])
    return (
        activity.transform(with_staffing, crm)
        .transform(with_group_malls, crm)
        .transform(with_user_profiles, crm)
        .withColumn("is_recent_task_on_deal", lit(True))
        .withColumnsRenamed(
            {
                "comment_id": "deal_comment_id",
                "user_id": "deal_comment_user_id",
                "comment_status": "status",
            }
        )
        .select(*USER_PERFORMANCE_COLUMNS, "mall_id")
    )


def build_user_performance(crm: Crm) -> DataFrame:
    """Return one row per comment on each deal's latest task, per mall of its group and, if unclaimed, per member."""
    return staffed_activity(crm).drop("mall_id")


def user_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staff mart from an extract. Leads without a deal, task or comment are kept."""
    return build_user_performance(read_crm(spark, source_dir))
