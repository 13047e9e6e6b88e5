"""Trace queries for each of the marts' joins. All are left joins, so unmatched parent rows are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_json

from leasemart.functions.statuses import is_unclaimed
from leasemart.operators.sizing import broadcast_if_small
from leasemart.plans.activity import (
    ROW_KEY,
    TASK_KEY,
    build_activity_rows,
    build_task_rows,
)
from leasemart.plans.deals import DEAL_KEY, join_leads_with_deals
from leasemart.plans.lead_insight import lead_insight
from leasemart.plans.locations import join_areas_with_deal_links, with_malls
from leasemart.plans.rosters import (
    GROUP_COLUMNS,
    MEMBER_COLUMNS,
    join_groups_with_users,
    get_memberships,
    build_roster_entries,
    build_roster_lists,
)
from leasemart.plans.user_performance import (
    build_current_activity,
    with_group_malls,
    with_staffing,
    with_user_profiles,
)
from leasemart.sources.crm import read_crm


def lead_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join leads to their deals and deal states, at the grain of the lead mart."""
    return join_leads_with_deals(read_crm(spark, source_dir)).select(
        *DEAL_KEY, "source", "state"
    )


def kpi_lead_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join leads to their deals, selecting the deal columns that the staff mart exposes."""
    deal_columns = (
        "deal_code",
        "group_id",
        "state",
        "loi_status",
        "deal_created_at",
        "deal_updated_at",
    )
    return join_leads_with_deals(read_crm(spark, source_dir)).select(
        *DEAL_KEY, "lead_created_at", *deal_columns
    )


def area_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each area to its distinct linked deals."""
    return join_areas_with_deal_links(read_crm(spark, source_dir)).select(
        "area_id", *DEAL_KEY
    )


def area_malls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each area to its mall's name, type and location."""
    crm = read_crm(spark, source_dir)
    return with_malls(crm.areas, crm).select(
        "area_id",
        "mall_id",
        "mall_name",
        "mall_type",
        "mall_region",
        "mall_district",
        "mall_province",
    )


def deal_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each lead and deal to its tasks and their statuses."""
    return build_task_rows(read_crm(spark, source_dir)).select(
        *TASK_KEY, "task_id", "deal_task_status", "task_status"
    )


def kpi_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each lead and deal to its tasks' groups and timestamps."""
    return build_task_rows(read_crm(spark, source_dir)).select(
        *TASK_KEY,
        "assigned_group",
        "task_group_id",
        "task_due_date",
        "task_created_at",
        "task_updated_at"
    )


def task_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each task to its comments' content. Deals without tasks fall back to deal-level comments."""
    return build_activity_rows(read_crm(spark, source_dir)).select(
        *ROW_KEY, "text", "comment_status", "loi_reference"
    )


def kpi_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each task to its comments' authors and timestamps."""
    activity = build_activity_rows(read_crm(spark, source_dir))
    return activity.select(*ROW_KEY, "assigned_group", "user_id", "comment_created_at")


def attach_first_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's latest activity row with the hours to first activity."""
    return lead_insight(spark, source_dir).select(*ROW_KEY, "time_first_activity")


def attach_first_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's latest activity row with the hours to first contact."""
    return lead_insight(spark, source_dir).select(*ROW_KEY, "first_contacted_time_used")


def attach_close_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's latest activity row with its status and the hours to first close."""
    return lead_insight(spark, source_dir).select(
        *ROW_KEY, "comment_status", "deal_time_used"
    )


def user_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join users to their access records."""
    return get_memberships(read_crm(spark, source_dir)).select(
        "user_id", "role", "access_id", "group_id"
    )


def group_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each group to the users who have access to it, including managers."""
    members = join_groups_with_users(read_crm(spark, source_dir))
    return members.select("group_id", *GROUP_COLUMNS, "access_id", "user_id", "role")


def group_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per group, with its members in five parallel arrays serialized as JSON."""
    return build_roster_lists(read_crm(spark, source_dir)).withColumns(
        {name: to_json(name) for name in MEMBER_COLUMNS}
    )


def task_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each task to its assigned group's attributes and member count, which are null if the group has no roster."""
    crm = read_crm(spark, source_dir)
    rosters = build_roster_entries(crm).groupBy(
        col("group_id").alias("assigned_group"), *GROUP_COLUMNS
    )
    member_counts = broadcast_if_small(rosters.agg(count("user_id").alias("n_members")))
    return (
        build_task_rows(crm)
        .join(member_counts, "assigned_group", "left")
        .select(*TASK_KEY, *member_counts.columns)
    )


def group_malls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each task to the malls that match its group's code."""
    tasks_with_malls = with_group_malls(
        task_rosters(spark, source_dir), read_crm(spark, source_dir)
    )
    return tasks_with_malls.select(
        *TASK_KEY, "code", "mall_id", "region", "area_code", "province"
    )


def fan_out_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fan out unclaimed latest-task rows to one row per eligible group member."""
    crm = read_crm(spark, source_dir)
    unclaimed = build_current_activity(crm).filter(is_unclaimed())
    return with_staffing(unclaimed, crm).select(*ROW_KEY, "assigned_group", "user_id")


def union_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all latest-task rows, attributing claimed rows to their authors and unclaimed rows to the group's members."""
    crm = read_crm(spark, source_dir)
    return with_staffing(build_current_activity(crm), crm).select(
        *ROW_KEY, is_unclaimed().alias("is_unclaimed"), "user_id"
    )


def actor_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join all latest-task rows to the responsible user's name, last active date and creation time."""
    crm = read_crm(spark, source_dir)
    return with_user_profiles(
        with_staffing(build_current_activity(crm), crm), crm
    ).select(
        *ROW_KEY,
        "user_id",
        "first_name",
        "last_name",
        "user_comment_last_active_date",
        "user_comment_created_at"
    )
