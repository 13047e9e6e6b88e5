"""Trace queries for the marts' column projections and row filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from leasemart.functions.statuses import (
    TRANSFER,
    has_task_status,
    is_closing,
    is_contact,
    is_handed_off,
    is_unclaimed,
)
from leasemart.plans.activity import ROW_KEY, build_activity_rows
from leasemart.plans.deals import DEAL_KEY, join_leads_with_deals
from leasemart.plans.rosters import join_groups_with_users, exclude_senior_managers
from leasemart.plans.user_performance import build_current_activity
from leasemart.sources.crm import read_crm


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the columns common to leads and deals, prefixed to avoid name collisions."""
    shared_columns = [
        f"{table}_{name}"
        for name in ("user_id", "created_at", "updated_at")
        for table in ("lead", "deal")
    ]
    return join_leads_with_deals(read_crm(spark, source_dir)).select(
        *DEAL_KEY, *shared_columns
    )


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the deal columns that no mart exposes: owner, letter of intent reference and state history."""
    return read_crm(spark, source_dir).deals.drop(
        "deal_user_id", "deal_loi_reference", "state_flows"
    )


def filter_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the comments that close a deal."""
    activity = build_activity_rows(read_crm(spark, source_dir))
    return activity.filter(is_closing()).select(
        *ROW_KEY, "comment_status", "comment_created_at"
    )


def filter_contacted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the comments that record a contact."""
    return (
        build_activity_rows(read_crm(spark, source_dir))
        .filter(is_contact())
        .select(*ROW_KEY, "comment_created_at")
    )


def filter_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the activity rows that have a comment timestamp or belong to a transferred task."""
    has_activity = isnotnull("comment_created_at") | has_task_status(TRANSFER)
    return (
        build_activity_rows(read_crm(spark, source_dir))
        .filter(has_activity)
        .select(*ROW_KEY, "task_status", "comment_created_at")
    )


def filter_handed_off(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the activity rows of transferred and expired tasks."""
    activity = build_activity_rows(read_crm(spark, source_dir))
    return activity.filter(is_handed_off()).select(
        *ROW_KEY, "task_status", "task_updated_at"
    )


def exclude_mall_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return group memberships, excluding senior managers from mall groups."""
    memberships = exclude_senior_managers(
        join_groups_with_users(read_crm(spark, source_dir))
    )
    return memberships.select("group_id", "type", "access_id", "user_id", "role")


def split_unclaimed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each latest-task row as unclaimed (attributed to the group's members) or claimed (attributed to its author)."""
    return build_current_activity(read_crm(spark, source_dir)).select(
        *ROW_KEY, is_unclaimed().alias("is_unclaimed")
    )
