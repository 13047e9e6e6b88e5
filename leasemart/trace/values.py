"""Trace queries that show the marts' derived columns alongside their inputs."""

from pyspark.sql import DataFrame, SparkSession

from leasemart.functions.labels import display_labels, sender_type
from leasemart.functions.statuses import activity_time
from leasemart.functions.times import hours_between, weekday_name_from_time
from leasemart.plans.activity import (
    ROW_KEY,
    TASK_DURATION_COLUMNS,
    build_activity_rows,
    build_activity_with_durations,
)
from leasemart.plans.deals import DEAL_KEY, build_reported_deals
from leasemart.plans.lead_insight import RELABELLED_COLUMNS
from leasemart.plans.locations import with_malls
from leasemart.plans.user_performance import build_current_activity, with_user_profiles
from leasemart.sources.crm import read_crm


def merge_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each area's province, its mall's province and the resolved value used in the lead mart."""
    crm = read_crm(spark, source_dir)
    return with_malls(crm.areas, crm).select(
        "area_id", "area_province", "mall_province", "province"
    )


def weekday_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the day of the week on which each lead was created."""
    weekday = weekday_name_from_time("lead_created_at").alias(
        "lead_created_day_of_week"
    )
    return read_crm(spark, source_dir).leads.select(
        "lead_id", "lead_created_at", weekday
    )


def classify_sender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each lead's sender as a tenant or an employee."""
    return read_crm(spark, source_dir).leads.select(
        "lead_id", "lead_user_id", sender_type().alias("lead_sender")
    )


def relabel_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each lead's categorical values to their display labels."""
    leads = read_crm(spark, source_dir).leads
    label_columns = [name for name in leads.columns if name in RELABELLED_COLUMNS]
    return leads.select("lead_id", *label_columns).withColumns(
        display_labels(*label_columns)
    )


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full name of each comment's author, formatted as in the staff mart."""
    crm = read_crm(spark, source_dir)
    authors = with_user_profiles(crm.comments, crm)
    return authors.select(
        "comment_id", "user_id", "first_name", "last_name", "user_comment_first_last"
    )


def masked_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all activity rows with `acted_at`, which is null unless a comment or transfer provides a timestamp."""
    activity = build_activity_rows(read_crm(spark, source_dir))
    return activity.select(
        *ROW_KEY, activity_time("comment_created_at").alias("acted_at")
    )


def elapsed_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each activity row's hours since deal creation and since task creation, the two marts' start times."""
    return build_activity_rows(read_crm(spark, source_dir)).select(
        *ROW_KEY,
        hours_between("deal_created_at", "comment_created_at").alias(
            "hours_since_deal"
        ),
        hours_between("task_created_at", "comment_created_at").alias(
            "hours_since_task"
        ),
    )


def deal_first_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hours to first activity on each deal's first task."""
    return build_reported_deals(read_crm(spark, source_dir)).select(
        *DEAL_KEY, "deal_created_at", "time_first_activity"
    )


def deal_first_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hours to first contact for each deal."""
    deals = build_reported_deals(read_crm(spark, source_dir))
    return deals.select(*DEAL_KEY, "contact_comment_id", "first_contacted_time_used")


def deal_time_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hours to the first win or loss for each deal."""
    return build_reported_deals(read_crm(spark, source_dir)).select(
        *DEAL_KEY, "outcome", "closed_at", "deal_time_used"
    )


def task_time_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hours from a task's creation to each of its closing comments."""
    return _get_rows_with_duration(spark, source_dir, "time_close_deal_task")


def task_first_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hours to first activity for each task."""
    return _get_rows_with_duration(spark, source_dir, "time_first_activity")


def task_first_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hours to first contact for each task."""
    return _get_rows_with_duration(spark, source_dir, "time_first_contacted")


def task_time_doing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hours each task was in progress before it was handed off or closed its deal."""
    return _get_rows_with_duration(spark, source_dir, "time_doing_task")


def metric_writeback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all latest-task rows with the four response times, each populated only on the row it is measured on."""
    return build_current_activity(read_crm(spark, source_dir)).select(
        *ROW_KEY, *TASK_DURATION_COLUMNS
    )


def _get_rows_with_duration(
    spark: SparkSession, source_dir: str, duration_column: str
) -> DataFrame:
    return (
        build_activity_with_durations(read_crm(spark, source_dir))
        .select(*ROW_KEY, "task_created_at", duration_column)
        .dropna(subset=duration_column)
    )
