"""Trace queries for the first or last row per deal or task. Rows are ordered by id, never by timestamp."""

from pyspark.sql import DataFrame, SparkSession

from leasemart.functions.statuses import is_closing, is_contact
from leasemart.operators.picks import first_per_key, last_per_key
from leasemart.plans.activity import ROW_KEY, TASK_KEY, build_activity_rows
from leasemart.plans.deals import (
    DEAL_KEY,
    left_join_on_deal,
    get_latest_tasks,
    join_leads_with_deals,
)
from leasemart.plans.locations import with_reported_area
from leasemart.plans.user_performance import build_current_activity
from leasemart.sources.crm import Crm, read_crm

HISTORY_ORDER = ("deal_task_id", "comment_id")


def last_area_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the single area reported for each lead and deal."""
    crm = read_crm(spark, source_dir)
    deals_with_area = with_reported_area(join_leads_with_deals(crm), crm)
    return deals_with_area.select(
        *DEAL_KEY, "area_id", "type", "mall_id", "area_province"
    )


def first_close_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first closing comment for each closed deal, which determines its time to close."""
    closing_comments = build_activity_rows(read_crm(spark, source_dir)).filter(
        is_closing()
    )
    return first_per_key(
        closing_comments.select(*ROW_KEY, "comment_status", "comment_created_at"),
        DEAL_KEY,
        *HISTORY_ORDER
    )


def first_contact_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first contact comment for each deal."""
    return first_per_key(
        _get_contact_rows(read_crm(spark, source_dir)), DEAL_KEY, *HISTORY_ORDER
    )


def first_contact_per_task(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first contact comment for each task."""
    return first_per_key(
        _get_contact_rows(read_crm(spark, source_dir)), TASK_KEY, "comment_id"
    )


def first_row_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's first task with its first comment."""
    return first_per_key(
        _get_status_rows(read_crm(spark, source_dir)), DEAL_KEY, *HISTORY_ORDER
    )


def last_row_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's last task with its last comment, which is the state reported in the lead mart."""
    return last_per_key(
        _get_status_rows(read_crm(spark, source_dir)), DEAL_KEY, *HISTORY_ORDER
    )


def first_row_per_task(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each task with its first comment."""
    return first_per_key(
        _get_status_rows(read_crm(spark, source_dir)), TASK_KEY, *HISTORY_ORDER
    )


def last_row_per_task_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last row per deal and workflow step, on which the hand-off duration is measured."""
    return last_per_key(
        _get_status_rows(read_crm(spark, source_dir)),
        [*DEAL_KEY, "task_id"],
        *HISTORY_ORDER
    )


def last_task_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest task for each deal."""
    return _join_deals_with_latest_task(read_crm(spark, source_dir)).select(*TASK_KEY)


def last_task_id_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current workflow step for each deal."""
    return _join_deals_with_latest_task(read_crm(spark, source_dir)).select(
        *DEAL_KEY, "task_id"
    )


def distinct_latest_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct ids of the tasks in the staff mart, with null for leads and deals that have no task."""
    return (
        _join_deals_with_latest_task(read_crm(spark, source_dir))
        .select("deal_task_id")
        .distinct()
    )


def latest_task_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all rows of each deal's latest task: the staff mart before the mall and member joins fan it out."""
    return build_current_activity(read_crm(spark, source_dir)).select(
        *ROW_KEY, "user_id", "comment_status"
    )


def _join_deals_with_latest_task(crm: Crm) -> DataFrame:
    return left_join_on_deal(join_leads_with_deals(crm), get_latest_tasks(crm))


def _get_contact_rows(crm: Crm) -> DataFrame:
    return (
        build_activity_rows(crm)
        .filter(is_contact())
        .select(*ROW_KEY, "user_id", "comment_created_at")
    )


def _get_status_rows(crm: Crm) -> DataFrame:
    return build_activity_rows(crm).select(
        *ROW_KEY, "task_id", "task_status", "comment_status", "comment_created_at"
    )
