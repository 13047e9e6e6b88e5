"""Task backlog reports per group, per day and per employee."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from leasemart.functions.columns import is_true
from leasemart.functions.statuses import ACTIVE, has_task_status, is_unclaimed
from leasemart.functions.times import to_calendar_date
from leasemart.operators.calendar import fill_calendar
from leasemart.operators.sizing import broadcast_if_small
from leasemart.plans.deals import get_current_tasks
from leasemart.plans.rosters import get_distinct_members
from leasemart.reports.deals import DEFAULT_REPORT_DATE
from leasemart.sources.crm import Crm, read_crm


def unclaimed_backlog_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the unclaimed tasks in each employee's groups, with the employee's share if they were split evenly.

    Tasks are aggregated per group before the join to members, so task rows don't fan out.
    """
    crm = read_crm(spark, source_dir)
    group_backlogs = (
        _get_open_tasks(crm)
        .filter(is_unclaimed())
        .groupBy("group_id")
        .agg(
            count("*").alias("n_tasks"),
            F.min("task_created_at").alias("oldest_created_at"),
        )
    )
    return (
        get_distinct_members(crm)
        .join(
            group_backlogs.join(
                _compute_team_sizes(crm).select("group_id", "n_members"), "group_id"
            ),
            "group_id",
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_tasks").alias("n_tasks"),
            count("*").alias("n_groups"),
            F.sum(col("n_tasks") / col("n_members")).alias("fair_share"),
            F.min("oldest_created_at").alias("oldest_created_at"),
        )
    )


def stranded_tasks(
    spark: SparkSession,
    source_dir: str,
    active_since: date = DEFAULT_REPORT_DATE - timedelta(days=7),
) -> DataFrame:
    """Return unclaimed tasks that have no group, or whose group has no member active on or after `active_since`."""
    crm = read_crm(spark, source_dir)
    reason = (
        when(isnull("group_id"), "no_group")
        .when(isnull("n_members"), "no_members")
        .otherwise("all_idle")
    )
    return (
        _get_open_tasks(crm)
        .filter(is_unclaimed())
        .join(broadcast_if_small(_compute_team_sizes(crm)), "group_id", "left")
        .filter(~is_true(col("last_active_date") >= active_since))
        .select(
            "deal_task_id",
            "deal_id",
            "group_id",
            reason.alias("reason"),
            zeroifnull("n_members").alias("n_members"),
            "last_active_date",
        )
    )


def overdue_task_ageing(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Count each group's current open tasks in bands of days overdue."""
    days_overdue = datediff(lit(report_date), "task_due_date")
    band = (
        when(days_overdue.isNull(), "no_due_date")
        .when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 7, "days_1_7")
        .when(days_overdue <= 30, "days_8_30")
        .otherwise("days_over_30")
    )
    return (
        _get_open_tasks(read_crm(spark, source_dir))
        .groupBy("group_id", band.alias("band"))
        .agg(
            count("*").alias("n_tasks"),
            count_if(is_unclaimed()).alias("n_unclaimed"),
            F.max(days_overdue).alias("max_days_overdue"),
        )
    )


def open_tasks_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each group's daily open task count, as a running total of tasks opened minus tasks ended."""
    is_active = is_true(has_task_status(ACTIVE))
    opened_date = to_calendar_date("task_created_at")
    ended_date = when(
        ~is_active, greatest(opened_date, to_calendar_date("task_updated_at"))
    )
    daily_counts = (
        read_crm(spark, source_dir)
        .tasks.filter(
            isnotnull("task_created_at") & (is_active | isnotnull("task_updated_at"))
        )
        .select(
            col("assigned_group").alias("group_id"),
            opened_date.alias("opened"),
            ended_date.alias("ended"),
        )
        .unpivot("group_id", ["opened", "ended"], "event", "report_date")
        .dropna(subset="report_date")
        .groupBy("group_id", "report_date")
        .agg(
            *(
                count_if(col("event") == event).alias(f"n_{event}")
                for event in ("opened", "ended")
            )
        )
    )
    cumulative_window = Window.partitionBy("group_id").orderBy("report_date")
    return fill_calendar(daily_counts, "group_id", "report_date").withColumn(
        "n_open", F.sum(col("n_opened") - col("n_ended")).over(cumulative_window)
    )


def _get_open_tasks(crm: Crm) -> DataFrame:
    return (
        get_current_tasks(crm)
        .filter(has_task_status(ACTIVE))
        .withColumnRenamed("assigned_group", "group_id")
    )


def _compute_team_sizes(crm: Crm) -> DataFrame:
    return (
        get_distinct_members(crm)
        .groupBy("group_id")
        .agg(
            count("*").alias("n_members"),
            F.max("last_active_date").alias("last_active_date"),
        )
    )
