"""Join deals to their leads and aggregate each deal's task and comment history.

A *thread* is the set of comments on one task of a deal, or on the deal itself (a deal-level thread). A deal's history
consists of its tasks and their threads; the deal-level thread is used only if the deal has no tasks. "First" and "last"
are ordered by task id and then comment id, never by timestamp. Comments are aggregated to one row per thread before
they are joined to any other table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from leasemart.functions.statuses import (
    WIN,
    activity_time,
    has_comment_status,
    is_closing,
    is_contact,
    outcome_status,
)
from leasemart.functions.times import hours_between
from leasemart.operators.hot_keys import salted_join
from leasemart.operators.id_filter import with_bloom_filter_flag
from leasemart.operators.picks import last_per_key
from leasemart.sources.crm import Crm, read_crm

DEAL_KEY = ("lead_id", "deal_id")
THREAD_KEY = ("deal_id", "deal_task_id")
DEAL_DURATION_COLUMNS = (
    "time_first_activity",
    "first_contacted_time_used",
    "deal_time_used",
)

# Replaces the null task id of a deal-level thread where a non-null value is required.
MAX_ID_SENTINEL = 2**63 - 1

_LATEST_TASK_COLUMNS = (
    "task_id",
    "deal_task_status",
    "task_status",
    "task_due_date",
    "task_updated_at",
)
_LATEST_COMMENT_COLUMNS = (
    "user_id",
    "text",
    "comment_status",
    "loi_reference",
    "comment_created_at",
)
_IS_LATEST_CANDIDATE = "_may_show"


def join_leads_with_deals(crm: Crm, how: str = "left") -> DataFrame:
    """Return one row per lead and deal. A lead without a deal keeps one row, unless `how` is inner."""
    return salted_join(crm.leads, crm.deals, "lead_id", how, child_id="deal_id")


def left_join_on_deal(lead_deals: DataFrame, per_deal: DataFrame) -> DataFrame:
    """Left-join one row per deal to lead-deal rows. Rows without a deal are partitioned by lead to avoid null-key skew."""
    has_deal = isnotnull("deal_id")
    keys_match = coalesce("deal_id", "lead_id") == col("_deal_id")
    return lead_deals.join(
        per_deal.withColumnRenamed("deal_id", "_deal_id"), has_deal & keys_match, "left"
    ).drop("_deal_id")


def get_tasks_with_deal_id(crm: Crm) -> DataFrame:
    """Return the tasks with a non-null `deal_id`, whether or not that deal exists."""
    return crm.tasks.filter(isnotnull("deal_id"))


def get_latest_tasks(crm: Crm) -> DataFrame:
    """Return the task with the highest id for each deal id."""
    return last_per_key(get_tasks_with_deal_id(crm), ["deal_id"], "deal_task_id")


def get_current_tasks(crm: Crm) -> DataFrame:
    """Return the task with the highest id for each existing deal."""
    return get_latest_tasks(crm).join(crm.deals, "deal_id", "left_semi")


def prune_earlier_task_comments(crm: Crm) -> Crm:
    """Drop comments on tasks other than each deal's latest. Bloom filter false positives may remain."""
    comments = _with_latest_candidate_flag(crm.table("deal_comments"), crm)
    return crm.replacing(
        {
            "deal_comments": comments.filter(_IS_LATEST_CANDIDATE).drop(
                _IS_LATEST_CANDIDATE
            )
        }
    )


def aggregate_threads(crm: Crm, lean: bool = False) -> DataFrame:
    """Return one row per thread with its first comment, first contact, first and last close, and last comment.

    If `lean` is set, the last comment's columns are null for most tasks other than a deal's latest.
    """
    comment_id = col("comment_id")
    comments = _with_latest_candidate_flag(crm.comments, crm) if lean else crm.comments
    candidate_id = when(col(_IS_LATEST_CANDIDATE), comment_id) if lean else comment_id
    contact_id = when(is_contact(), comment_id)
    close_id = when(is_closing(), comment_id)
    return (
        comments.filter(isnotnull("deal_id"))
        .groupBy(*THREAD_KEY)
        .agg(
            count("*").alias("n_comments"),
            F.min(comment_id).alias("first_comment_id"),
            min_by("comment_created_at", comment_id).alias("first_comment_at"),
            F.min(contact_id).alias("contact_comment_id"),
            min_by("comment_created_at", contact_id).alias("contacted_at"),
            count(close_id).alias("n_closing"),
            F.min(close_id).alias("close_comment_id"),
            min_by("comment_created_at", close_id).alias("closed_at"),
            min_by(has_comment_status(WIN), close_id).alias("won_first"),
            max_by(has_comment_status(WIN), close_id).alias("won_last"),
            F.max(comment_id).alias("last_comment_id"),
            *(
                max_by(name, candidate_id).alias(name)
                for name in _LATEST_COMMENT_COLUMNS
            ),
        )
    )


def aggregate_deal_histories(crm: Crm, lean: bool = False) -> DataFrame:
    """Return one row per deal id that has any history, with its milestones, last task and last comment.

    Each column is a separate aggregate, so Spark can prune those the caller doesn't select. For callers that select
    every column, `lean` returns the same rows but shuffles less data for earlier tasks, at the cost of an extra scan
    of the task ids.
    """
    deal_task_id = col("deal_task_id")
    history = (
        get_tasks_with_deal_id(crm)
        .withColumn("_is_task", lit(True))
        .join(aggregate_threads(crm, lean), list(THREAD_KEY), "full")
        .filter(col("_is_task") | deal_task_id.isNull())
        .withColumn("first_activity_at", activity_time("first_comment_at"))
        .withColumnRenamed("last_comment_id", "comment_id")
    )

    # The deal-level thread ranks after all tasks in both sort directions, and counts only if the deal has no tasks.
    asc_key = coalesce(deal_task_id, lit(MAX_ID_SENTINEL))
    desc_key = coalesce(deal_task_id, lit(-MAX_ID_SENTINEL))
    has_no_tasks = count(deal_task_id) == 0
    history = _with_latest_candidate_flag(history, crm) if lean else history
    candidate_key = when(col(_IS_LATEST_CANDIDATE), desc_key) if lean else desc_key

    def sum_over_history(name: str) -> Column:
        return (
            when(has_no_tasks, F.sum(name))
            .otherwise(F.sum(when(deal_task_id.isNotNull(), col(name))))
            .alias(name)
        )

    def first_task_with(milestone: str) -> Column:
        return F.min(when(isnotnull(milestone), deal_task_id))

    def value_at_milestone(milestone: str, name: str, last: bool = False) -> Column:
        agg_func, sort_key = (max_by, desc_key) if last else (min_by, asc_key)
        is_reached = has_no_tasks | first_task_with(milestone).isNotNull()
        return when(is_reached, agg_func(name, when(isnotnull(milestone), sort_key)))

    contact_col = "contact_comment_id"
    close_col = "close_comment_id"
    return history.groupBy("deal_id").agg(
        count(deal_task_id).alias("n_tasks"),
        sum_over_history("n_comments"),
        sum_over_history("n_closing"),
        min_by("first_activity_at", asc_key).alias("first_activity_at"),
        first_task_with(contact_col).alias("contact_task_id"),
        value_at_milestone(contact_col, contact_col).alias(contact_col),
        value_at_milestone(contact_col, "contacted_at").alias("contacted_at"),
        first_task_with(close_col).alias("close_task_id"),
        value_at_milestone(close_col, close_col).alias(close_col),
        value_at_milestone(close_col, "closed_at").alias("closed_at"),
        outcome_status(value_at_milestone(close_col, "won_first")).alias("outcome"),
        outcome_status(value_at_milestone(close_col, "won_last", last=True)).alias(
            "last_outcome"
        ),
        F.max(deal_task_id).alias("deal_task_id"),
        *(
            max_by(name, candidate_key).alias(name)
            for name in (*_LATEST_TASK_COLUMNS, "comment_id", *_LATEST_COMMENT_COLUMNS)
        ),
    )


def with_history(deals: DataFrame, crm: Crm) -> DataFrame:
    """Add the deal history and response times in hours. Each input row must have a deal."""
    return with_deal_durations(
        deals.join(aggregate_deal_histories(crm), "deal_id", "left")
    )


def with_deal_durations(deals: DataFrame) -> DataFrame:
    """Add the hours from each deal's creation to its first activity, first contact and close."""
    milestones = zip(
        DEAL_DURATION_COLUMNS, ("first_activity_at", "contacted_at", "closed_at")
    )
    return deals.withColumns(
        {
            name: hours_between("deal_created_at", end_col)
            for name, end_col in milestones
        }
    )


def build_reported_deals(crm: Crm) -> DataFrame:
    """Return every deal whose lead exists, with its lead, history and response times."""
    return with_history(join_leads_with_deals(crm, "inner"), crm)


def deal_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's hours to first activity, first contact and close, with the contact and close comment ids."""
    deals = build_reported_deals(read_crm(spark, source_dir))
    return deals.select(
        "deal_id",
        "contact_comment_id",
        "close_comment_id",
        "outcome",
        *DEAL_DURATION_COLUMNS,
    )


def _with_latest_candidate_flag(df: DataFrame, crm: Crm) -> DataFrame:
    """Add `_IS_LATEST_CANDIDATE`, true for rows of a deal's latest task or without a task. False positives can occur."""
    latest_task_ids = (
        get_tasks_with_deal_id(crm)
        .groupBy("deal_id")
        .agg(F.max("deal_task_id"))
        .drop("deal_id")
    )
    flagged = with_bloom_filter_flag(
        df, "deal_task_id", latest_task_ids, _IS_LATEST_CANDIDATE
    )
    return flagged.withColumn(
        _IS_LATEST_CANDIDATE, col(_IS_LATEST_CANDIDATE) | isnull("deal_task_id")
    )
