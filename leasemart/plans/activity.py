"""Join deals to their tasks and comments, and compute task durations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from leasemart.functions.statuses import (
    activity_time,
    is_closing,
    is_contact,
    is_handed_off,
)
from leasemart.functions.times import hours_between
from leasemart.operators.hot_keys import (
    ROW_COUNT_COLUMN,
    hot_keys_from_counts,
    hot_keys,
    salted_join,
)
from leasemart.operators.joins import join_on
from leasemart.operators.ordered import with_running_columns, lead_struct, sum_before
from leasemart.operators.sizing import broadcast_if_small
from leasemart.plans.deals import (
    MAX_ID_SENTINEL,
    DEAL_KEY,
    THREAD_KEY,
    left_join_on_deal,
    get_latest_tasks,
    join_leads_with_deals,
    get_tasks_with_deal_id,
)
from leasemart.sources.crm import Crm, read_crm
from leasemart.storage.scratch import materialize

TASK_KEY = (*DEAL_KEY, "deal_task_id")
ROW_KEY = (*TASK_KEY, "comment_id")
TASK_DURATION_COLUMNS = (
    "time_close_deal_task",
    "time_first_contacted",
    "time_first_activity",
    "time_doing_task",
)


def with_tasks(deals: DataFrame, tasks: DataFrame) -> DataFrame:
    """Left join lead-deal rows to their tasks. Rows without a task appear once."""
    return salted_join(
        deals, tasks, "deal_id", "left", child_id="deal_task_id", parent_id="lead_id"
    )


def with_comments(
    tasks: DataFrame, comments: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Left join lead-deal-task rows to the comments in their thread. Rows without a comment appear once."""
    id_columns = {"child_id": "comment_id", "parent_id": "lead_id"}
    return salted_join(
        tasks,
        comments,
        "deal_id",
        "left",
        null_safe=["deal_task_id"],
        hot=hot,
        **id_columns,
    )


def build_task_rows(crm: Crm) -> DataFrame:
    """Return one row per lead, deal and task."""
    return with_tasks(join_leads_with_deals(crm), crm.tasks)


def build_activity_rows(crm: Crm) -> DataFrame:
    """Return one row per lead, deal, task and comment."""
    return with_comments(build_task_rows(crm), crm.comments)


def compute_thread_stats(crm: Crm) -> DataFrame:
    """Return each thread's comment count and the ids of its first, first-contact and last comments."""
    first_id = col("first_comment_id")
    contact_id = col("contact_comment_id")
    last_id = col("last_comment_id")
    thread_stats = (
        _get_comments_with_thread_key(crm)
        .groupBy("deal_id", "thread")
        .agg(
            count("*").alias(ROW_COUNT_COLUMN),
            F.min("comment_id").alias("first_comment_id"),
            F.min(when(is_contact(), col("comment_id"))).alias("contact_comment_id"),
            F.max("comment_id").alias("last_comment_id"),
        )
    )
    # This always-true filter references every aggregate to block column pruning, so all consumers share one aggregation.
    return thread_stats.filter(
        (col(ROW_COUNT_COLUMN) > 0) & (coalesce(contact_id, first_id) <= last_id)
    )


def with_thread_stats(tasks: DataFrame, thread_stats: DataFrame) -> DataFrame:
    """Left join each task to its thread's statistics."""
    return tasks.join(
        thread_stats.withColumnRenamed("thread", "deal_task_id"),
        list(THREAD_KEY),
        "left",
    )


def find_hot_threads(thread_stats: DataFrame, crm: Crm) -> DataFrame:
    """Return the threads with too many comments for one Spark task, based on the counts in `thread_stats`."""
    return hot_keys_from_counts(
        thread_stats.withColumn("deal_task_id", nullif("thread", lit(MAX_ID_SENTINEL))),
        crm.comments,
    )


def with_task_durations(df: DataFrame, ends_its_step: Column) -> DataFrame:
    """Add `TASK_DURATION_COLUMNS` to task-comment rows that include thread statistics.

    Each duration is set only on the row of the event that ends it. If a handed-off task is the deal's last task in
    its workflow step, it is timed up to the hand-off, and that duration is set on its last row.
    """
    is_first_row = equal_null("comment_id", "first_comment_id")
    is_last_row = equal_null("comment_id", "last_comment_id")
    commented_at = col("comment_created_at")
    closed_at = when(is_closing(), commented_at)
    ends_in_hand_off = is_last_row & ends_its_step & is_handed_off()
    end_times = {
        "time_close_deal_task": closed_at,
        "time_first_contacted": when(
            col("comment_id") == col("contact_comment_id"), commented_at
        ),
        "time_first_activity": when(is_first_row, activity_time("comment_created_at")),
        "time_doing_task": when(ends_in_hand_off, col("task_updated_at")).otherwise(
            closed_at
        ),
    }
    return df.withColumns(
        {
            name: hours_between("task_created_at", end_time)
            for name, end_time in end_times.items()
        }
    )


def build_activity_with_durations(crm: Crm) -> DataFrame:
    """Return one row per task and comment, with `TASK_DURATION_COLUMNS`, for deals that have a matching lead."""
    last_task_per_step = (
        crm.tasks.groupBy("deal_id", "task_id")
        .agg(F.max("deal_task_id").alias("deal_task_id"))
        .select(*THREAD_KEY, lit(True).alias("ends_its_step"))
    )
    tasks = salted_join(
        join_leads_with_deals(crm, "inner"),
        crm.tasks,
        "deal_id",
        child_id="deal_task_id",
    )
    thread_stats = compute_thread_stats(crm)
    tasks_with_stats = with_thread_stats(
        tasks.join(last_task_per_step, list(THREAD_KEY), "left"), thread_stats
    )
    return with_task_durations(
        with_comments(
            tasks_with_stats, crm.comments, find_hot_threads(thread_stats, crm)
        ),
        isnotnull("ends_its_step"),
    )


def task_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the durations in hours for every task, including the earlier tasks that the staff mart drops."""
    return build_activity_with_durations(read_crm(spark, source_dir)).select(
        *THREAD_KEY, "comment_id", "task_id", *TASK_DURATION_COLUMNS
    )


def deal_activity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's full task and comment history with sequence numbers; the marts show only the latest state.

    `seq_no` is the row count of the deal's earlier tasks plus the row's position within its own thread.
    """
    crm = read_crm(spark, source_dir)
    thread_counts = materialize(
        _get_comments_with_thread_key(crm)
        .groupBy("deal_id", "thread")
        .agg(count("*").alias(ROW_COUNT_COLUMN))
    )
    hot_threads = find_hot_threads(thread_counts, crm)
    tasks = with_running_columns(
        with_thread_stats(get_tasks_with_deal_id(crm), thread_counts),
        ["deal_id"],
        "deal_task_id",
        hot_keys(get_tasks_with_deal_id(crm), ["deal_id"]),
        rows_of_earlier_tasks=sum_before(coalesce(ROW_COUNT_COLUMN, lit(1))),
        next_task=lead_struct("deal_task_id"),
    )
    comments = with_running_columns(
        _get_comments_with_thread_key(crm),
        ["deal_id", "thread"],
        "comment_id",
        hot_threads,
        earlier_comments=sum_before(lit(1)),
        next_comment=lead_struct("comment_id"),
    )
    return with_comments(
        with_tasks(join_leads_with_deals(crm), tasks), comments, hot_threads
    ).select(
        *DEAL_KEY,
        (
            zeroifnull("rows_of_earlier_tasks") + zeroifnull("earlier_comments") + 1
        ).alias("seq_no"),
        "deal_task_id",
        "task_id",
        "task_status",
        "comment_id",
        "user_id",
        "comment_status",
        "comment_created_at",
        (isnull("next_task") & isnull("next_comment")).alias("is_current"),
    )


def recent_task_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each deal's latest task, and every task whose workflow step is the current step of any deal."""
    crm = read_crm(spark, source_dir)
    latest_tasks = get_latest_tasks(crm).select(
        "deal_id",
        col("deal_task_id").alias("latest_task"),
        col("task_id").alias("current_step"),
    )
    deals = left_join_on_deal(join_leads_with_deals(crm), latest_tasks)
    steps = deals.select(
        col("current_step").alias("task_id"), lit(True).alias("is_current")
    )
    current_steps = broadcast_if_small(materialize(steps.distinct()))
    return join_on(
        with_tasks(deals, crm.tasks), current_steps, how="left", null_safe=["task_id"]
    ).select(
        *DEAL_KEY,
        "deal_task_id",
        "task_id",
        equal_null("deal_task_id", "latest_task").alias("is_latest_task"),
        isnotnull("is_current").alias("is_recent_task_on_deal"),
    )


def _get_comments_with_thread_key(crm: Crm) -> DataFrame:
    """Return the comments that have a `deal_id`, adding `thread`: the `deal_task_id`, or a sentinel if that is null."""
    thread_key = coalesce("deal_task_id", lit(MAX_ID_SENTINEL))
    return crm.comments.filter(isnotnull("deal_id")).withColumn("thread", thread_key)
