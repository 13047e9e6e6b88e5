"""Reports on comments, the largest table: sessionization and approximate aggregates from mergeable sketches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    when,
)

from leasemart.functions.times import hours_between, month_start, slot_start
from leasemart.operators.hot_keys import salted_join
from leasemart.reports.deals import PERCENTILES
from leasemart.sources.crm import read_crm

# The quantile sketch's rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 1_000

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%, and is nearly exact for small sets.
HLL_PRECISION = 14


def staff_work_sessions(
    spark: SparkSession, source_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each employee's comments, starting a new session after a gap of more than `gap_minutes`.

    Comments in the same fixed time slot of that length always share a session, so the window runs over slots instead
    of comments. This bounds each window partition by the time span covered, even for the busiest account.
    """
    comments = (
        read_crm(spark, source_dir)
        .comments.dropna(subset=["user_id", "comment_created_at"])
        .withColumn("slot", slot_start("comment_created_at", gap_minutes))
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = col("first_at") <= lag("last_at").over(user_window) + timedelta(
        minutes=gap_minutes
    )
    slots = (
        comments.groupBy("user_id", "slot")
        .agg(
            F.min("comment_created_at").alias("first_at"),
            F.max("comment_created_at").alias("last_at"),
        )
        .withColumn("opens_at", when(is_same_session, None).otherwise(col("first_at")))
        .select(
            "user_id",
            "slot",
            F.max("opens_at").over(user_window).alias("session_start"),
        )
    )
    return (
        salted_join(
            slots, comments, "user_id", child_id="comment_id", null_safe=["slot"]
        )
        .groupBy("user_id", "session_start")
        .agg(
            F.max("comment_created_at").alias("session_end"),
            count("*").alias("n_comments"),
            count_distinct("deal_id").alias("n_deals"),
        )
    )


def approx_comment_delay_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of the hours from a task's creation to its comments, per assigned group and overall."""
    crm = read_crm(spark, source_dir)
    delay = hours_between("task_created_at", "comment_created_at")
    percentile_cols = [
        col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return (
        salted_join(
            crm.tasks,
            crm.comments,
            "deal_id",
            child_id="comment_id",
            null_safe=["deal_task_id"],
        )
        .select(col("assigned_group").alias("group_id"), delay.alias("delay"))
        .dropna(subset="delay")
        .rollup("group_id")
        .agg(
            when(grouping("group_id") == 0, "group").otherwise("all").alias("scope"),
            count("*").alias("n_values"),
            percentile_approx(
                "delay", list(PERCENTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .select("scope", "group_id", "n_values", *percentile_cols)
    )


def approx_active_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct deals commented on per employee and month, with subtotals and a grand total.

    Each comment is added to one HyperLogLog sketch; the totals merge those sketches instead of rescanning the comments.
    """
    scopes = lit(["user_month", "user", "month", "all"])
    return (
        read_crm(spark, source_dir)
        .comments.dropna(subset=["user_id", "deal_id", "comment_created_at"])
        .groupBy("user_id", month_start("comment_created_at").alias("active_month"))
        .agg(
            count("*").alias("n_comments"),
            hll_sketch_agg("deal_id", HLL_PRECISION).alias("deals"),
        )
        .cube("user_id", "active_month")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            F.sum("n_comments").alias("n_comments"),
            hll_sketch_estimate(hll_union_agg("deals")).alias("approx_deals"),
        )
        .select("scope", "user_id", "active_month", "n_comments", "approx_deals")
    )
