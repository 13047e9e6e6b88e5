"""Audits for comments that distort the marts: excluded rows, duplicates, out-of-order rows and hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, isnull, lit, when

from leasemart.functions.times import hours_between
from leasemart.operators.copies import find_duplicate_rows
from leasemart.operators.hot_keys import hot_keys, salted_join
from leasemart.operators.ordered import with_running_columns, max_before
from leasemart.sources.crm import read_crm, read_table
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import open_store, publish_table

UNREPORTED_COMMENTS = "unreported_comments"
CLEANED_COMMENTS = "deal_comments"
DOUBLE_POSTS = "double_posts"

HOTSPOT_COLUMNS = ("deal_id", "deal_task_id", "user_id")


def unreported_comments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the comments that the marts silently exclude, each with the first matching reason."""
    crm = read_crm(spark, source_dir)
    leads = crm.leads.select("lead_id", lit(True).alias("has_lead"))
    deals_with_tasks = crm.tasks.select(
        "deal_id", lit(True).alias("has_tasks")
    ).distinct()
    deals = (
        salted_join(leads, crm.deals, "lead_id", "right", child_id="deal_id")
        .join(deals_with_tasks, "deal_id", "left")
        .select("deal_id", lit(True).alias("has_deal"), "has_lead", "has_tasks")
    )
    tasks = crm.tasks.select(
        "deal_task_id",
        lit(True).alias("has_task"),
        col("deal_id").alias("deal_of_task"),
    )
    with_deal = salted_join(
        deals, crm.comments, "deal_id", "right", child_id="comment_id"
    )
    hot_task_keys = hot_keys(
        crm.comments.dropna(subset="deal_task_id"), ["deal_task_id"]
    )
    with_task = salted_join(
        tasks,
        with_deal,
        "deal_task_id",
        "right",
        child_id="comment_id",
        hot=hot_task_keys,
    )
    reason = (
        when(isnull("has_deal"), "no_deal")
        .when(isnull("has_lead"), "no_lead")
        .when(isnull("deal_task_id"), when(col("has_tasks"), "taskless"))
        .when(isnull("has_task"), "unknown_task")
        .when(~equal_null("deal_of_task", "deal_id"), "foreign_task")
    )
    classified = with_task.select(
        "comment_id",
        "deal_id",
        "deal_task_id",
        col("comment_status").alias("status"),
        reason.alias("reason"),
    )
    return publish_table(
        UNREPORTED_COMMENTS, classified.dropna(subset="reason"), output_dir
    )


def double_posted_comments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated comments and return each removed duplicate with the retained (lowest) id."""
    comments = read_table(spark, source_dir, "deal_comments")
    with ScratchFolder(spark) as scratch, open_store(
        spark, output_dir, "cleaned-comments"
    ).publishing() as draft:
        duplicates = find_duplicate_rows(comments, ["deal_id"], scratch)
        removed = draft.replace(
            DOUBLE_POSTS, duplicates.withColumnRenamed("id", "comment_id")
        )
        draft.replace(
            CLEANED_COMMENTS,
            comments.join(removed, col("id") == col("comment_id"), "left_anti"),
        )
    return removed


def late_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find comments inserted after a newer one on the same deal, where the marts' id order is not chronological."""
    comments = read_table(spark, source_dir, "deal_comments")
    comment_times = comments.select(
        col("id").alias("comment_id"), "deal_id", "created_at"
    ).dropna()
    return (
        with_running_columns(
            comment_times,
            ["deal_id"],
            "comment_id",
            newest_before=max_before("created_at"),
        )
        .filter(col("created_at") < col("newest_before"))
        .withColumn("hours_behind", hours_between("created_at", "newest_before"))
    )


def approx_comment_hotspots(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the deals, tasks and authors that account for at least `min_share` of all comments.

    A frequent-items sketch yields at most 2 / `min_share` candidates per column, with no false negatives. Only those
    candidates are counted, so the comments are scanned twice but never shuffled.
    """
    comments = read_table(spark, source_dir, "deal_comments").select(*HOTSPOT_COLUMNS)
    frequent_items = comments.freqItems(list(HOTSPOT_COLUMNS), min_share / 2).first()
    candidates = [
        when(col(name).isin([key for key in keys if key is not None]), col(name)).alias(
            name
        )
        for name, keys in zip(HOTSPOT_COLUMNS, frequent_items)
    ]
    return (
        comments.select(*candidates)
        .unpivot([], list(HOTSPOT_COLUMNS), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_count"))
        .withColumn("n_total", comments.agg(count("*")).scalar())
        .filter(col("approx_count") / col("n_total") >= min_share)
    )
