"""Reports on deals: response times, effort and wins by location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    max_by,
    row_number,
    zeroifnull,
)

from leasemart.functions.statuses import WIN, is_closing
from leasemart.functions.times import to_calendar_date, month_start
from leasemart.operators.components import find_component_roots
from leasemart.operators.hot_keys import salted_join
from leasemart.operators.percentiles import exact_percentiles
from leasemart.plans.deals import (
    join_leads_with_deals,
    build_reported_deals,
    with_history,
)
from leasemart.plans.locations import with_reported_area
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import ScratchFolder

DEFAULT_REPORT_DATE = date(2025, 1, 1)
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def tasks_per_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each deal's tasks in any status. Deals without tasks get 0."""
    crm = read_crm(spark, source_dir)
    task_counts = crm.deals.join(
        crm.tasks.groupBy("deal_id").count(), "deal_id", "left"
    )
    return task_counts.select("deal_id", zeroifnull("count").alias("n_tasks"))


def deal_effort_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a histogram of task counts for won, lost and open deals, with the cumulative share within each outcome."""
    crm = read_crm(spark, source_dir)
    outcome_window = Window.partitionBy("outcome")
    cumulative_deals = F.sum("n_deals").over(outcome_window.orderBy("n_tasks"))
    return (
        with_history(crm.deals, crm)
        .fillna({"outcome": "open", "n_tasks": 0})
        .groupBy("outcome", "n_tasks")
        .agg(count("*").alias("n_deals"))
        .withColumn(
            "cumulative_share", cumulative_deals / F.sum("n_deals").over(outcome_window)
        )
    )


def contact_time_gauge(
    spark: SparkSession, source_dir: str, target_hours: float = 24
) -> DataFrame:
    """Return the share of deals first contacted within `target_hours`, per owning team and month."""
    crm = read_crm(spark, source_dir)
    hours_to_contact = col("first_contacted_time_used")
    return (
        with_history(crm.deals.dropna(subset="deal_created_at"), crm)
        .groupBy("group_id", month_start("deal_created_at").alias("deal_month"))
        .agg(
            count("*").alias("n_deals"),
            count_if(hours_to_contact <= target_hours).alias("n_on_time"),
            count_if(hours_to_contact > target_hours).alias("n_late"),
            count_if(hours_to_contact.isNull()).alias("n_unknown"),
        )
        .withColumn("on_time_share", col("n_on_time") / col("n_deals"))
    )


def response_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact percentiles of the hours to first contact and to close, per lead source."""
    durations = (
        build_reported_deals(read_crm(spark, source_dir))
        .withColumnsRenamed(
            {"first_contacted_time_used": "first_contact", "deal_time_used": "close"}
        )
        .unpivot("source", ["first_contact", "close"], "metric", "hours")
    )
    return exact_percentiles(durations, ["source", "metric"], "hours", PERCENTILES)


def top_malls_by_region(
    spark: SparkSession, source_dir: str, n_malls: int = 5
) -> DataFrame:
    """Return each region's top malls by deals won. Each deal is attributed to the mall shown in the lead mart."""
    crm = read_crm(spark, source_dir)
    rank_window = Window.partitionBy("mall_region").orderBy(
        desc("n_won"), desc("n_deals"), "mall_id"
    )
    deals_with_mall = with_reported_area(
        join_leads_with_deals(crm, "inner"), crm
    ).dropna(subset="mall_id")
    return (
        with_history(deals_with_mall, crm)
        .groupBy("mall_id")
        .agg(
            count("*").alias("n_deals"), count_if(col("outcome") == WIN).alias("n_won")
        )
        .join(crm.malls, "mall_id")
        .withColumn("mall_rank", row_number().over(rank_window))
        .filter(col("mall_rank") <= n_malls)
        .select(
            col("mall_region").alias("region"),
            "mall_rank",
            "mall_id",
            "mall_name",
            "n_deals",
            "n_won",
        )
    )


def stale_deals(
    spark: SparkSession,
    source_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    max_idle_days: int = 30,
) -> DataFrame:
    """Return open deals with no activity for more than `max_idle_days`, with their assigned group.

    Unlike in the marts, every comment on a deal counts here, regardless of which task it references.
    """
    crm = read_crm(spark, source_dir)
    task_stats = crm.tasks.groupBy("deal_id").agg(
        F.max(greatest("task_created_at", "task_updated_at")).alias("last_task_at"),
        max_by("assigned_group", "deal_task_id").alias("assigned_group"),
    )
    comment_stats = crm.comments.groupBy("deal_id").agg(
        F.max("comment_created_at").alias("last_comment_at"),
        count_if(is_closing()).alias("n_closing"),
    )
    return (
        crm.deals.join(comment_stats, "deal_id", "left")
        .filter(zeroifnull("n_closing") == 0)
        .join(task_stats, "deal_id", "left")
        .withColumn(
            "last_touched_at",
            greatest("deal_created_at", "last_task_at", "last_comment_at"),
        )
        .withColumn(
            "idle_days", datediff(lit(report_date), to_calendar_date("last_touched_at"))
        )
        .filter(col("idle_days") > max_idle_days)
        .select("deal_id", "lead_id", "assigned_group", "last_touched_at", "idle_days")
    )


def linked_deal_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of deals that share areas, so that each opportunity is counted once.

    Each deal in an area is connected only to that area's lowest deal id, so even a large area adds one edge per deal.
    """
    crm = read_crm(spark, source_dir)
    scratch = ScratchFolder.until_exit(spark)
    deals = crm.deals.select("deal_id", "lead_id")
    links = scratch.keep(
        salted_join(
            deals.select("deal_id"),
            crm.area_deals.dropna().distinct(),
            "deal_id",
            child_id="area_id",
        )
    )
    min_deal_per_area = links.groupBy("area_id").agg(F.min("deal_id").alias("anchor"))
    edges = salted_join(min_deal_per_area, links, "area_id", child_id="deal_id").select(
        "deal_id", "anchor"
    )

    roots = find_component_roots(edges, scratch).withColumnRenamed("node", "deal_id")
    members = scratch.keep(
        deals.join(roots, "deal_id", "left").select(
            *deals.columns, coalesce("root", "deal_id").alias("cluster_id")
        )
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), count_distinct("lead_id").alias("n_leads")
    )
    members_with_stats = salted_join(
        cluster_stats, members, "cluster_id", child_id="deal_id"
    )
    return members_with_stats.select("deal_id", "cluster_id", "cluster_size", "n_leads")
