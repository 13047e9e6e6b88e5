"""Metrics for the staff mart dashboard. In this mart, joins to malls and group members fan out comment rows.

Each report is available as a transformation of a mart DataFrame, for use on a persisted mart, and as a query that
first builds the mart from an extract.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    try_divide,
    when,
)

from leasemart.functions.statuses import LOSE, WIN, is_unclaimed
from leasemart.plans.user_performance import user_performance
from leasemart.reports.filters import Filters, apply_filters, require_columns

DRILL_DOWN_LEVELS = ("region", "area_code", "group_name")

AVERAGES = {
    "avg_first_activity": "time_first_activity",
    "avg_first_contact": "time_first_contacted",
    "avg_close": "time_close_deal_task",
    "avg_doing": "time_doing_task",
}


def summarize_staff(
    mart: DataFrame, filters: Filters, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate deal counts per state and outcome, and average hours, by `dimensions`, counting each comment once."""
    require_columns(mart, dimensions)
    totals = _aggregate_totals(apply_filters(mart, filters), dimensions)
    return totals.select(
        *dimensions,
        "n_deals",
        "n_unclaimed",
        "n_won",
        "n_lost",
        *map(_average, AVERAGES),
    )


def compute_staff_scores(mart: DataFrame) -> DataFrame:
    """Compute the summary metrics for each responsible user."""
    renamed = mart.withColumnsRenamed(
        {"deal_comment_user_id": "user_id", "user_comment_first_last": "full_name"}
    )
    return summarize_staff(
        renamed.dropna(subset="user_id"), {}, ["user_id", "full_name"]
    )


def build_drill_down(mart: DataFrame) -> DataFrame:
    """Roll up deal counts and average hours by company (level 0), region, area and team (level 3).

    A group with several malls has the same deals in each mall's location. To avoid double counting, the mart is
    aggregated once by location and group, and each level counts a group only once.
    """
    location_totals = _aggregate_totals(
        mart.dropna(subset="deal_id"), ["assigned_group", *DRILL_DOWN_LEVELS]
    )
    metric_cols = location_totals.drop("assigned_group", *DRILL_DOWN_LEVELS).columns
    grouping_sets = [
        ["assigned_group", *DRILL_DOWN_LEVELS[:depth]]
        for depth in range(len(DRILL_DOWN_LEVELS) + 1)
    ]
    level = sum(1 - grouping(name) for name in DRILL_DOWN_LEVELS)
    averages = map(_average, ["avg_first_activity", "avg_doing"])
    return (
        location_totals.groupingSets(
            grouping_sets, "assigned_group", *DRILL_DOWN_LEVELS
        )
        .agg(level.alias("level"), *(F.max(name).alias(name) for name in metric_cols))
        .groupBy("level", *DRILL_DOWN_LEVELS)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .select("level", *DRILL_DOWN_LEVELS, "n_deals", "n_unclaimed", *averages)
    )


def dashboard_summary(
    spark: SparkSession,
    source_dir: str,
    filters: Filters | None = None,
    dimensions: Sequence[str] = ("region", "task_status"),
) -> DataFrame:
    """Summarize the staff mart for a dashboard chart. Defaults to all deals by region and current task status."""
    return summarize_staff(
        user_performance(spark, source_dir), filters or {}, dimensions
    )


def staff_dashboard_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute per-employee metrics from the staff mart: deals, unclaimed work, outcomes and response hours."""
    return compute_staff_scores(user_performance(spark, source_dir))


def region_dashboard_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the staff mart by company, region, area and team, without double counting fanned-out rows."""
    return build_drill_down(user_performance(spark, source_dir))


def _aggregate_totals(mart: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate deal counts and duration sums and counts in stages: by comment, by deal, then by `dimensions`.

    Only comments with a duration need their own grouping key, so a deal's other comments are combined by partial
    aggregation before the first shuffle.
    """
    flags = {
        "n_unclaimed": is_unclaimed(),
        "n_won": col("status") == WIN,
        "n_lost": col("status") == LOSE,
    }
    comment_key = when(coalesce(*AVERAGES.values()).isNotNull(), col("deal_comment_id"))
    per_comment = mart.groupBy(
        *dimensions, col("deal_id").alias("_deal"), comment_key.alias("_comment")
    ).agg(
        *(bool_or(flag).alias(name) for name, flag in flags.items()),
        *(
            F.max(col(hours_col).cast("double")).alias(name)
            for name, hours_col in AVERAGES.items()
        ),
    )
    per_deal = per_comment.groupBy(*dimensions, "_deal").agg(
        *(bool_or(name).alias(name) for name in flags),
        *(F.sum(name).alias(f"_sum_{name}") for name in AVERAGES),
        *(count(name).alias(f"_n_{name}") for name in AVERAGES),
    )
    return per_deal.groupBy(*dimensions).agg(
        count("_deal").alias("n_deals"),
        *(count_if(name).alias(name) for name in flags),
        *(
            F.sum(f"_{stat}_{name}").alias(f"_{stat}_{name}")
            for name in AVERAGES
            for stat in ("sum", "n")
        ),
    )


def _average(name: str) -> Column:
    return try_divide(f"_sum_{name}", f"_n_{name}").alias(name)
