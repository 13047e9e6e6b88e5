"""Audits for leads and deals that the dashboards would miscount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, equal_null, isnotnull, when

from leasemart.functions.statuses import LOSE, WIN
from leasemart.operators.copies import find_duplicate_rows
from leasemart.plans.deals import build_reported_deals
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import ScratchFolder


def deal_outcome_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find closed deals whose first outcome, used for timing, differs from their last outcome or lead mart status."""
    is_consistent = equal_null("first_outcome", "last_outcome") & equal_null(
        "first_outcome", "shown_status"
    )
    return (
        build_reported_deals(read_crm(spark, source_dir))
        .withColumnsRenamed(
            {"outcome": "first_outcome", "comment_status": "shown_status"}
        )
        .filter(isnotnull("first_outcome") & ~is_consistent)
        .select("deal_id", "n_closing", "first_outcome", "last_outcome", "shown_status")
    )


def deal_state_conflicts(
    spark: SparkSession, source_dir: str, won_state: int = 5, lost_state: int = 6
) -> DataFrame:
    """Find deals whose state conflicts with their last closing comment, making state and outcome charts disagree."""
    state = col("state")
    return (
        build_reported_deals(read_crm(spark, source_dir))
        .withColumn(
            "outcome_by_state",
            when(state == won_state, WIN).when(state == lost_state, LOSE),
        )
        .filter(~equal_null("outcome_by_state", "last_outcome"))
        .select(
            "deal_id",
            "group_id",
            "state",
            "outcome_by_state",
            col("last_outcome").alias("outcome_by_comment"),
        )
    )


def resubmitted_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate leads resubmitted under a new id, which inflate lead counts, and count the deals on each."""
    crm = read_crm(spark, source_dir)
    duplicates = find_duplicate_rows(
        crm.table("leads").drop("updated_at"),
        ["source"],
        ScratchFolder.until_exit(spark),
    )
    deal_counts = crm.deals.groupBy("lead_id").agg(count("*").alias("n_deals"))
    return (
        duplicates.withColumnRenamed("id", "lead_id")
        .join(deal_counts, "lead_id", "left")
        .fillna({"n_deals": 0})
    )
