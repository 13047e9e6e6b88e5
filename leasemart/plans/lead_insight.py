"""The lead mart: each lead's source and its deals' times to first activity, first contact and close."""

from pyspark.sql import DataFrame, SparkSession

from leasemart.functions.labels import display_labels, sender_type
from leasemart.functions.times import weekday_name_from_time
from leasemart.operators.numbering import partition_by_range
from leasemart.plans.deals import (
    DEAL_KEY,
    left_join_on_deal,
    aggregate_deal_histories,
    join_leads_with_deals,
    with_deal_durations,
)
from leasemart.plans.locations import with_malls, with_reported_area
from leasemart.schemas import LEAD_INSIGHT_SCHEMA
from leasemart.sources.crm import Crm, read_crm

# Columns of the stored table that are populated only by file uploads.
UPLOAD_ONLY_COLUMNS = (
    "bin_size_range",
    "is_expired",
    "deal_status_label",
    "contacted_time_used",
)

LEAD_INSIGHT_COLUMNS = tuple(
    name
    for name in LEAD_INSIGHT_SCHEMA.names
    if name not in ("id", *UPLOAD_ONLY_COLUMNS)
)

# All CRM text columns are converted to display labels, except the comment columns.
RELABELLED_COLUMNS = (
    "category",
    "store_format",
    "source",
    "brand_type",
    "rent_type",
    "size_range",
    "type",
    "area_province",
    "mall_name",
    "mall_province",
    "mall_type",
    "mall_region",
    "mall_district",
    "province",
    "status",
    "task_status",
)


def build_lead_insight(crm: Crm, for_sorting: bool = False) -> DataFrame:
    """Return one row per lead and deal, with one location, the deal's latest activity and its response times.

    Areas, tasks and comments are each aggregated to one row per deal before they are joined, so no join fans out.
    `for_sorting` range-partitions the rows for a downstream sort before mall and label columns widen them, and
    reduces the data shuffled for the deal histories.
    """
    deals_with_area = with_reported_area(join_leads_with_deals(crm), crm)
    enriched = with_deal_durations(
        left_join_on_deal(
            deals_with_area, aggregate_deal_histories(crm, lean=for_sorting)
        )
    )
    if for_sorting:
        enriched = partition_by_range(enriched, DEAL_KEY)
    return (
        with_malls(enriched, crm)
        .withColumnsRenamed(
            {
                "deal_task_status": "status",
                "task_due_date": "deal_task_due_date",
                "task_updated_at": "deal_task_updated_at",
            }
        )
        .withColumns(
            {
                "lead_sender": sender_type(),
                "lead_created_day_of_week": weekday_name_from_time("lead_created_at"),
                **display_labels(*RELABELLED_COLUMNS),
            }
        )
        .select(*LEAD_INSIGHT_COLUMNS)
    )


def lead_insight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lead mart from an extract: one row per lead and deal. A lead without a deal keeps one row."""
    return build_lead_insight(read_crm(spark, source_dir))
