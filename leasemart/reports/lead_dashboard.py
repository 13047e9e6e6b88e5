"""Metrics for the lead mart dashboard.

Each report is available as a transformation of a mart DataFrame, for use on a persisted mart, and as a query that
first builds the mart from an extract. In the latter case, Spark prunes the mart columns that the metrics don't need.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from leasemart.functions.times import month_start
from leasemart.operators.key_sets import KeySet
from leasemart.plans.lead_insight import build_lead_insight, lead_insight
from leasemart.reports.filters import Filters, Span, apply_filters, require_columns
from leasemart.sources.crm import Crm, read_crm
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import publish_table

LARGE_STORE_LEADS_OF_2024: Filters = {
    "lead_created_at": Span(datetime(2024, 1, 1), datetime(2025, 1, 1)),
    "store_format": ("Hypermarket", "Supermarket"),
}

# Dashboard filter columns. Lead-level columns are constant within a lead; deal-level columns vary by deal.
LEAD_FILTER_COLUMNS = (
    "lead_sender",
    "category",
    "store_format",
    "source",
    "brand_type",
    "rent_type",
    "size_range",
)
DEAL_FILTER_COLUMNS = (
    "mall_name",
    "mall_region",
    "province",
    "task_status",
    "comment_status",
)

# Maps each cube dimension to its bit in the `rolled_up` bitmask.
CUBE_DIMENSIONS = {"source": 8, "store_format": 4, "mall_region": 2, "lead_month": 1}

AVERAGES = {
    "avg_first_activity": "time_first_activity",
    "avg_first_contact": "first_contacted_time_used",
    "avg_close": "deal_time_used",
}


def summarize_leads(
    mart: DataFrame, filters: Filters, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate lead counts, deal counts and average response hours by the given dimensions."""
    require_columns(mart, dimensions)
    return (
        apply_filters(mart, filters)
        .groupBy(*dimensions)
        .agg(
            count_distinct("lead_id").alias("n_leads"),
            count_distinct("deal_id").alias("n_deals"),
            *(
                avg(col(hours_col).cast("double")).alias(name)
                for name, hours_col in AVERAGES.items()
            ),
        )
    )


def count_filter_values(mart: DataFrame) -> DataFrame:
    """Count rows and distinct leads for each value of each filter column.

    The lead-level filters share a single distinct count, because each lead has exactly one combination of their values.
    """
    filter_cols = (*LEAD_FILTER_COLUMNS, *DEAL_FILTER_COLUMNS)
    value_structs = [
        when(
            grouping(name) == 0,
            struct(lit(name).alias("dimension"), col(name).alias("value")),
        )
        for name in filter_cols
    ]
    return (
        mart.groupingSets(
            [LEAD_FILTER_COLUMNS, *([name] for name in DEAL_FILTER_COLUMNS)],
            *filter_cols,
        )
        .agg(
            array_compact(array(*value_structs)).alias("choices"),
            count("*").alias("n_rows"),
            count_distinct("lead_id").alias("n_leads"),
        )
        .select(inline("choices"), "n_rows", "n_leads")
        .groupBy("dimension", "value")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_leads").alias("n_leads"))
    )


def build_lead_cube(mart: DataFrame) -> DataFrame:
    """Aggregate lead, deal and close metrics for every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is a bitmask of the dimensions aggregated away. Only the region can vary within a lead, so distinct
    leads are counted just twice, with and without the region. All sixteen grouping sets are sums of those counts.
    """
    lead_dims = [name for name in CUBE_DIMENSIONS if name != "mall_region"]
    pre_aggregated = (
        mart.withColumn("lead_month", month_start("lead_created_at"))
        .groupingSets([list(CUBE_DIMENSIONS), lead_dims], *CUBE_DIMENSIONS)
        .agg(
            grouping_id().alias("region_bit"),
            count_distinct("lead_id").alias("n_leads"),
            count("deal_id").alias("n_deals"),
            count("deal_time_used").alias("n_closed"),
            F.sum(col("deal_time_used").cast("double")).alias("hours_to_close"),
        )
    )
    rollup_mask = sum(
        (grouping(name) * CUBE_DIMENSIONS[name] for name in lead_dims),
        col("region_bit"),
    )
    subsets = [
        subset
        for size in range(len(lead_dims) + 1)
        for subset in combinations(lead_dims, size)
    ]
    grouping_sets = [["region_bit", "mall_region", *subset] for subset in subsets]
    cube = pre_aggregated.groupingSets(
        grouping_sets, "region_bit", *CUBE_DIMENSIONS
    ).agg(
        rollup_mask.cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in ("n_leads", "n_deals", "n_closed")),
        try_divide(F.sum("hours_to_close"), F.sum("n_closed")).alias("avg_close"),
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "n_leads", "n_deals", "n_closed", "avg_close"
    )


def lead_dashboard_summary(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = LARGE_STORE_LEADS_OF_2024,
    dimensions: Sequence[str] = ("mall_region", "source", "lead_sender"),
) -> DataFrame:
    """Summarize leads for a dashboard chart. Defaults to 2024 large-store leads by region, source and sender."""
    return summarize_leads(
        build_lead_insight(_push_down_filters(read_crm(spark, source_dir), filters)),
        filters,
        dimensions,
    )


def dashboard_filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the available values of each lead dashboard filter, with row and lead counts."""
    return count_filter_values(lead_insight(spark, source_dir))


def lead_dashboard_cube(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the lead dashboard metrics for every combination of its main filters."""
    return publish_table(
        "lead_dashboard_cube",
        build_lead_cube(lead_insight(spark, source_dir)),
        output_dir,
    )


def _push_down_filters(crm: Crm, filters: Filters) -> Crm:
    """Push lead filters down to the CRM, also pruning tasks and comments if the matching deal IDs can be broadcast.

    The mart changes the case of some labels, which would block predicate pushdown, so the scan is filtered on both the
    given and the lowercase values.
    """
    lead_filters = {
        name: condition
        for name, condition in filters.items()
        if name == "lead_created_at"
    }
    for name in set(LEAD_FILTER_COLUMNS) & set(filters) & set(crm.leads.columns):
        labels = (
            [filters[name]]
            if isinstance(filters[name], (str, Span))
            else list(filters[name])
        )
        if all(isinstance(label, str) for label in labels):
            lead_filters[name] = [*labels, *map(str.lower, labels)]
    if not lead_filters:
        return crm

    leads = apply_filters(crm.leads, lead_filters)
    pruned = {"leads": leads.toDF(*crm.table("leads").columns)}
    deal_ids = crm.deals.join(leads, "lead_id", "left_semi").select("deal_id")
    deal_keys = KeySet(deal_ids, ScratchFolder.until_exit(leads.sparkSession))
    if deal_keys.ascending is not None:
        pruned |= {
            table: deal_keys.restrict(crm.table(table), "deal_id")
            for table in ("deal_tasks", "deal_comments")
        }
    return crm.replacing(pruned)
