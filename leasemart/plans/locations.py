"""Locations where leads want to rent: their areas, with the linked deals and malls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, zeroifnull

from leasemart.functions.labels import merged_province
from leasemart.operators.hot_keys import salted_join
from leasemart.operators.picks import last_per_key
from leasemart.operators.sizing import broadcast_if_small
from leasemart.plans.deals import DEAL_KEY, join_leads_with_deals
from leasemart.sources.crm import Crm, read_crm


def join_areas_with_deal_links(crm: Crm) -> DataFrame:
    """Return one row per area and linked deal. An unlinked area has a null `deal_id`, like a lead without a deal."""
    return salted_join(
        crm.areas, crm.area_deals.distinct(), "area_id", "left", child_id="deal_id"
    )


def with_malls(df: DataFrame, crm: Crm) -> DataFrame:
    """Add the mall columns and the merged `province` to a DataFrame with area columns."""
    # Mall ids are already unique, but deduplicating lets Spark eliminate the join when no mall column is used.
    malls = broadcast_if_small(
        crm.malls.drop("code", "area_code").dropDuplicates(["mall_id"])
    )
    return df.join(malls, "mall_id", "left").withColumn(
        "province", merged_province("area_province", "mall_province")
    )


def with_reported_area(lead_deals: DataFrame, crm: Crm) -> DataFrame:
    """Add the reported area to each lead-deal row: the area with the highest id for that lead and deal.

    Encoding the nullable `deal_id` as non-null join keys lets the join reuse the aggregate's partitioning, and lets
    Spark eliminate the join when the caller selects no area column.
    """
    deal_keys = {"_is_dealless": isnull("deal_id"), "_deal": zeroifnull("deal_id")}
    reported_areas = last_per_key(
        join_areas_with_deal_links(crm).withColumns(deal_keys).drop("deal_id"),
        ["lead_id", *deal_keys],
        "area_id",
    )
    return (
        lead_deals.withColumns(deal_keys)
        .join(reported_areas, ["lead_id", *deal_keys], "left")
        .drop(*deal_keys)
    )


def deal_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all areas of each lead and deal with their malls; `is_reported` flags the one used in the lead mart."""
    crm = read_crm(spark, source_dir)
    deals = with_reported_area(join_leads_with_deals(crm), crm).select(
        *DEAL_KEY, col("area_id").alias("reported_id")
    )
    areas = salted_join(
        deals,
        join_areas_with_deal_links(crm),
        "lead_id",
        "left",
        child_id="area_id",
        null_safe=["deal_id"],
    )
    return with_malls(areas, crm).select(
        *DEAL_KEY,
        "area_id",
        "type",
        "mall_id",
        "area_province",
        "mall_name",
        "mall_province",
        "mall_region",
        "province",
        equal_null("area_id", "reported_id").alias("is_reported"),
    )
