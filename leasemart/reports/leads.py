"""Reports on lead intake, demand by location and funnel conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from leasemart.functions.columns import sum_where
from leasemart.functions.labels import sender_type
from leasemart.functions.statuses import WIN
from leasemart.functions.times import (
    WEEKDAYS,
    to_calendar_date,
    hours_between,
    month_start,
    weekday_label,
)
from leasemart.operators.calendar import fill_calendar
from leasemart.operators.picks import first_per_key
from leasemart.plans.deals import with_history
from leasemart.plans.locations import with_malls
from leasemart.sources.crm import Crm, read_crm

HOURS_PER_DAY = 24


def compute_lead_progress(crm: Crm) -> DataFrame:
    """Return each lead with its deal count, the funnel stages any of its deals reached and its earliest win time."""
    is_won = col("outcome") == WIN
    progress = (
        with_history(crm.deals, crm)
        .groupBy("lead_id")
        .agg(
            count("*").alias("n_deals"),
            bool_or(isnotnull("contact_comment_id")).alias("is_contacted"),
            bool_or(isnotnull("outcome")).alias("is_closed"),
            bool_or(is_won).alias("is_won"),
            F.min(when(is_won, col("closed_at"))).alias("won_at"),
        )
    )
    return crm.leads.join(progress, "lead_id", "left")


def count_daily_leads(crm: Crm) -> DataFrame:
    """Count leads by source and creation date."""
    leads = crm.leads.dropna(subset="lead_created_at")
    return leads.groupBy(
        "source", to_calendar_date("lead_created_at").alias("lead_date")
    ).agg(count("*").alias("n_leads"))


def lead_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the leads reaching each funnel stage (deal created, contacted, closed, won) by source and sender."""
    return (
        compute_lead_progress(read_crm(spark, source_dir))
        .groupBy("source", sender_type().alias("lead_sender"))
        .agg(
            count("*").alias("n_leads"),
            count("n_deals").alias("n_with_deal"),
            count_if("is_contacted").alias("n_contacted"),
            count_if("is_closed").alias("n_closed"),
            count_if("is_won").alias("n_won"),
        )
        .withColumn("win_rate", col("n_won") / col("n_leads"))
    )


def lead_cohort_wins(
    spark: SparkSession, source_dir: str, months_followed: int = 12
) -> DataFrame:
    """Compute each monthly lead cohort's cumulative win rate at the end of months 0 through `months_followed`."""
    return (
        compute_lead_progress(read_crm(spark, source_dir))
        .dropna(subset="lead_created_at")
        .groupBy(
            month_start("lead_created_at").alias("cohort_month"),
            month_start("won_at").alias("won_month"),
        )
        .count()
        .withColumn("months_after", explode(sequence(lit(0), lit(months_followed))))
        .withColumn(
            "is_won", col("won_month") <= add_months("cohort_month", "months_after")
        )
        .groupBy("cohort_month", "months_after")
        .agg(
            F.sum("count").alias("n_leads"),
            sum_where(col("is_won"), "count").alias("n_won"),
        )
        .withColumn("won_share", col("n_won") / col("n_leads"))
    )


def lead_intake_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute new lead counts and the average hours to first deal for each hour of the week."""
    crm = read_crm(spark, source_dir)
    created_at = col("lead_created_at")
    hour_of_week = weekday(to_calendar_date(created_at)) * HOURS_PER_DAY + hour(
        created_at
    )
    hourly_intake = (
        crm.leads.filter(created_at.isNotNull())
        .join(first_per_key(crm.deals, ["lead_id"], "deal_id"), "lead_id", "left")
        .groupBy(hour_of_week.alias("id"))
        .agg(
            count_if(isnull("lead_user_id")).alias("n_tenant"),
            count("lead_user_id").alias("n_employee"),
            avg(hours_between(created_at, "deal_created_at")).alias(
                "avg_hours_to_deal"
            ),
        )
    )
    hour_spine = spark.range(len(WEEKDAYS) * HOURS_PER_DAY)
    return hour_spine.join(hourly_intake, "id", "left").select(
        weekday_label((col("id") / HOURS_PER_DAY).cast("int")).alias("day_of_week"),
        (col("id") % HOURS_PER_DAY).cast("int").alias("hour_of_day"),
        zeroifnull("n_tenant").alias("n_tenant"),
        zeroifnull("n_employee").alias("n_employee"),
        "avg_hours_to_deal",
    )


def lead_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily lead counts by source, with a 7-day average, running total and week-over-week change."""
    window = Window.partitionBy("source").orderBy("lead_date")
    return fill_calendar(
        count_daily_leads(read_crm(spark, source_dir)), "source", "lead_date"
    ).withColumns(
        {
            "avg_7_days": avg("n_leads").over(
                window.rowsBetween(-6, Window.currentRow)
            ),
            "running_total": F.sum("n_leads").over(window),
            "change_vs_last_week": col("n_leads") - lag("n_leads", 7).over(window),
        }
    )


def province_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate all requested locations by province and category, preferring the mall's province over the area's."""
    crm = read_crm(spark, source_dir)
    leads_with_deals = crm.deals.select(
        "lead_id", lit(True).alias("is_served")
    ).distinct()
    request_counts = (
        with_malls(crm.areas, crm)
        .groupBy(
            "lead_id", coalesce("mall_province", "area_province").alias("province")
        )
        .count()
    )
    return (
        crm.leads.join(leads_with_deals, "lead_id", "left")
        .join(request_counts, "lead_id")
        .groupBy("province", "category")
        .agg(
            F.sum("count").alias("n_areas"),
            count("*").alias("n_leads"),
            count_if(isnull("is_served")).alias("n_unserved_leads"),
        )
        .withColumn(
            "province_share",
            col("n_areas") / F.sum("n_areas").over(Window.partitionBy("province")),
        )
    )
