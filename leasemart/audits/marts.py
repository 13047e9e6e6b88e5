"""Pre-load data quality checks for mart rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from leasemart.functions.times import is_too_large_to_store
from leasemart.operators.shaping import union_all
from leasemart.plans.deals import DEAL_KEY
from leasemart.plans.marts import MARTS
from leasemart.plans.user_performance import user_performance
from leasemart.sources.crm import read_crm


def mart_hours_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count negative and overflowing values, and report the min and max, per mart and response-time metric."""
    crm = read_crm(spark, source_dir)

    def summarize_metric(metric: str) -> Column:
        return struct(
            lit(metric).alias("metric"),
            count(metric).alias("n_values"),
            count_if(col(metric) < 0).alias("n_negative"),
            count_if(is_too_large_to_store(metric)).alias("n_too_large"),
            F.min(metric).alias("min_hours"),
            F.max(metric).alias("max_hours"),
        )

    return union_all(
        mart.build(crm)
        .agg(array(*map(summarize_metric, mart.hours)).alias("metrics"))
        .select(lit(mart.name).alias("mart"), inline("metrics"))
        for mart in MARTS
    )


def mart_fan_out_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure staff mart row inflation from duplicate mall codes and member fan-out, per assigned group."""
    activity_key = ["assigned_group", *DEAL_KEY, "deal_comment_id"]
    # Rows for the same activity can differ only by user and mall location, which determine all other columns.
    varying_columns = ["deal_comment_user_id", "region", "area_code", "province"]
    return (
        user_performance(spark, source_dir)
        .groupBy(*activity_key, *varying_columns)
        .count()
        .groupBy(*activity_key)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_distinct_rows"))
        .groupBy("assigned_group")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_activities"),
            F.sum("n_distinct_rows").alias("n_distinct_rows"),
        )
        .withColumn("inflation", col("n_rows") / col("n_activities"))
    )


def credit_before_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find employees whose response times in the staff mart are inflated by tasks that predate their account."""
    return (
        user_performance(spark, source_dir)
        .select(
            "deal_comment_user_id",
            "user_comment_created_at",
            "deal_id",
            "task_created_at",
        )
        .toDF("user_id", "account_created_at", "deal_id", "task_created_at")
        .distinct()
        .groupBy("user_id", "account_created_at")
        .agg(
            count("*").alias("n_deals"),
            count_if(col("task_created_at") < col("account_created_at")).alias(
                "n_inherited"
            ),
            F.min("task_created_at").alias("oldest_task_at"),
        )
        .filter(col("n_inherited") > 0)
        .withColumn("inherited_share", col("n_inherited") / col("n_deals"))
    )
