"""Forecast daily lead volume per channel for staff planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from leasemart.models.training import QUALITY_TABLE
from leasemart.operators.calendar import fill_calendar
from leasemart.operators.joins import join_on
from leasemart.reports.leads import count_daily_leads
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import materialize
from leasemart.storage.store import publish_table

# The slope is shrunk by half when the training days have this standard deviation (about twelve weeks of history).
# Shorter histories are shrunk more.
TREND_SHRINKAGE_DAY_SPREAD = 24

# Lead count at which a channel's own weekday seasonality gets the same weight as the global seasonality.
SEASONALITY_SHRINKAGE_LEADS = 2_000


def lead_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    horizon_days: int = 28,
    half_life_days: float = 182,
) -> DataFrame:
    """Backtest the last `horizon_days`: return forecasts and actuals, and publish the error against a mean baseline.

    Each forecast is the channel's linear trend multiplied by a weekday seasonal factor. Both are fitted on all earlier
    days, using exponentially decaying weights with a half-life of `half_life_days`.
    """
    calendar = fill_calendar(
        count_daily_leads(read_crm(spark, source_dir)),
        "source",
        "lead_date",
        min_days=horizon_days,
    )
    daily = materialize(calendar)
    daily = daily.withColumns(
        {
            "day_no": datediff("lead_date", daily.agg(F.max("lead_date")).scalar())
            + horizon_days
            - 1,
            "weekday": weekday("lead_date"),
        }
    )
    day_no = col("day_no").cast("double")
    n_leads = col("n_leads")
    history = daily.filter(day_no < 0)
    weight = F.pow(2.0, day_no / half_life_days)

    def ewma(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    covariance = ewma(day_no * n_leads) - ewma(day_no) * ewma(n_leads)
    variance = ewma(day_no**2) - ewma(day_no) ** 2
    slope = covariance / (variance + TREND_SHRINKAGE_DAY_SPREAD**2)
    trends = history.groupBy("source").agg(
        slope.alias("slope"),
        (ewma(n_leads) - slope * ewma(day_no)).alias("level"),
        ewma(n_leads).alias("daily_mean"),
        F.sum(weight * n_leads).alias("n_past_leads"),
        (F.sum(when(day_no >= -horizon_days, n_leads)) / horizon_days).alias(
            "baseline"
        ),
    )
    global_mean = history.agg(ewma(n_leads)).scalar()
    weekday_means = history.groupBy("weekday").agg(ewma(n_leads).alias("common_mean"))
    channel_weekday_means = history.groupBy("source", "weekday").agg(
        ewma(n_leads).alias("own_mean")
    )

    channel_weight = col("n_past_leads") / (
        col("n_past_leads") + SEASONALITY_SHRINKAGE_LEADS
    )
    factor = channel_weight * try_divide("own_mean", "daily_mean") + (
        1 - channel_weight
    ) * try_divide("common_mean", global_mean)
    model = (
        join_on(channel_weekday_means, trends, null_safe=["source"])
        .join(weekday_means, "weekday")
        .withColumn("factor", factor)
    )

    forecast = greatest(
        (col("level") + col("slope") * col("day_no")) * col("factor"), lit(0.0)
    )
    backtest = materialize(
        join_on(
            daily.filter(col("day_no") >= 0),
            model,
            ["weekday"],
            "left",
            null_safe=["source"],
        ).select(
            "source",
            "lead_date",
            "n_leads",
            forecast.alias("forecast"),
            zeroifnull("baseline").alias("baseline"),
        )
    )
    metrics = backtest.agg(
        F.sum("n_leads").alias("n_test_leads"),
        F.sum(F.abs(col("forecast") - col("n_leads"))).alias("absolute_error"),
        F.sum(F.abs(col("baseline") - col("n_leads"))).alias(
            "absolute_error_of_baseline"
        ),
    )
    publish_table(QUALITY_TABLE, metrics, output_dir)
    return backtest.drop("baseline")
