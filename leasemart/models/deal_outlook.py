"""Predict a deal's win probability and time to close from its lead's features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    when,
)

from leasemart.functions.statuses import WIN
from leasemart.models.training import (
    LEAD_FEATURES,
    TEST,
    TRAIN,
    assign_split,
    filter_split,
    lead_feature_stages,
    publish_model,
    build_training_examples,
)
from leasemart.plans.deals import build_reported_deals
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import materialize
from leasemart.storage.store import open_store

RIDGE_PARAMS = {
    "labelCol": "target",
    "weightCol": "weight",
    "regParam": 0.02,
    "tol": 1e-5,
}


def score_win_probability(model: PipelineModel, leads: DataFrame) -> DataFrame:
    """Add `win_probability` to a DataFrame with the lead feature columns."""
    return model.transform(leads).select(
        *leads.columns, vector_to_array("probability")[1].alias("win_probability")
    )


def predict_close_hours(model: PipelineModel, leads: DataFrame) -> DataFrame:
    """Add `predicted_hours` to a DataFrame with the lead feature columns."""
    hours = expm1(greatest("prediction", lit(0.0)))
    return model.transform(leads).select(*leads.columns, hours.alias("predicted_hours"))


def deal_win_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a win classifier on closed deals and score all deals so that staff can prioritize the open ones."""
    deals = materialize(
        build_reported_deals(read_crm(spark, source_dir))
        .withColumn("label", (col("outcome") == WIN).cast("int"))
        .withColumn("split", assign_split("label", "lead_id", unlabelled="open"))
        .select("deal_id", "split", "label", *LEAD_FEATURES)
    )
    classifier = LogisticRegression(**RIDGE_PARAMS)
    examples = build_training_examples(
        deals, LEAD_FEATURES, col("label"), n_priors=2, prior_weight=0.5
    )
    model = Pipeline(stages=[*lead_feature_stages(), classifier]).fit(examples)

    predictions = score_win_probability(model, deals)
    test_predictions = filter_split(predictions, TEST)
    area_under_roc = None
    if test_predictions.select("label").distinct().count() == 2:
        area_under_roc = BinaryClassificationEvaluator(
            rawPredictionCol="win_probability"
        ).evaluate(test_predictions)
    metrics = test_predictions.agg(
        count("*").alias("n_test_rows"),
        lit(area_under_roc).cast("double").alias("area_under_roc"),
        avg("label").alias("mean_label"),
        avg("win_probability").alias("mean_win_probability"),
    )
    publish_model(open_store(spark, output_dir, "deal-win-model"), model, metrics)
    return predictions.drop(*LEAD_FEATURES)


def close_time_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each deal's hours to close from lead features. Fits ln(1 + hours) because durations are long-tailed."""
    deals = materialize(
        build_reported_deals(read_crm(spark, source_dir))
        .withColumn(
            "actual_hours", when(col("deal_time_used") >= 0, col("deal_time_used"))
        )
        .withColumn(
            "split", assign_split("actual_hours", "lead_id", unlabelled="unknown")
        )
        .select("deal_id", "split", "actual_hours", *LEAD_FEATURES)
    )
    regressor = LinearRegression(solver="l-bfgs", **RIDGE_PARAMS)
    examples = build_training_examples(
        deals, LEAD_FEATURES, log1p("actual_hours"), n_priors=2, prior_weight=1e-3
    )
    model = Pipeline(stages=[*lead_feature_stages(), regressor]).fit(examples)

    def mean_abs_log_error(prediction: Column) -> Column:
        return avg(F.abs(log1p(prediction) - log1p("actual_hours")))

    predictions = predict_close_hours(model, deals)
    train_median = (
        filter_split(deals, TRAIN).agg(percentile_approx("actual_hours", 0.5)).scalar()
    )
    metrics = filter_split(predictions, TEST).agg(
        count("*").alias("n_test_rows"),
        mean_abs_log_error(col("predicted_hours")).alias("log_error"),
        mean_abs_log_error(train_median).alias("log_error_of_median"),
    )
    publish_model(open_store(spark, output_dir, "close-time-model"), model, metrics)
    return predictions.drop(*LEAD_FEATURES)
