"""Predict a status from the text of comments that lack a valid one and are therefore missing from response metrics."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, get, lit, when

from leasemart.functions.statuses import CONTACTED, LOSE, WIN
from leasemart.models.training import (
    TEST,
    assign_split,
    filter_split,
    publish_model,
    build_training_examples,
)
from leasemart.operators.sizing import repartition_if_small
from leasemart.sources.crm import read_crm
from leasemart.storage.store import open_store

STATUSES = [CONTACTED, "note", "follow_up", "no_answer", WIN, LOSE]

# Extract the distinct words of the full text, in any Unicode script.
TOKENIZE_SQL = r"array_distinct(regexp_extract_all(lower(coalesce(text, '')), r'[\p{L}\p{M}]+', 0))"

N_WORD_HASHES = 1 << 18

# Additive smoothing: the total pseudo-count per status, spread evenly over all hash buckets.
PRIOR_WORDS = 1_000


def suggest_statuses(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add `predicted_status` to a DataFrame with a `text` column."""
    status = get(lit(STATUSES), col("prediction").cast("int"))
    return model.transform(comments).select(
        *comments.columns, status.alias("predicted_status")
    )


def comment_status_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a bag-of-words classifier on labelled comments and predict one of the six statuses for every comment.

    Naive Bayes trains in a single aggregation pass at any scale. Feature hashing retains rare words and avoids building
    a vocabulary. The train/test split is by deal, so duplicate comments cannot leak into the test set.
    """
    status = col("comment_status")
    comments = (
        repartition_if_small(read_crm(spark, source_dir).comments, "comment_id")
        .withColumn("label", when(status.isin(STATUSES), status))
        .select(
            "comment_id",
            assign_split("label", "deal_id", "unlabelled").alias("split"),
            "label",
            "text",
        )
    )
    target = array_position(lit(STATUSES), col("label")) - 1
    model = Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {TOKENIZE_SQL} AS words FROM __THIS__"
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=N_WORD_HASHES
            ),
            NaiveBayes(
                labelCol="target",
                weightCol="weight",
                smoothing=PRIOR_WORDS / N_WORD_HASHES,
            ),
        ]
    ).fit(build_training_examples(comments, ["text"], target, n_priors=len(STATUSES)))

    predictions = suggest_statuses(model, comments).drop("text")
    metrics = (
        filter_split(predictions, TEST)
        .rollup("label")
        .agg(
            count("*").alias("n_test_rows"),
            avg((col("predicted_status") == col("label")).cast("int")).alias(
                "accuracy"
            ),
        )
    )
    publish_model(open_store(spark, output_dir, "comment-status-model"), model, metrics)
    return predictions
