"""Shared helpers for model jobs: train/test splitting, lead features, and publishing models with their metrics."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from leasemart.parallel import run_in_parallel
from leasemart.storage.store import TableStore

QUALITY_TABLE = "quality"
TRAIN, TEST = "train", "test"

LEAD_LABELS = (
    "category",
    "store_format",
    "source",
    "brand_type",
    "rent_type",
    "size_range",
)
LEAD_FEATURES = (*LEAD_LABELS, "lead_user_id")


def assign_split(label_column: str, group_column: str, unlabelled: str) -> Column:
    """Hold out every fifth group id for testing, so that related rows never leak between the train and test sets."""
    return (
        when(isnull(label_column), unlabelled)
        .when(col(group_column) % 5 == 0, TEST)
        .otherwise(TRAIN)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split)


def lead_feature_stages() -> list[Transformer]:
    """Return the pipeline stages that vectorize `LEAD_FEATURES`.

    Feature hashing needs no vocabulary, so it handles null and unseen values.
    """
    normalize_sql = ", ".join(
        f"lower(trim({name})) AS plain_{name}" for name in LEAD_LABELS
    )
    input_columns = [*(f"plain_{name}" for name in LEAD_LABELS), "from_tenant"]
    return [
        SQLTransformer(
            statement=f"SELECT *, {normalize_sql}, lead_user_id IS NULL AS from_tenant FROM __THIS__"
        ),
        FeatureHasher(inputCols=input_columns, outputCol="features", numFeatures=2048),
    ]


def build_training_examples(
    df: DataFrame,
    feature_columns: Sequence[str],
    target: Column,
    n_priors: int,
    prior_weight: float = 1.0,
) -> DataFrame:
    """Return the training split with only the feature, `target` and `weight` columns.

    One pseudo-example with null features is added as a prior for each target from 0 to `n_priors` - 1, so a model can
    be fitted even if a class is missing or the training set is empty.
    """
    priors = (
        df.sparkSession.range(n_priors, numPartitions=1)
        .toDF("target")
        .withColumn("weight", lit(prior_weight))
    )
    examples = filter_split(df, TRAIN).select(
        *feature_columns, target.cast("double").alias("target")
    )
    return examples.withColumn("weight", lit(1.0)).unionByName(
        priors, allowMissingColumns=True
    )


def publish_model(store: TableStore, model: PipelineModel, metrics: DataFrame) -> None:
    """Save a model and its evaluation metrics, and publish them together as the current version."""
    with store.publishing() as draft:
        draft.progress["model"] = f"{draft.name}/model"
        path = store.folder.path_of(draft.progress["model"])
        run_in_parallel(
            store.spark,
            [partial(model.save, path), partial(draft.replace, QUALITY_TABLE, metrics)],
        )


def load_model(store: TableStore) -> PipelineModel:
    """Load the most recently published model from the store."""
    return PipelineModel.load(store.folder.path_of(store.current().progress["model"]))
