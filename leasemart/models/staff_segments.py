"""Cluster employees by working style so that they can be compared with similar peers."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, count_if, lit

from leasemart.functions.statuses import CONTACTED, LOSE, WIN, has_comment_status
from leasemart.parallel import run_in_parallel
from leasemart.sources.crm import read_crm
from leasemart.storage.scratch import materialize
from leasemart.storage.store import publish_table

SEGMENTS_TABLE = "segments"
STATUS_BY_SHARE_COLUMN = {
    "contact_share": CONTACTED,
    "win_share": WIN,
    "lose_share": LOSE,
}
N_RESTARTS = 3


def staff_work_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    n_segments: int = 4,
) -> DataFrame:
    """Cluster comment authors by their contact, win and loss shares, and publish each segment's centroid and size.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    users = materialize(
        read_crm(spark, source_dir)
        .comments.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_comments"),
            *(
                (count_if(has_comment_status(status)) / count("*")).alias(name)
                for name, status in STATUS_BY_SHARE_COLUMN.items()
            ),
        )
    )
    if users.isEmpty():
        segmented = users.withColumn("segment", lit(0))
    else:
        features = users.withColumn(
            "features", array_to_vector(array(*STATUS_BY_SHARE_COLUMN))
        )
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        params = {
            "k": n_segments,
            "predictionCol": "segment",
            "solver": "row",
            "tol": 1e-3,
        }
        estimators = [KMeans(seed=seed, **params) for seed in range(N_RESTARTS)]
        models = run_in_parallel(
            spark, [partial(estimator.fit, features) for estimator in estimators]
        )
        segmented = (
            min(models, key=lambda model: model.summary.trainingCost)
            .transform(features)
            .drop("features")
        )

    centroid = [avg(name).alias(name) for name in STATUS_BY_SHARE_COLUMN]
    publish_table(
        SEGMENTS_TABLE,
        segmented.groupBy("segment").agg(count("*").alias("n_users"), *centroid),
        output_dir,
    )
    return segmented
