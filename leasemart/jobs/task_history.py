"""SCD Type 2 history for tasks, which the CRM overwrites in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from leasemart.operators.ordered import with_running_columns, lead_struct, sum_before
from leasemart.sources.changes import changes_of, is_delete, read_changes
from leasemart.sources.crm import read_table
from leasemart.storage.store import publish_table

TRACKED_COLUMNS = ("group_id", "status", "task_status")


def task_versions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return every version of each task, with its validity period.

    The snapshot row is a task's first version and has a null `valid_from`. Each change closes the previous version
    and, unless it is a delete, opens a new one.
    """
    snapshot = read_table(spark, source_dir, "deal_tasks").select(
        col("id").alias("deal_task_id"), *TRACKED_COLUMNS, lit(True).alias("is_version")
    )
    changes = (
        changes_of(read_changes(spark, source_dir), "deal_tasks")
        .select(
            "deal_task_id",
            *TRACKED_COLUMNS,
            (~is_delete()).alias("is_version"),
            "change_id",
            "changed_at",
        )
        .distinct()
    )
    history = with_running_columns(
        snapshot.unionByName(changes, allowMissingColumns=True),
        ["deal_task_id"],
        "change_id",
        earlier_versions=sum_before(col("is_version").cast("int")),
        successor=lead_struct("changed_at"),
    )
    versions = history.filter("is_version").select(
        "deal_task_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        col("changed_at").alias("valid_from"),
        col("successor.changed_at").alias("valid_to"),
        isnull("successor").alias("is_current"),
    )
    return publish_table("task_versions", versions, output_dir)
