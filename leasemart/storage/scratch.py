"""Materialize intermediate results in the shared folder.

Materializing a result truncates its lineage in a way that survives executor loss, avoids recomputing it for each
consumer, and gives the planner accurate size statistics.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from leasemart.storage.folders import get_shared_folder, generate_unique_name

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchFolder:
    """A temporary folder for intermediate tables, deleted on context exit. Parquet options apply to every table."""

    def __init__(self, spark: SparkSession, **parquet_options: str):
        self.spark = spark
        self._options = parquet_options
        self._shared = get_shared_folder(spark)
        self._name = generate_unique_name("scratch")
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._shared.remove(self._name)

    @classmethod
    def until_exit(cls, spark: SparkSession, **parquet_options: str) -> Self:
        """Create a folder that lasts until the application exits, for tables backing a lazily evaluated result."""
        scratch = cls(spark, **parquet_options)
        scratch._shared.make(scratch._name)
        scratch._shared.remove_at_exit(scratch._name)
        return scratch

    def keep(self, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by the written files."""
        name = f"{self._name}/{generate_unique_name('table')}"
        rows.write.options(**self._options | parquet_options).parquet(
            self._shared.path_of(name)
        )
        table = self.spark.read.schema(rows.schema).parquet(self._shared.path_of(name))
        self._tables[table] = name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `keep`. They must not be read afterwards."""
        for table in tables:
            self._shared.remove(self._tables.pop(table))

    def replace(self, old_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete `old_table` and return the new table."""
        new_table = self.keep(rows)
        self.release(old_table)
        return new_table


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a scratch folder that lasts until the application exits."""
    return ScratchFolder.until_exit(rows.sparkSession).keep(rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each action's shuffle files as soon as the action completes.

    Otherwise they remain until garbage collection. With cleanup enabled, a job with many materialized steps needs
    executor disk space only for its largest step, not all steps combined. The previous setting is restored on exit.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
