"""Trace queries for the extract and load stages, from scanning the source to writing a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from leasemart.functions.times import to_stored_hours
from leasemart.jobs.snapshot import source_snapshot
from leasemart.operators.numbering import range_sort, number_rows
from leasemart.operators.shaping import conform_to_schema, normalize_null_values
from leasemart.plans.deals import (
    DEAL_DURATION_COLUMNS,
    DEAL_KEY,
    deal_response_times,
    join_leads_with_deals,
)
from leasemart.plans.marts import LEAD_INSIGHT, USER_PERFORMANCE
from leasemart.sources.crm import read_crm
from leasemart.sources.validation import read_checked_crm
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import publish_table


def table_scan(
    spark: SparkSession, source_dir: str, table: str = "deal_comments"
) -> DataFrame:
    """Read a full source table with the same schema validation that the jobs apply."""
    return read_checked_crm(spark, source_dir).table(table)


def crm_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the source and return the row, column and null counts of each table."""
    return (
        source_snapshot(spark, source_dir, output_dir)
        .groupBy("table_name", "n_rows")
        .agg(count("*").alias("n_columns"), F.sum("n_nulls").alias("n_nulls"))
    )


def normalize_nulls(
    spark: SparkSession, source_dir: str, table: str = "deal_comments"
) -> DataFrame:
    """Replace a source table's null placeholder strings with nulls, as a load does."""
    return normalize_null_values(table_scan(spark, source_dir, table))


def hours_to_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each deal's response hours to the storage type: six decimal places, null on overflow."""
    response_times = deal_response_times(spark, source_dir)
    return response_times.select(
        "deal_id",
        *(to_stored_hours(name).alias(name) for name in DEAL_DURATION_COLUMNS)
    )


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the lead mart's rows to the target schema, before surrogate keys are assigned."""
    return conform_to_schema(
        normalize_null_values(LEAD_INSIGHT.build(read_crm(spark, source_dir))),
        LEAD_INSIGHT.schema,
    )


def sort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staff mart's row keys, sorted in the order used to assign surrogate keys."""
    mart_df = USER_PERFORMANCE.build_for_load(read_crm(spark, source_dir))
    return range_sort(
        mart_df.select(*USER_PERFORMANCE.row_order), USER_PERFORMANCE.row_order
    )


def surrogate_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lead mart's surrogate key `id` for each lead and deal."""
    keys = join_leads_with_deals(read_crm(spark, source_dir)).select(*DEAL_KEY)
    return number_rows(keys, LEAD_INSIGHT.row_order, ScratchFolder.until_exit(spark))


def overwrite_sink(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `deal_response_times` table with the lead mart's unrounded hours and read it back."""
    return publish_table(
        "deal_response_times", deal_response_times(spark, source_dir), output_dir
    )
