"""Overwrite a mart with uploaded CSV data. Valid records are loaded; invalid ones are quarantined with a reason."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from leasemart.functions.parsing import parse_strictly
from leasemart.operators.hot_keys import salted_join
from leasemart.operators.numbering import number_rows
from leasemart.operators.shaping import union_all
from leasemart.operators.sizing import broadcast_ids_if_small, broadcast_if_small
from leasemart.parallel import run_in_parallel
from leasemart.plans.marts import LEAD_INSIGHT, MARTS, USER_PERFORMANCE, Mart
from leasemart.schemas import FREE_TEXT_COLUMNS, LABEL_LENGTH, TEXT
from leasemart.sources.crm import read_table
from leasemart.sources.csv_uploads import parse_records, read_file_records
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import TableStore, open_store


def rejects_table_name(mart: Mart) -> str:
    """Return the name of the table holding the records rejected by the mart's latest import."""
    return f"{mart.name}_rejects"


def validate_records(
    records: DataFrame, mart: Mart, scratch: ScratchFolder
) -> DataFrame:
    """Cast parsed records to the mart schema and add a rejection `reason`, which is null for valid records.

    The first matching reason is used: `malformed`; `bad_value`, with the first invalid column in `column_name`; or
    `repeated_id`, if an earlier valid record has the same id.
    """
    typed = scratch.keep(_cast_to_mart_schema(records, mart))
    duplicate_ids = scratch.keep(
        typed.groupBy("id").agg(count("id").alias("n")).filter(col("n") > 1)
    )
    candidates = typed.join(
        broadcast_ids_if_small(duplicate_ids, duplicate_ids.count()), "id", "left_semi"
    )
    first_records = candidates.groupBy("id").agg(
        F.min("record_id").alias("_first_record")
    )
    duplicates = scratch.keep(
        salted_join(first_records, candidates, "id", child_id="record_id")
        .filter(col("record_id") > col("_first_record"))
        .select("record_id", lit("repeated_id").alias("_repeat"))
    )
    flagged = typed.join(broadcast_if_small(duplicates), "record_id", "left")
    return flagged.withColumn("reason", coalesce("reason", "_repeat")).drop("_repeat")


def import_records(
    records: DataFrame, mart: Mart, store: TableStore, scratch: ScratchFolder
) -> DataFrame:
    """Overwrite the mart with the valid records, publish the rejected ones alongside it, and return the mart.

    Records without an id are assigned sequential ids in upload order, starting after the largest supplied id.
    """
    validated = validate_records(records, mart, scratch)
    accepted = validated.filter(isnull("reason")).select(
        "record_id", *mart.schema.names
    )
    max_id = accepted.agg(zeroifnull(F.max("id"))).first()[0]
    with_generated_ids = number_rows(
        accepted.filter(isnull("id")), ["record_id"], scratch, first=max_id + 1
    )
    rows = (
        accepted.filter(isnotnull("id"))
        .unionByName(with_generated_ids)
        .drop("record_id")
    )
    rejected = validated.filter(isnotnull("reason")).select(
        "record_id", "reason", "column_name", "values"
    )
    with store.publishing() as draft:
        writes = [
            partial(draft.replace, mart.name, rows),
            partial(draft.replace, rejects_table_name(mart), rejected),
        ]
        return run_in_parallel(store.spark, writes)[0]


def import_files(paths: Sequence[str], mart: Mart, store: TableStore) -> DataFrame:
    """Overwrite a stored mart with data from CSV files and return it."""
    with ScratchFolder(store.spark) as scratch:
        records = read_file_records(store.spark, paths, scratch)
        return import_records(
            parse_records(records, mart.schema.names, scratch), mart, store, scratch
        )


def import_uploads(uploads: DataFrame, mart: Mart, store: TableStore) -> DataFrame:
    """Overwrite a stored mart with its records from the upload table and return it."""
    with ScratchFolder(store.spark) as scratch:
        return import_records(
            _bind_uploads(uploads, mart, scratch), mart, store, scratch
        )


def csv_import_lead_insight(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the lead mart with its uploaded records, matching columns by header."""
    uploads = read_table(spark, source_dir, "csv_records")
    return import_uploads(uploads, LEAD_INSIGHT, open_store(spark, output_dir, "marts"))


def csv_import_user_performance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staff mart with its uploaded records, matching columns by header."""
    uploads = read_table(spark, source_dir, "csv_records")
    return import_uploads(
        uploads, USER_PERFORMANCE, open_store(spark, output_dir, "marts")
    )


def csv_import_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run both imports and return each uploaded record that would be rejected, with the reason."""
    uploads = read_table(spark, source_dir, "csv_records")
    scratch = ScratchFolder.until_exit(spark)

    def find_rejects(mart: Mart) -> DataFrame:
        rejected = validate_records(
            _bind_uploads(uploads, mart, scratch), mart, scratch
        ).filter(isnotnull("reason"))
        return rejected.select(
            "record_id", lit(mart.name).alias("mart"), "reason", "column_name"
        )

    unknown_mart_rejects = uploads.filter(
        ~col("mart").isin(*(mart.name for mart in MARTS))
    ).select(
        "record_id",
        "mart",
        lit("unknown_mart").alias("reason"),
        lit(None).cast(TEXT).alias("column_name"),
    )
    return union_all(
        [
            unknown_mart_rejects,
            *run_in_parallel(spark, [partial(find_rejects, mart) for mart in MARTS]),
        ]
    )


def _bind_uploads(uploads: DataFrame, mart: Mart, scratch: ScratchFolder) -> DataFrame:
    return parse_records(
        uploads.filter(col("mart") == mart.name), mart.schema.names, scratch
    )


def _cast_to_mart_schema(records: DataFrame, mart: Mart) -> DataFrame:
    """Cast records to the mart schema. Invalid records get a `reason` and a null id, and retain their raw values."""
    raw_values = {
        field.name: col("values")[index] for index, field in enumerate(mart.schema)
    }
    parsed = {
        field.name: parse_strictly(raw_values[field.name], field.dataType)
        for field in mart.schema
    }
    invalid_cols = [
        when(_exceeds_max_length(field, raw_values[field.name]), field.name)
        for field in mart.schema
    ]
    reason = when(col("is_malformed"), "malformed").when(
        isnotnull("column_name"), "bad_value"
    )
    return (
        records.withColumns(parsed)
        .withColumn(
            "column_name",
            when(~col("is_malformed"), get(array_compact(array(*invalid_cols)), 0)),
        )
        .withColumns(
            {
                "reason": reason,
                "id": when(reason.isNull(), col("id")),
                "values": when(reason.isNotNull(), col("values")),
            }
        )
    )


def _exceeds_max_length(field: StructField, raw_value: Column) -> Column:
    if field.dataType != TEXT:
        return raw_value.isNotNull() & isnull(field.name)
    return (
        lit(False)
        if field.name in FREE_TEXT_COLUMNS
        else length(raw_value) > LABEL_LENGTH
    )
