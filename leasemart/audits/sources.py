"""Source table audits: referential integrity, column profiling and inconsistent label spellings."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    create_map,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    pandas_udf,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from leasemart.functions.columns import sum_where
from leasemart.functions.labels import is_null_placeholder
from leasemart.operators.shaping import union_all
from leasemart.schemas import CRM_SCHEMAS, TEXT
from leasemart.sources.crm import read_crm

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "leads": {"user_id": "staff_users"},
    "deals": {"lead_id": "leads", "group_id": "staff_groups", "user_id": "staff_users"},
    "areas": {"lead_id": "leads", "mall_id": "malls"},
    "area_deals": {"area_id": "areas", "deal_id": "deals"},
    "deal_tasks": {"deal_id": "deals", "group_id": "staff_groups"},
    "deal_comments": {
        "deal_id": "deals",
        "deal_task_id": "deal_tasks",
        "user_id": "staff_users",
    },
    "user_access": {"user_id": "staff_users", "group_id": "staff_groups"},
}

PROFILED_TABLES = ("leads", "deals", "areas", "deal_tasks", "deal_comments")

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1%.
PROFILE_HLL_PRECISION = 13

# The columns that dashboards group by or that the marts match exactly.
LABEL_COLUMNS = {
    "leads": ["category", "store_format", "source"],
    "deal_tasks": ["task_status"],
    "deal_comments": ["status"],
}


def source_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned values per foreign key. These cause missing or incomplete rows in the marts.

    Each child table is scanned once and pre-aggregated by value, so the single join has no key skew.
    """
    crm = read_crm(spark, source_dir)
    fks = [
        (table, column, parent)
        for table, columns in FOREIGN_KEYS.items()
        for column, parent in columns.items()
    ]

    def count_fk_values(table: str) -> DataFrame:
        parent_map = create_map(
            *map(lit, chain.from_iterable(FOREIGN_KEYS[table].items()))
        )
        fk_values = crm.table(table).unpivot(
            [], list(FOREIGN_KEYS[table]), "column_name", "pointer"
        )
        value_counts = fk_values.groupBy("column_name", "pointer").count()
        return value_counts.withColumns(
            {"table_name": lit(table), "parent_table": parent_map[col("column_name")]}
        )

    parent_keys = union_all(
        crm.table(parent).select(
            lit(parent).alias("parent_table"), col("id").alias("pointer")
        )
        for parent in sorted({parent for _, _, parent in fks})
    )
    is_orphan = isnotnull("pointer") & isnull("is_target")
    fk_stats = (
        union_all(map(count_fk_values, FOREIGN_KEYS))
        .join(
            parent_keys.withColumn("is_target", lit(True)),
            ["pointer", "parent_table"],
            "left",
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_where(isnull("pointer"), "count").alias("n_nulls"),
            sum_where(is_orphan, "count").alias("n_orphans"),
            count_if(is_orphan).alias("n_missing_ids"),
        )
    )
    all_fks = spark.createDataFrame(
        fks, "table_name string, column_name string, parent_table string"
    )
    return all_fks.join(fk_stats, ["table_name", "column_name"], "left").fillna(0)


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the large tables' columns: non-null, approximate distinct and null placeholder counts, and max length."""
    crm = read_crm(spark, source_dir)

    def profile_column(field: StructField) -> Column:
        column = col(field.name)
        is_text = field.dataType == TEXT
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), PROFILE_HLL_PRECISION
        )
        return struct(
            lit(field.name).alias("column_name"),
            count(column).alias("n_values"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
            (
                count_if(is_null_placeholder(column))
                if is_text
                else lit(None).cast("bigint")
            ).alias("n_null_words"),
            (F.max(length(column)) if is_text else lit(None).cast("int")).alias(
                "max_length"
            ),
        )

    return union_all(
        crm.table(name)
        .agg(array(*map(profile_column, CRM_SCHEMAS[name])).alias("columns"))
        .select(lit(name).alias("table_name"), inline("columns"))
        for name in PROFILED_TABLES
    )


def label_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find labels differing only in case, padding or Unicode form, with their most common spelling per column."""
    crm = read_crm(spark, source_dir)
    labels = union_all(
        crm.table(table)
        .unpivot([], columns, "column_name", "value")
        .withColumn("column_name", concat(lit(f"{table}."), "column_name"))
        for table, columns in LABEL_COLUMNS.items()
    )
    # Spark has no built-in Unicode normalization. The UDF only runs on distinct values.
    normalize_nfc = pandas_udf(lambda values: values.str.normalize("NFC"), "string")
    label_window = Window.partitionBy("column_name", "plain")
    return (
        labels.dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
        .withColumn("plain", lower(trim(normalize_nfc("value"))))
        .withColumn("n_spellings", count("*").over(label_window))
        .withColumn(
            "usual_value",
            min_by("value", struct(-col("n_rows"), "value")).over(label_window),
        )
        .where(col("n_spellings") > 1)
        .select("column_name", "value", "plain", "n_rows", "usual_value")
    )
