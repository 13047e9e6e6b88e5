"""Analyst-defined SQL charts on the stored marts.

A chart is a single Spark SQL query. It references the marts as `{lead_insight}` and `{user_performance}`, and its
parameters as `:name`; literal braces must be doubled. Dashboard filters are applied to the marts before the query runs,
and parameters are bound by Spark, so values are never interpolated into the SQL. The template itself is trusted input.
"""

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leasemart.jobs.load import load_marts
from leasemart.operators.shaping import union_all
from leasemart.plans.marts import MARTS
from leasemart.reports.filters import Filters, apply_filters, filter_value
from leasemart.sources.crm import read_crm
from leasemart.storage.store import Release, open_store

OVERVIEW_PARAMETERS = {"contact_target_hours": 24, "closing_statuses": ["win", "lose"]}


def run_chart(
    marts: Release,
    template: str,
    parameters: Mapping[str, object] | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Run a chart query. Each filter applies to every mart that has its column. Non-query statements are rejected."""
    filters = filters or {}
    tables = {mart.name: marts.read(mart.name) for mart in MARTS if mart.name in marts}
    unknown_columns = sorted(
        name
        for name in filters
        if not any(name in df.columns for df in tables.values())
    )
    if unknown_columns:
        raise ValueError(
            f"no mart has the column {', '.join(map(repr, unknown_columns))}"
        )

    filtered_tables = {
        table: apply_filters(
            df, {name: value for name, value in filters.items() if name in df.columns}
        )
        for table, df in tables.items()
    }
    sql_args = {name: filter_value(value) for name, value in (parameters or {}).items()}
    return marts.spark.sql(
        f"SELECT * FROM (\n{template.strip().removesuffix(';')}\n)",
        sql_args,
        **filtered_tables,
    )


def load_overview_charts() -> dict[str, str]:
    """Load the bundled chart templates, keyed by name. Each query returns `label`, `series` and `value` columns."""
    chart_files = files(__package__).joinpath("overview").iterdir()
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in sorted(chart_files, key=str)
    }


def dashboard_templated_sql(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    parameters: Mapping[str, object] = OVERVIEW_PARAMETERS,
    filters: Filters | None = None,
) -> DataFrame:
    """Publish both marts and run the overview charts on them, returning one row per chart, label and series."""
    with open_store(spark, output_dir, "marts").publishing() as marts:
        load_marts(marts, read_crm(spark, source_dir))
    return union_all(
        run_chart(marts, template, parameters, filters).select(
            lit(name).alias("chart"),
            col("label").cast("string"),
            "series",
            col("value").cast("double"),
        )
        for name, template in load_overview_charts().items()
    )
