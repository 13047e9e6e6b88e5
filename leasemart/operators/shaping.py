"""Union DataFrames, normalize their nulls and conform them to a schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, when
from pyspark.sql.types import StructField, StructType

from leasemart.functions.labels import nullify_placeholders


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def normalize_null_values(df: DataFrame) -> DataFrame:
    """Replace null placeholders in string columns, and NaN in floating-point columns, with null."""
    string_columns = {
        name: nullify_placeholders(name)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    float_columns = {
        name: when(~isnan(name), col(name))
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return df.withColumns({**string_columns, **float_columns})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Missing columns and failed casts become null."""
    existing_columns = set(df.columns)

    def cast_field(field: StructField) -> Column:
        value = col(field.name) if field.name in existing_columns else lit(None)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))
