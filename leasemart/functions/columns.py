"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that negating it keeps rows with nulls."""
    return condition.eqNullSafe(True)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))
