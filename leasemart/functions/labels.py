"""Expressions that derive and normalize display text for the marts."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    isnull,
    lit,
    try_element_at,
    when,
)

from leasemart.functions.columns import ColumnOrName, as_column

# Dashboard labels for store formats and sender types. The CRM stores them in lowercase.
DISPLAY_LABELS = (
    "Hypermarket",
    "All",
    "Mini_Supermarket",
    "Supermarket",
    "CPFM",
    "Employee",
    "Tenant",
)

# Placeholders that exports write for missing numbers and timestamps.
NULL_PLACEHOLDERS = ("NaN", "NaT")


def display_labels(*column_names: str) -> dict[str, Column]:
    """Build `withColumns` expressions that map exact lowercase matches of `DISPLAY_LABELS` to their display form."""
    lowercase_labels = [label.lower() for label in DISPLAY_LABELS]
    label_map = create_map(
        *map(lit, chain.from_iterable(zip(lowercase_labels, DISPLAY_LABELS)))
    )
    return {
        name: coalesce(try_element_at(label_map, name), name) for name in column_names
    }


def sender_type(lead_user_id: ColumnOrName = "lead_user_id") -> Column:
    """Return a lead's sender type: `Employee` if an employee entered it, otherwise `Tenant`."""
    return when(isnull(lead_user_id), "Tenant").otherwise("Employee")


def merged_province(area_province: ColumnOrName, mall_province: ColumnOrName) -> Column:
    """Return the area's or the mall's province. Normally only one is set; if both are, they are concatenated."""
    return concat_ws("", area_province, mall_province)


def person_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def is_null_placeholder(text: ColumnOrName) -> Column:
    """Check whether the text exactly matches one of `NULL_PLACEHOLDERS`."""
    return as_column(text).isin(*NULL_PLACEHOLDERS)


def nullify_placeholders(text: ColumnOrName) -> Column:
    """Replace null placeholders with null, leaving other text unchanged."""
    return when(~is_null_placeholder(text), as_column(text))
