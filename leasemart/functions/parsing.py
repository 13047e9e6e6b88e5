"""Strict parsing of manually entered text. Spark's built-in casts accept `yes` as true and `2024` as a timestamp."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType

from leasemart.schemas import DATE, FLAG, HOURS, ID, INT, TEXT, TIMESTAMP

# Accepted format for each data type. The first capture group is the value to cast.
_INTEGER_PATTERN = r"([+-]?\d+)(?:\.0+)?"
_TYPE_PATTERNS = {
    ID: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    HOURS: r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,3})?)",
    FLAG: r"(?i)(1|0|true|false)",
    DATE: r"(\d{4}-\d\d-\d\d)",
    TIMESTAMP: r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)",
}

# Possessive quantifiers keep the regex engine from recursing on long fields.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD_AND_COMMA = rf'\G((?:{_QUOTED}|(?!"))[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null if it is malformed, invalid or out of range."""
    if data_type == TEXT:
        return text
    # If there is no match, regexp_extract returns an empty string, which casts to null.
    return regexp_extract(text, rf"\A{_TYPE_PATTERNS[data_type]}\z", 1).try_cast(
        data_type
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Parsing stops early at an unclosed quote."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def is_fully_parsed(fields: Column, record: Column) -> Column:
    """Check whether `split_csv_fields` consumed the entire record."""
    return (size(fields) > 0) & (
        octet_length(array_join(fields, ",")) == octet_length(record)
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def runs_on(field: Column) -> Column:
    """Check for text after a multiline field's closing quote, meaning that quote actually opened another field."""
    overrun_pattern = r'\A"(?:[^"\n]++|"")*+\n(?:[^"]++|"")*+"(?s:.)'
    return field.startswith('"') & field.rlike(overrun_pattern)


def unquoted(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape the doubled quotes inside them."""
    prefix_regex = rf"\A{_QUOTED}"
    content = replace(regexp_extract(field, prefix_regex, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(content, regexp_replace(field, prefix_regex, ""))
    ).otherwise(field)
