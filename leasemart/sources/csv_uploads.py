"""Parse uploaded CSV data and map it to a mart's columns by header name.

Files are split into raw records in the upload table's format, so both sources share the same parsing rules. Parsing
returns one row per record: `record_id`, the sort key; `is_malformed`; and `values`, the string value of each
requested column. Unknown columns are ignored; missing columns and fields are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    concat,
    exists,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from leasemart.functions.parsing import (
    is_fully_parsed,
    split_csv_fields,
    has_unclosed_quote,
    runs_on,
    unquoted,
)
from leasemart.operators.hot_keys import SALT_COLUMN
from leasemart.operators.ordered import (
    RunningAggregate,
    with_sliced_running_columns,
    max_before,
    sum_before,
)
from leasemart.operators.shaping import union_all
from leasemart.operators.sizing import (
    broadcast_ids_if_small,
    broadcast_if_small,
    repartition_if_small,
)
from leasemart.storage.scratch import ScratchFolder

# Null markers written by spreadsheets and data tools, matched against the entire field.
MISSING_VALUE_SPELLINGS = (
    "",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "NaT",
    "NA",
    "<NA>",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A chunk is 64 consecutive lines, so a bitmask with one bit per line fits in a long.
_CHUNK_BITS = 6
_MAX_CHUNK_OFFSET = 2**_CHUNK_BITS - 1


def parse_records(
    records: DataFrame, columns: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Parse raw records using each record's `header_line`. Each distinct header is parsed only once."""
    header_layouts = scratch.keep(
        records.select("header_line")
        .distinct()
        .withColumn("names", transform(split_csv_fields(col("header_line")), unquoted))
        .select(
            "header_line",
            size("names").alias("n_names"),
            transform(
                lit(list(columns)), lambda name: array_position("names", name) - 1
            ).alias("places"),
        )
    )
    fields = col("fields")
    text = col("record_text")
    selected_fields = transform("places", lambda index: get(fields, index.cast("int")))
    spans_records = text.contains("\n") & exists(fields, runs_on)
    is_unclosed = text.contains('"') & ~is_fully_parsed(fields, text)
    is_malformed = is_unclosed | (size(fields) > col("n_names")) | spans_records
    return (
        repartition_if_small(records, "record_id")
        .join(broadcast_if_small(header_layouts), "header_line")
        .withColumn("fields", split_csv_fields(text))
        .select(
            "record_id",
            is_malformed.alias("is_malformed"),
            transform(transform(selected_fields, unquoted), _null_if_missing).alias(
                "values"
            ),
        )
    )


def read_file_records(
    spark: SparkSession, paths: Sequence[str], scratch: ScratchFolder
) -> DataFrame:
    """Read raw records from CSV files or folders in the given order, attaching each file's header to its records.

    Large files are split across tasks even if they have multiline fields. Blank lines are skipped. A file that ends
    inside a quoted field is rejected entirely, because that field could contain any number of records.
    """
    raw_lines = union_all(
        _read_lines(spark, path_no, path) for path_no, path in enumerate(paths)
    )
    lines = scratch.keep(raw_lines.withColumn("line_id", monotonically_increasing_id()))
    chunks = _compute_chunk_states(lines, scratch)
    unclosed = (
        chunks.groupBy("file")
        .agg(max_by("goes_on", "chunk_no").alias("goes_on"))
        .filter("goes_on")
        .first()
    )
    if unclosed:
        raise ValueError(f"{unclosed.file.file_path} has an unpaired quote")

    records = _assemble_records(lines, chunks, scratch)
    header_positions = scratch.keep(
        records.groupBy("file").agg(F.min("position").alias("position"))
    )
    headers = scratch.keep(
        records.join(broadcast_if_small(header_positions), ["file", "position"]).toDF(
            "file", "header_position", "header_line"
        )
    )
    headerless = set(range(len(paths))) - {
        path_no for (path_no,) in headers.select("file.path_no").distinct().collect()
    }
    if headerless:
        raise ValueError(f"{paths[min(headerless)]} has no header")
    return (
        records.join(broadcast_if_small(headers), "file")
        .filter(col("position") > col("header_position"))
        .select(
            struct("file.*", "position").alias("record_id"),
            "header_line",
            "record_text",
        )
    )


def _read_lines(spark: SparkSession, path_no: int, path: str) -> DataFrame:
    """Read lines, flagging whether each `opens` a quoted field (starting outside one) or `closes` it (from inside)."""
    value = col("value")
    return spark.read.text(str(path), lineSep="\n").select(
        struct(lit(path_no).alias("path_no"), "_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        value,
        has_unclosed_quote(value).alias("opens"),
        (value.contains('"') & ~has_unclosed_quote(concat(lit('"'), value))).alias(
            "closes"
        ),
    )


def _compute_chunk_states(lines: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute each chunk's initial quote state, bitmask of record-ending lines and count of preceding records.

    A chunk either resets the quote state to a fixed value, preserves it or flips it. The state after any chunk is
    therefore determined by the last reset and the number of flips since, both of which are running aggregates.
    """

    def with_running_aggs(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        return with_sliced_running_columns(
            df.withColumn(SALT_COLUMN, col("block")), ["file"], "chunk_no", **aggregates
        )

    def build_bitmask(is_set: Column) -> Column:
        return bit_or(_shift_left(is_set, _offset_in_chunk()))

    def build_continuation_mask(starts_inside: bool) -> Column:
        def add_line(mask: Column, offset: Column) -> Column:
            is_inside = when(offset == 0, starts_inside).otherwise(
                _is_bit_set(mask, offset - 1)
            )
            ends_inside = when(is_inside, ~_is_bit_set("closing", offset)).otherwise(
                _is_bit_set("opening", offset)
            )
            return mask.bitwiseOR(_shift_left(ends_inside, offset))

        return aggregate(
            sequence(lit(0), lit(_MAX_CHUNK_OFFSET)), lit(0).cast("long"), add_line
        )

    chunks = scratch.keep(
        lines.groupBy(
            "file", "block", shiftright("line_id", _CHUNK_BITS).alias("chunk")
        )
        .agg(
            F.min("line_id").alias("first_line"),
            build_bitmask(lit(True)).alias("present"),
            build_bitmask(col("opens")).alias("opening"),
            build_bitmask(col("closes")).alias("closing"),
        )
        .withColumns(
            {
                "if_outside": build_continuation_mask(False),
                "if_inside": build_continuation_mask(True),
            }
        )
        .withColumn("chunk_no", struct("block", "chunk"))
    )
    opens = _is_bit_set("if_outside", _MAX_CHUNK_OFFSET)
    stays_open = _is_bit_set("if_inside", _MAX_CHUNK_OFFSET)
    n_flips = col("n_flips")
    chunks = scratch.replace(
        chunks,
        with_running_aggs(
            chunks, n_flips=sum_before((opens & ~stays_open).cast("int"))
        ),
    )
    state_reset = when(
        opens == stays_open,
        struct("chunk_no", (opens.cast("int") + n_flips).alias("parity")),
    )
    starts_inside = (zeroifnull("decided.parity") + n_flips) % 2 == 1
    continuation_mask = when(starts_inside, col("if_inside")).otherwise(
        col("if_outside")
    )
    state_columns = {
        "starts_inside": starts_inside,
        "goes_on": _is_bit_set(continuation_mask, _MAX_CHUNK_OFFSET),
        "ending": bitwise_not(continuation_mask).bitwiseAND(col("present")),
    }
    chunks = scratch.replace(
        chunks,
        with_running_aggs(chunks, decided=max_before(state_reset)).withColumns(
            state_columns
        ),
    )
    return scratch.replace(
        chunks,
        with_running_aggs(chunks, records_before=sum_before(bit_count("ending"))),
    )


def _assemble_records(
    lines: DataFrame, chunks: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return each non-blank record with its `position` in the file. Only multiline records are aggregated."""
    offset, value = _offset_in_chunk(), col("value")
    states = chunks.select(
        "chunk", "first_line", "present", "starts_inside", "ending", "records_before"
    )
    in_chunk = (shiftright("line_id", _CHUNK_BITS) == col("chunk")) & _is_bit_set(
        "present", offset
    )
    prior_endings_mask = col("ending").bitwiseAND(
        bitwise_not(_shift_left(lit(-1), offset))
    )
    has_previous_line = col("line_id") > col("first_line")
    starts_record = when(
        has_previous_line, _is_bit_set("ending", offset - 1)
    ).otherwise(~col("starts_inside"))
    is_single_line = starts_record & _is_bit_set("ending", offset)
    indexed_lines = lines.join(
        broadcast_ids_if_small(states, chunks.count()), in_chunk
    ).withColumn("position", col("records_before") + bit_count(prior_endings_mask))
    text = array_join(
        sort_array(collect_list(struct("line_id", "value")))["value"], "\n"
    )
    multiline = scratch.keep(
        indexed_lines.filter(~is_single_line)
        .groupBy("file", "position")
        .agg(text.alias("value"))
    )
    trimmed = when(value.endswith("\r"), regexp_replace(value, r"\r\z", "")).otherwise(
        value
    )
    return (
        multiline.unionByName(
            indexed_lines.filter(is_single_line).select(*multiline.columns)
        )
        .filter(~value.isin("", "\r"))
        .select("file", "position", trimmed.alias("record_text"))
    )


def _offset_in_chunk() -> Column:
    return col("line_id").bitwiseAND(_MAX_CHUNK_OFFSET).cast("int")


def _shift_left(value: Column, n_bits: Column) -> Column:
    return call_function("shiftleft", value.cast("long"), n_bits)


def _is_bit_set(mask: Column | str, offset: Column | int) -> Column:
    return bit_get(mask, lit(offset)) == 1


def _null_if_missing(value: Column) -> Column:
    return when(~value.isin(*MISSING_VALUE_SPELLINGS), value)
