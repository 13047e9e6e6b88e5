"""Test CSV imports against Python's csv reader. The malformed records are synthetic test data."""

import csv
import io
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from leasemart.jobs.csv_import import (
    csv_import_lead_insight,
    csv_import_rejects,
    import_files,
    import_uploads,
    rejects_table_name,
)
from leasemart.plans.marts import LEAD_INSIGHT, MARTS
from leasemart.sources.crm import read_table
from leasemart.sources.csv_uploads import MISSING_VALUE_SPELLINGS, read_file_records
from leasemart.storage.scratch import ScratchFolder
from leasemart.storage.store import TableStore
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.extracts import read_rows


def parse_value(text: str, column_name: str, data_type: str):
    """Parse text as the mart column's data type, raising if the value is invalid."""
    if text in MISSING_VALUE_SPELLINGS:
        return None
    if data_type == "string":
        assert column_name == "text" or len(text) <= 255
        return text
    if data_type == "boolean":
        return {"1": True, "true": True, "0": False, "false": False}[text.lower()]
    if data_type == "date":
        return datetime.strptime(text, "%Y-%m-%d").date()
    if data_type == "timestamp_ntz":
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if data_type in ("int", "bigint"):
        return int(re.sub(r"\.0$", "", text))
    hours = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    assert abs(hours) < 10_000
    return hours


def reference_import(records: list[dict], mart) -> tuple[list[tuple], list[tuple]]:
    """Import records in plain Python and return the valid rows and the rejected records."""
    rows_by_id, rows_without_id, rejects = {}, [], []
    for record in sorted(
        (record for record in records if record["mart"] == mart.name),
        key=lambda record: record["record_id"],
    ):
        header, fields = (
            next(csv.reader(io.StringIO(record[part], newline="")))
            for part in ("header_line", "record_text")
        )
        raw_values, row = dict(zip(header, fields)), []
        try:
            for field in mart.schema:
                row.append(
                    parse_value(
                        raw_values.get(field.name, ""),
                        field.name,
                        field.dataType.simpleString(),
                    )
                )
        except (AssertionError, ArithmeticError, KeyError, ValueError):
            row = None
        if len(fields) > len(header):
            rejects.append((record["record_id"], "malformed", None))
        elif row is None:
            rejects.append((record["record_id"], "bad_value", field.name))
        elif row[0] is None:
            rows_without_id.append(row)
        elif rows_by_id.setdefault(row[0], row) is not row:
            rejects.append((record["record_id"], "repeated_id", None))
    numbered = [
        (row_id, *row[1:])
        for row_id, row in enumerate(rows_without_id, max(rows_by_id, default=0) + 1)
    ]
    return [*rows_by_id.values(), *numbered], rejects


def make_csv_records(header: str, *record_texts: str) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "mart": "lead_insight",
            "header_line": header,
            "record_text": text,
        }
        for record_id, text in enumerate(record_texts)
    ]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_sample_uploads_match_reference_import(spark, data_dir, tmp_path, mart):
    source_dir = data_dir / "sf0.1"
    store = TableStore(spark, tmp_path)
    valid_rows, rejects = reference_import(read_rows(source_dir, "csv_records"), mart)
    assert_same_rows(
        import_uploads(
            read_table(spark, source_dir, "csv_records"), mart, store
        ).collect(),
        valid_rows,
    )
    assert_same_rows(
        collect_sorted_rows(
            store.read(rejects_table_name(mart)), "record_id", "reason", "column_name"
        ),
        rejects,
    )
    dry_run_df = csv_import_rejects(spark, source_dir).filter(f"mart = '{mart.name}'")
    assert_same_rows(
        collect_sorted_rows(dry_run_df, "record_id", "reason", "column_name"), rejects
    )


def test_preserves_quotes_whitespace_and_long_text(spark, extract):
    long_text = 'a ""quoted"", long remark\n' * 20_000
    records = make_csv_records(
        'remark,"id",text,Source,source,source',
        'x,1,"one, ""two""\r\nthree\\",no, 007 ,second',
        'x,2.0,"NULL",,5" pipe',
        'x,3,"closed" early',
        f'x,4,"{long_text}"',
        "",
    )
    assert collect_sorted_rows(
        csv_import_lead_insight(spark, extract(csv_records=records)),
        "id",
        "text",
        "source",
    ) == [
        (1, 'one, "two"\r\nthree\\', " 007 "),
        (2, None, '5" pipe'),
        (3, "closed early", None),
        (4, long_text.replace('""', '"'), None),
        (5, None, None),
    ]


def test_rejected_records_report_first_validation_error(spark, extract):
    cases = {
        "1,2147483647,2024-02-29 23:59:59,TRUE,9999.9999994": None,
        "2,,,,1e-05," + "👍" * 255: None,
        '3,"never closed': ("malformed", None),
        '"': ("malformed", None),
        '3,,,,,"doubled at the end""': ("malformed", None),
        "3,bad,,,,,": ("malformed", None),
        "3,2147483648": ("bad_value", "state"),
        "3,7.5,never": ("bad_value", "state"),
        "3, 7": ("bad_value", "state"),
        "3,,2023-02-29 00:00:00": ("bad_value", "lead_created_at"),
        "3,,2023-02-28": ("bad_value", "lead_created_at"),
        "3,,,yes": ("bad_value", "is_expired"),
        "3,,,,-9999.9999995": ("bad_value", "deal_time_used"),
        "3,,,,inf": ("bad_value", "deal_time_used"),
        "3,,,,inf," + "x" * 256: ("bad_value", "source"),
        "3": None,
        "3.0": ("repeated_id", None),
    }
    records = make_csv_records(
        "id,state,lead_created_at,is_expired,deal_time_used,source", *cases
    )
    records.append(
        {
            "record_id": 99,
            "mart": "Lead_Insight",
            "header_line": "id",
            "record_text": '"',
        }
    )
    expected = [
        (record_id, *rejection)
        for record_id, rejection in enumerate(cases.values())
        if rejection
    ]
    rejects_df = csv_import_rejects(spark, extract(csv_records=records))
    assert_same_rows(
        collect_sorted_rows(rejects_df, "record_id", "reason", "column_name"),
        [*expected, (99, "unknown_mart", None)],
    )


def test_imports_files_with_different_headers_in_order(spark, tmp_path):
    first_file = tmp_path / "b.csv"
    second_file = tmp_path / "a.csv"
    first_file.write_text(
        ',lead_id,text\n0,7.0,"two\nlines, ""quoted"""\n1,8,N/A\n2,9,x,surplus\n'
    )
    second_file.write_text("lead_id,id\n10,5\n11,5\nten,6\n12\n")
    store = TableStore(spark, tmp_path / "marts")
    assert collect_sorted_rows(
        import_files([first_file, second_file], LEAD_INSIGHT, store),
        "id",
        "lead_id",
        "text",
    ) == [
        (5, 10, None),
        (6, 7, 'two\nlines, "quoted"'),
        (7, 8, None),
        (8, 12, None),
    ]
    assert collect_sorted_rows(
        store.read(rejects_table_name(LEAD_INSIGHT)), "reason"
    ) == [("bad_value",), ("malformed",), ("repeated_id",)]


def test_rejects_file_with_unclosed_quote_and_leaves_mart_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path / "marts")
    upload_file = tmp_path / "upload.csv"
    upload_file.write_text("id,text\n1,old\n")
    import_files([upload_file], LEAD_INSIGHT, store)
    upload_file.write_text('id,text\n1,"never closed\n2,swallowed\n')
    with pytest.raises(ValueError, match="upload.csv has an unpaired quote"):
        import_files([upload_file], LEAD_INSIGHT, store)
    assert collect_sorted_rows(store.read(LEAD_INSIGHT.name), "text") == [("old",)]


def import_folder(spark, folder, **contents: str) -> tuple[list[tuple], list[tuple]]:
    """Write and import CSV files. Return the valid rows and each rejected record's reason and first field."""
    (folder / "upload").mkdir()
    for name, content in contents.items():
        (folder / "upload" / f"{name}.csv").write_bytes(content.encode())
    store = TableStore(spark, folder / "marts")
    valid_df = import_files([folder / "upload"], LEAD_INSIGHT, store)
    rejects_df = store.read(rejects_table_name(LEAD_INSIGHT)).selectExpr(
        "reason", "values[0]"
    )
    return collect_sorted_rows(valid_df, "id", "lead_id", "text"), collect_sorted_rows(
        rejects_df
    )


def test_manually_edited_files_use_same_rules_as_uploaded_records(spark, tmp_path):
    valid_rows, rejects = import_folder(
        spark,
        tmp_path,
        plain="id,lead_id\n1,100\n3,300,,extra\n",
        swapped="\ufefflead_id,id\r\n\r\n200,2\r\n",
        inch='id,text\n4,5" pipe',
        two_unclosed='id,text\n5,"open\n6,swallowed\n7,"open again\n8,fine\n',
    )
    assert valid_rows == [
        (1, 100, None),
        (2, 200, None),
        (4, None, '5" pipe'),
        (8, None, "fine"),
    ]
    assert rejects == [("malformed", "3"), ("malformed", "5")]


def test_parses_quoted_fields_across_partition_boundaries(spark, tmp_path):
    rng = random.Random(1)
    characters = ['"', ",", "\n", "\r\n", "a"]
    texts = [
        "".join(rng.choices(characters, k=rng.choice([1, 5, 300]))) for _ in range(90)
    ]
    rows = [(row_id, row_id, text) for row_id, text in enumerate(texts)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("before", "id", "lead_id", "text"), *((row[2], *row) for row in rows)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    valid_rows, rejects = import_folder(session, tmp_path, large=buffer.getvalue())
    assert_same_rows(valid_rows, rows)
    assert not rejects


def test_rejects_file_without_header(spark, tmp_path):
    with pytest.raises(ValueError, match="has no header"):
        import_folder(spark, tmp_path, blank="\n")


def test_preserves_record_positions_and_materializes_lines_once(
    spark, tmp_path, monkeypatch
):
    rng, expected = random.Random(1), []
    for name, n_records in (("a", 3), ("b", 400), ("c", 70)):
        newline_counts = rng.choices([0, 1, 63, 64, 150], [40, 5, 1, 1, 1], k=n_records)
        records = [
            f'{row_id},"' + '""\n' * n_newlines + 'x"'
            for row_id, n_newlines in enumerate(newline_counts)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([f"id,{name}", *records]))
        expected += [
            (position, f"id,{name}", record)
            for position, record in enumerate(records, 1)
        ]

    def spy_keep(scratch, df):
        materialized_df = original_keep(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    original_keep = ScratchFolder.keep
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    monkeypatch.setattr(ScratchFolder, "keep", spy_keep)
    with ScratchFolder(session) as scratch:
        records_df = read_file_records(session, [tmp_path], scratch)
        assert_same_rows(
            collect_sorted_rows(
                records_df, "record_id.position", "header_line", "record_text"
            ),
            expected,
        )
    assert sum(n_rows >= len(expected) for n_rows in row_counts) == 1
