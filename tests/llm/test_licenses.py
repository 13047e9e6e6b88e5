"""Tests for licence scanning against the reference SQL and on synthetic notices."""

import pytest

from leasemart.llm.license_templates import BASE_TEMPLATES, NOTICE_TEMPLATES, Template
from leasemart.llm.licenses import scan_licenses
from leasemart.llm.queries import document_licenses
from leasemart.llm.statements import BASE_LICENSE_STATEMENTS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT_GRANT_TEMPLATE = (
    "Permission is hereby granted, free of charge, to any {} obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without {}"
)


def test_base_statements_match_sql_on_sample(spark, sample_dir):
    licenses_df = document_licenses(spark, sample_dir)
    assert_matches_sql(
        licenses_df.drop("labels", "score"), BASE_LICENSE_STATEMENTS, sample_dir
    )
    assert ("", "gpl-3", 1.0) in collect_sorted_rows(
        licenses_df, "base_labels", "labels", "score"
    )


def test_base_statements_match_sql_on_edge_cases(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY-NC cc_by\x00nc, cc cc by nc",
        "ends with: under the",
        "MIT license opens the next one",
        "under the MIT licenses, éunder the mit license, under the new mit license, cc by nc",
        "APACHE LICENSE\nVersion 2.0 and Apache License, Version 20",
        f"{generate_text(1, 50_000)} under the MIT license",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        document_licenses(spark, tmp_path).drop("labels", "score"),
        BASE_LICENSE_STATEMENTS,
        tmp_path,
    )


def test_every_template_matches_its_own_text(spark):
    templates = (*BASE_TEMPLATES, *NOTICE_TEMPLATES)
    scanned_df = scan_licenses(
        documents(spark, [f"See below. {template.text}" for template in templates])
    )
    assert all(
        (row.doc_id, templates[row.doc_id].label, 2, 1.0) in row.notices
        for row in scanned_df.collect()
    )


def test_fuzzy_match_requires_exact_key_phrases(spark):
    texts = [
        MIT_GRANT_TEMPLATE.format("natural or legal entity", "restriction"),
        MIT_GRANT_TEMPLATE.format("person", "warranty"),
        "Permission is hereby granted, free of charge"
        + " blah" * 20
        + " without restriction",
        "GNU General Public License, version 2, but not 3",
    ]
    notices_by_doc = [
        row.notices
        for row in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    ]
    assert [[notice.label for notice in notices] for notices in notices_by_doc] == [
        ["mit"],
        [],
        [],
        ["gpl-2"],
    ]
    assert 0.6 < notices_by_doc[0][0].score < 1


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["cc by nc"] * 2, [None] * 2), "n_words"
    )
    assert (
        collect_sorted_rows(
            scan_licenses(docs_df), "n_words", "notices.label", "fields"
        )
        == [(3, ["cc-by-nc"], "mine")] * 2
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_rejects_template_missing_its_key_phrase(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(
            documents(spark, []), [Template("own", "use freely", ("sell freely",))]
        )
