"""End-to-end pipeline tests on a synthetic corpus that includes rows for each filter stage to drop."""

import numpy as np

from corpus_pipeline import STAGES, run
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(500, 30)


def write_corpus(spark, output_dir, rows: list[tuple]) -> None:
    docs_df = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA), "lang_pred"
    )
    docs_df.coalesce(2).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")


def test_stages_drop_expected_rows_and_pack_the_rest(spark, tmp_path, ids_of):
    clean_rows = [(i, generate_text(i, 80), "aa") for i in range(60)] + [
        (None, generate_text(60, 80), None),
        (5, generate_text(61, 30_000), "aa"),
    ]
    dropped_by_stage = [
        [
            (100, None, "aa"),
            (101, "", "aa"),
            (102, "12 34", "aa"),
            (103, generate_text(1, 80, "xq zw fj"), None),
        ],
        [
            clean_rows[0],
            (110, clean_rows[1][1], "aa"),
            (111, f"{clean_rows[2][1]} kalo", "aa"),
        ],
        [(120, f"{generate_text(70, 80)} {BENCHMARK_TEXT}", "aa")],
    ]
    write_corpus(spark, tmp_path, sum(dropped_by_stage, clean_rows))
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs_df, tmp_path).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        if stage_number < len(STAGES):
            assert docs_df.dtypes == input_dtypes
            assert_same_rows(
                collect_sorted_rows(docs_df, "doc_id", "text", "lang"),
                sum(dropped_by_stage[stage_number:], clean_rows),
            )

    packed_tokens = [
        (row.doc_id, token)
        for row in docs_df.collect()
        for token in np.frombuffer(row.token_ids, "<u4").tolist()
    ]
    assert_same_rows(
        packed_tokens,
        [(doc_id, token) for doc_id, text, _ in clean_rows for token in ids_of(text)],
    )


def test_empty_corpus_yields_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert run(spark, tmp_path).isEmpty()
