"""Test the models on held-out sample data and on edge-case inputs."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from leasemart.models.comment_status import (
    STATUSES,
    comment_status_model,
    suggest_statuses,
)
from leasemart.models.deal_outlook import (
    close_time_model,
    deal_win_model,
    predict_close_hours,
    score_win_probability,
)
from leasemart.models.lead_forecast import lead_volume_forecast
from leasemart.models.loss_reasons import NO_TEXT, OTHER_REASON, loss_reason_topics
from leasemart.models.staff_segments import (
    SEGMENTS_TABLE,
    STATUS_BY_SHARE_COLUMN,
    staff_work_segments,
)
from leasemart.models.training import LEAD_LABELS, QUALITY_TABLE, load_model
from leasemart.sql_specs import load_sql_spec
from leasemart.storage.store import TableStore
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.extracts import at, read_rows, table


@pytest.fixture
def strange_leads(spark):
    rows = [
        (*[None] * len(LEAD_LABELS), None),
        (*["never seen 👍"] * len(LEAD_LABELS), 2**40),
    ]
    return spark.createDataFrame(
        rows,
        ", ".join(f"{name} string" for name in LEAD_LABELS) + ", lead_user_id long",
    )


def labelled_deals_sql(
    label_expr: str, label_column: str, unlabelled_split: str
) -> str:
    split_expr = f"CASE WHEN ({label_expr}) IS NULL THEN '{unlabelled_split}' WHEN lead_id % 5 = 0 THEN 'test' ELSE 'train' END"
    return f"SELECT deal_id, {split_expr} AS split, {label_expr} AS {label_column} FROM ({load_sql_spec('deal_time_to_close')})"


def test_win_model_ranks_held_out_deals(spark, data_dir, tmp_path, strange_leads):
    source_dir = data_dir / "sf0.01"
    store = TableStore(spark, tmp_path)
    scored_df = deal_win_model(spark, source_dir, tmp_path)
    assert_matches_sql(
        scored_df.drop("win_probability"),
        labelled_deals_sql("(outcome = 'win')::INT", "label", "open"),
        source_dir,
    )

    test_set = scored_df.where("split = 'test'").toPandas()
    won_scores, lost_scores = (
        test_set.win_probability[test_set.label == label].to_numpy() for label in (1, 0)
    )
    area_under_roc = (np.sign(won_scores[:, None] - lost_scores).mean() + 1) / 2
    assert area_under_roc >= 0.65
    assert test_set.win_probability.mean() == pytest.approx(
        test_set.label.mean(), abs=0.08
    )
    assert store.read(QUALITY_TABLE).first().area_under_roc == pytest.approx(
        area_under_roc, abs=0.005
    )
    assert all(
        0 < row.win_probability < 1
        for row in score_win_probability(load_model(store), strange_leads).collect()
    )


def test_close_time_model_beats_median_baseline(
    spark, data_dir, tmp_path, strange_leads
):
    source_dir = data_dir / "sf0.01"
    store = TableStore(spark, tmp_path)
    predictions_df = close_time_model(spark, source_dir, tmp_path)
    expected_sql = labelled_deals_sql(
        "if(deal_time_used >= 0, deal_time_used, NULL)", "actual_hours", "unknown"
    )
    assert_matches_sql(predictions_df.drop("predicted_hours"), expected_sql, source_dir)

    deals = predictions_df.toPandas()
    test_set = deals[deals.split == "test"]
    median = deals.actual_hours[deals.split == "train"].median()
    error, baseline_error = (
        np.abs(np.log1p(pred) - np.log1p(test_set.actual_hours)).mean()
        for pred in (test_set.predicted_hours, median)
    )
    assert error <= 0.85 * baseline_error
    assert store.read(QUALITY_TABLE).first().log_error == pytest.approx(error)
    assert all(
        0 <= row.predicted_hours < math.inf
        for row in predict_close_hours(load_model(store), strange_leads).collect()
    )


def test_status_model_classifies_held_out_comments(spark, data_dir, tmp_path):
    comments = comment_status_model(spark, data_dir / "sf0.01", tmp_path).toPandas()
    test_set = comments[comments.split == "test"]
    assert len(comments) == len(read_rows(data_dir / "sf0.01", "deal_comments"))
    assert (test_set.label == test_set.predicted_status).mean() >= 0.72

    texts_df = spark.createDataFrame(
        [
            (None,),
            ("",),
            ("ไม่เคยเห็น 👍",),
            ("zzz " * 50_000 + "Rent is too high for them.",),
        ],
        "text string",
    )
    predicted_statuses = [
        row.predicted_status
        for row in suggest_statuses(
            load_model(TableStore(spark, tmp_path)), texts_df
        ).collect()
    ]
    assert set(predicted_statuses) <= set(STATUSES) and predicted_statuses[-1] == "lose"


def test_status_model_learns_from_single_occurrence_token(spark, extract):
    # These comments are synthetic test data.
    rows = [
        *[(1, "note", "called again")] * 20,
        (2, "lose", "bankrupt"),
        (3, None, "Bankrupt!"),
    ]
    comments = table(
        "id deal_id status text",
        *((comment_id, *row) for comment_id, row in enumerate(rows)),
    )
    predictions_df = comment_status_model(spark, extract(deal_comments=comments))
    assert collect_sorted_rows(
        predictions_df.where("label IS NULL"), "predicted_status"
    ) == [("lose",)]


def test_forecast_uses_full_history(spark, extract):
    leads = table(
        "id created_at",
        *((day, at(24 * day)) for day in [*range(300, 1_100), 0, 1_500]),
    )
    forecast_df = lead_volume_forecast(
        spark, extract(leads=leads), half_life_days=2_000
    )
    assert all(
        forecast > 0 for (forecast,) in collect_sorted_rows(forecast_df, "forecast")
    )


def test_forecast_beats_mean_baseline(spark, data_dir, tmp_path):
    forecasts = (
        lead_volume_forecast(spark, data_dir / "sf0.1", tmp_path)
        .toPandas()
        .fillna({"source": "(null)"})
    )
    leads = pd.DataFrame(read_rows(data_dir / "sf0.1", "leads")).fillna(
        {"source": "(null)"}
    )
    start = pd.Timestamp(forecasts.lead_date.min())
    baseline = (
        leads[
            leads.created_at.between(start - timedelta(28), start, "left")
        ].source.value_counts()
        / 28
    )
    error, baseline_error = (
        (pred - forecasts.n_leads).abs().sum()
        for pred in (forecasts.forecast, forecasts.source.map(baseline).fillna(0))
    )

    assert (len(forecasts), forecasts.n_leads.sum()) == (
        28 * leads.source.nunique(),
        (leads.created_at >= start).sum(),
    )
    assert error <= 0.9 * baseline_error
    assert TableStore(spark, tmp_path).read(QUALITY_TABLE).first()[1:] == pytest.approx(
        (error, baseline_error)
    )


def test_forecast_has_no_leakage_from_test_period(spark, extract):
    forecast_df = lead_volume_forecast(
        spark,
        extract(leads=table("id created_at", (1, at(0)), (2, at(100)), (3, None))),
    )
    assert collect_sorted_rows(forecast_df, "forecast") == [(0.0,)] * 28


def test_segments_explain_sufficient_variance(spark, data_dir, tmp_path):
    users = staff_work_segments(spark, data_dir / "sf0.01", tmp_path).toPandas()
    features = users[list(STATUS_BY_SHARE_COLUMN)]
    inertia = (
        ((features - features.groupby(users.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.65 * ((features - features.mean()) ** 2).to_numpy().sum()
    assert set(users.segment) == {0, 1, 2, 3}
    assert users.groupby(list(STATUS_BY_SHARE_COLUMN)).segment.nunique().max() == 1
    assert (
        dict(
            collect_sorted_rows(
                TableStore(spark, tmp_path).read(SEGMENTS_TABLE), "segment", "n_users"
            )
        )
        == users.segment.value_counts().to_dict()
    )


@pytest.mark.parametrize("statuses", [["win"], ["win", "win", None]])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(
    spark, extract, statuses
):
    comments = [
        {"id": user_id, "user_id": user_id, "status": status}
        for user_id, status in enumerate(statuses)
    ]
    profiles = set(
        collect_sorted_rows(
            staff_work_segments(spark, extract(deal_comments=comments)),
            "win_share",
            "segment",
        )
    )
    assert (
        len(profiles) == len({segment for _, segment in profiles}) == len(set(statuses))
    )


def count_loss_reasons(spark, extract, comments: list[tuple]) -> dict[str, int]:
    source_dir = extract(
        leads=table("id category", (1, "food")),
        deals=table("id lead_id", (1, 1)),
        deal_comments=table(
            "id deal_id status text",
            *((comment_id, 1, *row) for comment_id, row in enumerate(comments)),
        ),
    )
    return dict(
        collect_sorted_rows(
            loss_reason_topics(spark, source_dir).where("category = 'food'"),
            "reason",
            "n_comments",
        )
    )


def test_loss_reasons_exclude_phrases_common_to_all_statuses(spark, extract):
    # These comments are synthetic test data.
    comments = [
        *[("lose", "Rent is too high. Call after lunch.")] * 5,
        *[("lose", "Chose another site!")] * 3,
        ("lose", "They say the deposit is too high"),
        ("lose", "Call after lunch."),
        ("lose", None),
        *[("note", "Call after lunch.")] * 40,
    ]
    expected = {
        "rent is too high": 6,
        "chose another site": 3,
        OTHER_REASON: 1,
        NO_TEXT: 1,
    }
    assert count_loss_reasons(spark, extract, comments) == expected


def test_detects_rare_unspaced_and_single_word_loss_reasons(spark, extract):
    # These comments are synthetic test data.
    comments = [
        *[("lose", "Rent is too high")] * 1_000,
        *[("lose", "Owner moved abroad")] * 3,
        *[("lose", "Bankrupt.")] * 3,
        *[("lose", "ค่าเช่าแพงเกินไป")] * 3,
        ("lose", "ลูกค้าบอกว่าแพงเกินไปมาก"),
        *[("note", "Call after lunch")] * 9_000,
    ]
    expected = {
        "rent is too high": 1_000,
        "owner moved abroad": 3,
        "bankrupt": 3,
        "ค่าเช่าแพงเกินไป": 4,
    }
    assert count_loss_reasons(spark, extract, comments) == expected
