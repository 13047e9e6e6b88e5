"""Test report parameters, side outputs, edge cases and results that can't be expressed in SQL."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import ParseException

from leasemart.audits.comments import CLEANED_COMMENTS, double_posted_comments
from leasemart.reports.charts import run_chart
from leasemart.reports.comments import staff_work_sessions
from leasemart.reports.deal_states import (
    MALFORMED_HISTORIES_TABLE,
    deal_state_transitions,
)
from leasemart.reports.lead_dashboard import lead_dashboard_summary
from leasemart.storage.store import TableStore
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.extracts import at, table


@pytest.fixture
def leads(spark):
    # The second source is a synthetic SQL injection payload for the tests.
    rows = [
        (1, "web", datetime(2024, 3, 10, 2, 30)),
        (2, "x' OR 'a' = 'a", datetime(2024, 3, 10, 3)),
        (3, None, None),
    ]
    return spark.createDataFrame(
        rows, "lead_id long, source string, lead_created_at timestamp_ntz"
    )


@pytest.mark.parametrize(
    "request_part", [{"dimensions": ["Source"]}, {"filters": {"1 = 1": ["x"]}}]
)
def test_rejects_unknown_columns(spark, empty_dir, request_part):
    with pytest.raises(ValueError, match="no column"):
        lead_dashboard_summary(spark, empty_dir, **request_part)


def test_charts_bind_parameters_and_allow_only_queries(spark, leads, tmp_path):
    with TableStore(spark, tmp_path).publishing() as marts:
        marts.replace("lead_insight", leads)
    chart_sql = "SELECT lead_id FROM {lead_insight} WHERE source <> :source; "
    assert collect_sorted_rows(
        run_chart(marts, chart_sql, {"source": "x' OR 'a' = 'a"})
    ) == [(1,)]
    assert collect_sorted_rows(
        run_chart(
            marts, chart_sql, {"source": "{lead_insight}"}, filters={"lead_id": [2, 3]}
        )
    ) == [(2,)]
    with pytest.raises(ParseException):
        run_chart(marts, "DROP TABLE lead_insight")
    with pytest.raises(ValueError, match="no mart has the column"):
        run_chart(marts, chart_sql, {"source": ""}, filters={"colour": ["red"]})


def test_malformed_state_histories_are_quarantined(spark, extract, tmp_path):
    # All histories except the first three are intentionally malformed.
    first = '{"state":1,"at":"2024-03-10 01:30:00"}'
    second = '{"at":"2024-03-10 04:00:00","by":7,"state":2}'
    histories = [
        f" [{first}, {second}] ",
        "[]",
        None,
        "",
        "null",
        first,
        f"[{first},{second}",
        f"[{first},{second}] and more",
        f'[{first},{second}],"x":1',
        f'[{first},{second}],"complete":true}} junk',
        f'[{first},{second}],"seal":"0"}} junk',
        f'[],"entries":[{first},{second}]',
        f"[{first},{second},null]",
        f"[{first},{second},7]",
        f"[{first},{second}]".replace('"', "'"),
        f"[{first},{second}]".replace(":2}", ":2.5}"),
        f"[{first},{second}]".replace(":2}", ':"2"}'),
        f"[{first},{second.replace('03-10', '02-30')}]",
        f"[{first},{second.replace(' 04', 'T04')}]",
        f"[{first},{second.replace('state', 'State')}]",
    ]
    source_dir = extract(deals=table("id state_flows", *enumerate(histories)))
    assert collect_sorted_rows(deal_state_transitions(spark, source_dir, tmp_path)) == [
        (1, 2, 1, 1, 2.5, 1.0)
    ]
    assert_same_rows(
        TableStore(spark, tmp_path).read(MALFORMED_HISTORIES_TABLE).collect(),
        list(enumerate(histories))[3:],
    )


def test_gap_equal_to_timeout_continues_session(spark, extract):
    hours = [23.5, 24, 24, 24.5, 25.001]
    comments = table(
        "id user_id created_at",
        *((comment_id, 7, at(hour)) for comment_id, hour in enumerate(hours)),
    )
    sessions_df = staff_work_sessions(spark, extract(deal_comments=comments))
    assert collect_sorted_rows(sessions_df) == [
        (7, at(23.5), at(24.5), 4, 0),
        (7, at(25.001), at(25.001), 1, 0),
    ]


def test_only_exact_duplicates_are_double_posts(spark, extract, tmp_path):
    comments = table(
        "id text status created_at",
        (1, "a", None, at(0)),
        (2, "a", "", at(0)),
        (3, None, "a", at(0)),
        (4, "a", "null", at(0)),
        (5, "a", None, at(0).replace(microsecond=1)),
        (6, "a", None, at(0)),
    )
    assert collect_sorted_rows(
        double_posted_comments(spark, extract(deal_comments=comments), tmp_path)
    ) == [(6, 1, None, 2)]
    assert collect_sorted_rows(
        TableStore(spark, tmp_path).read(CLEANED_COMMENTS), "id"
    ) == [(1,), (2,), (3,), (4,), (5,)]
