"""Test row numbering and serving for marts that are already materialized."""

import random

import pytest
from leasemart.operators import numbering
from leasemart.storage.scratch import ScratchFolder
from tests.comparing import assert_same_rows
from tests.extracts import at, table


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_stored_rows_are_numbered_without_gaps_across_ranges(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 150)
    rng = random.Random(0)
    a_values = [-(2**63), 1, 1, 1, 2**63 - 1, None]
    b_values = [None, *range(300)]
    rows = [(rng.choice(a_values), rng.choice(b_values)) for _ in range(n_rows)]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value or 0) for value in row]
    )
    with ScratchFolder(spark) as scratch:
        numbered_df = numbering.number_stored_rows(
            scratch.keep(spark.createDataFrame(rows, "a long, b long")), ["a", "b"]
        )
        assert_same_rows(
            numbered_df.collect(),
            [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
        )
