from datetime import date, timedelta

import pytest

from tests.support import create_df, track_rows_read
from tollgate.plans.extracts import DataFrameSource

SCHEMA = "run_date string, address string"


def test_land_writes_and_counts_records_in_single_pass(spark, root):
    counts_by_date = {
        f"{date(2024, 1, 1) + timedelta(day):%Y%m%d}": 1 + day % 7 for day in range(47)
    }
    rows = [
        (run_date, None)
        for run_date, count in counts_by_date.items()
        for _ in range(count)
    ]
    tracked_df, rows_read = track_rows_read(
        create_df(spark, rows, SCHEMA).repartition(2)
    )
    assert (
        DataFrameSource(tracked_df).land(spark, root, list(counts_by_date))
        == counts_by_date
    )
    assert rows_read.value == len(rows)


@pytest.mark.parametrize(
    "expected", [{}, {"20240103": 0}, {"20240101": 3, "20240103": 0}]
)
def test_land_counts_only_requested_dates_including_empty_ones(spark, root, expected):
    rows = [
        ("20240101", "A"),
        ("20240101", "A"),
        ("20240101", None),
        ("20240102", ""),
        (None, "B"),
    ]
    assert (
        DataFrameSource(create_df(spark, rows, SCHEMA)).land(
            spark, root, list(expected)
        )
        == expected
    )
