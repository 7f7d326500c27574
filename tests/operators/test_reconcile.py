from tests.support import create_df, collect_rows
from tollgate.operators.reconcile import find_mismatched_keys

SCHEMA = "key string, a int, b int"


def test_detects_duplicate_and_null_position_mismatches_ignoring_row_order(spark):
    matching_rows = [("same", 1, 2), ("same", 3, None), (None, 1, 1)]
    stored = [
        *matching_rows,
        ("doubled", 1, 1),
        ("doubled", 1, 1),
        ("shifted", 1, None),
        ("gone", 1, 1),
    ]
    expected = [
        *reversed(matching_rows),
        ("doubled", 1, 1),
        ("shifted", None, 1),
        ("new", 1, 1),
    ]
    mismatches_df = find_mismatched_keys(
        create_df(spark, stored, SCHEMA), create_df(spark, expected, SCHEMA), "key"
    )
    assert collect_rows(mismatches_df) == [
        ("doubled", 2, 1, "different"),
        ("gone", 1, 0, "extra"),
        ("new", 0, 1, "missing"),
        ("shifted", 1, 1, "different"),
    ]
