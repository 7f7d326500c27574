import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    get_physical_plan,
    create_raw_df,
    report,
    collect_rows,
    track_rows_read,
)
from tollgate.feeds.incidents import INCIDENTS, refine_reports
from tollgate.operators import quality
from tollgate.sources.datasets import read_table

CHECKS = INCIDENTS.suite.checks


@pytest.mark.parametrize(
    ("damage", "failures"),
    [
        (lambda df: df, []),
        (lambda df: df.limit(0), []),
        (lambda df: df.select(*reversed(df.columns)), []),
        (lambda df: df.withColumn("location", F.lit("")), ["column_set"]),
        (lambda df: df.withColumn("latitude", F.lit(1.0)), ["column_type:latitude"]),
        (
            lambda df: df.drop("address"),
            ["column_set", "column_type:address", "not_null:address"],
        ),
    ],
    ids=[
        "sound",
        "empty",
        "reordered",
        "extra column",
        "double latitude",
        "no address",
    ],
)
def test_modified_batch_fails_only_expected_checks(spark, damage, failures):
    results_df = quality.evaluate_checks(
        damage(refine_reports(create_raw_df(spark, report()))), CHECKS
    )
    success_by_check = dict(
        collect_rows(results_df.select(quality.check_label(), "success"))
    )
    assert len(success_by_check) == 13
    assert [
        label for label, success in success_by_check.items() if success is not True
    ] == failures


def test_empty_string_is_not_counted_as_null(spark):
    df = create_df(spark, [("",), (None,), ("a",), ("a",)], "address string")
    results_df = quality.evaluate_checks(df, [quality.expect_not_null("address")])
    assert collect_rows(results_df) == [
        ("not_null", "address", False, "0", "1", 4, 1, 25.0)
    ]


def test_non_exact_column_set_allows_extra_columns():
    check = quality.expect_column_set(["a"], exact=False)
    assert check.inspect({"a": "int", "b": "int"}).success
    assert not check.inspect({"b": "int"}).success


def test_null_check_result_fails_quality_gate(spark):
    results_df = create_df(
        spark, [("a", True), ("a", None), ("b", True)], "batch string, success boolean"
    )
    assert collect_rows(quality.quality_gate(results_df, ["batch"])) == [
        ("a", False),
        ("b", True),
    ]


def test_suite_uses_single_scan_with_column_pruning(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "warehouse_incidents")
    plan = get_physical_plan(quality.evaluate_checks(df, CHECKS))
    assert plan.count("FileScan") == 1
    assert "published_date#" not in plan


def test_suite_round_trips_through_json():
    serialized = json.dumps(INCIDENTS.suite.to_dict())
    assert quality.Suite.from_dict(json.loads(serialized)) == INCIDENTS.suite


def test_find_all_null_columns_ignores_partially_null_columns(spark):
    df = create_df(spark, [(1, None, None), (None, 2, None)], "a int, b int, c int")
    assert quality.find_all_null_columns(df, ["a", "b"]) == []
    assert quality.find_all_null_columns(df, ["a", "c"]) == ["c"]


@pytest.mark.parametrize(
    ("rows", "missing"),
    [
        ([], ["b", "a"]),
        ([(None, None)] * 2, ["b", "a"]),
        ([(None, None), ("", None), ("", None)], ["b"]),
        ([(None, float("nan")), *[(None, None)] * 50, ("", None)], []),
    ],
    ids=["no rows", "only nulls", "empty text", "NaN and a value in the last row"],
)
def test_find_all_null_columns_treats_only_null_as_missing(spark, rows, missing):
    df = create_df(spark, rows, "a string, b double")
    assert quality.find_all_null_columns(df, ["b", "a"]) == missing


def test_find_all_null_columns_avoids_second_full_scan(spark):
    df = spark.range(800, numPartitions=8).withColumn(
        "gone", F.lit(None).cast("string")
    )
    tracked_df, rows_read = track_rows_read(df)
    assert quality.find_all_null_columns(tracked_df, ["id", "gone"]) == ["gone"]
    assert 800 <= rows_read.value <= 900
