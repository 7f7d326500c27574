import math

import numpy as np
import pytest

from tests.support import at, evaluate
from tollgate.functions.parsing import parse_float, parse_time
from tollgate.functions.periods import month_label_of, run_start, time_bucket


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_time_accepts_only_iso_8601(spark, any_ansi_mode):
    expected = {
        "2023": at("2023-01-01"),
        "2023-09": at("2023-09-01"),
        " 2023-09-29 ": at("2023-09-29"),
        "2023-09-29T12": at("2023-09-29T12:00"),
        "2023-09-29T12Z": at("2023-09-29T12:00"),
        "2023-09-29T12+02:00": at("2023-09-29T10:00"),
        "2023-09-29 12-02": at("2023-09-29T14:00"),
        "2023-09-29 14:05": at("2023-09-29T14:05"),
        "2023-09-29T14:05Z": at("2023-09-29T14:05"),
        "2023-09-29T14:05+02:00": at("2023-09-29T12:05"),
        "2023-09-29T14:05:09.987654321Z": at("2023-09-29T14:05:09.987654"),
        "2023-12-31T23:30:00-06:00": at("2024-01-01T05:30"),
        "2024-02-29T00:00:00+0530": at("2024-02-28T18:30"),
        **dict.fromkeys(
            ["2023-02-30", "09/29/2023 02:05:09 PM", "12:30", "now", "", None]
        ),
        **dict.fromkeys(
            ["2023-09-29T14:05:09 Europe/Paris", "2023-09-29T25:00:00Z", "2023-9-1"]
        ),
    }
    assert evaluate(spark, parse_time, expected) == expected


def test_parse_float_rounds_to_nearest_float32(spark, any_ansi_mode):
    expected = {
        "30.274567": float(np.float32(30.274567)),
        " -30.5 ": -30.5,
        "3.05E1": 30.5,
        ".5": 0.5,
        "1e50": math.inf,
        "-Infinity": -math.inf,
        **dict.fromkeys(["30,5", "1.5f", "1_0", "0x1p3", "1.2.3", "n/a", "", None]),
    }
    actual = evaluate(spark, parse_float, [*expected, "NaN"])
    assert math.isnan(actual.pop("NaN"))
    assert actual == expected


def test_month_labels_are_unpadded_and_english(spark):
    expected = {
        at("2023-09-30T23:59"): "9.September",
        at("2023-10-01"): "10.October",
        None: None,
    }
    assert evaluate(spark, month_label_of, expected, "timestamp") == expected


def test_time_bucket_rounds_down_before_and_after_epoch(spark):
    expected = {
        at("1969-12-31T23:59:59.5"): -1,
        at("1970-01-01"): 0,
        at("1970-01-01T00:01"): 1,
    }
    assert (
        evaluate(spark, lambda ts: time_bucket(ts, 60), expected, "timestamp")
        == expected
    )


@pytest.mark.parametrize("text", ["20240230", "2024011", "2024-01-01", "../other", ""])
def test_run_start_rejects_invalid_run_dates(text):
    with pytest.raises(ValueError):
        run_start(text)
