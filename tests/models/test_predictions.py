"""Evaluate each model against a simple baseline on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    at,
    make_incident,
    create_raw_df,
    report,
    collect_rows,
    create_warehouse_df,
)
from tollgate.analytics.workload import get_cleared_incidents
from tollgate.feeds.incidents import ISSUE, PUBLISHED, STATUS_TIME, refine_reports
from tollgate.models import queries
from tollgate.models.clearance import (
    DEFAULT_SECONDS,
    predict_clearance,
    train_clearance_model,
)
from tollgate.models.forecast import backtest
from tollgate.models.issue import predict_issue, train_issue_model
from tollgate.sources.datasets import read_table


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(data_root, request):
    return str(data_root / request.param)


def test_clearance_model_beats_per_issue_median_baseline(spark, folder):
    assert_beats_median_baseline(spark, folder)


def test_clearance_model_handles_high_cardinality_issues(spark, root):
    rng = np.random.default_rng(0)
    log_means, rows = rng.normal(8, 0.8, 5_000), []
    for i, issue in enumerate(rng.integers(0, len(log_means), 60_000)):
        published_at = at("2019-01-01") + timedelta(minutes=44 * i)
        closed_at = published_at + timedelta(
            seconds=round(np.exp(rng.normal(log_means[issue], 0.3)))
        )
        overrides = {ISSUE: f"Issue {issue}", STATUS_TIME: closed_at}
        rows.append(make_incident(f"TR{i}", published_at, **overrides))
    create_warehouse_df(spark, rows).write.parquet(
        f"{root}/warehouse_incidents.parquet"
    )
    assert_beats_median_baseline(spark, root)


def assert_beats_median_baseline(spark, data_dir):
    cleared_df = get_cleared_incidents(
        read_table(spark, data_dir, "warehouse_incidents")
    ).where("seconds > 0")
    train_pdf = cleared_df.where(f"year({PUBLISHED}) < 2023").toPandas()
    test_pdf = queries.predict_clearance_time(spark, data_dir).toPandas()
    medians = (
        test_pdf[ISSUE]
        .map(train_pdf.groupby(ISSUE).seconds.median())
        .fillna(train_pdf.seconds.median())
    )

    def mean_absolute_log_error(predicted):
        return np.abs(np.log(predicted / test_pdf.actual_seconds)).mean()

    assert len(train_pdf) + len(test_pdf) == cleared_df.count()
    assert mean_absolute_log_error(
        test_pdf.predicted_seconds
    ) < mean_absolute_log_error(medians)


def test_issue_accuracy_beats_majority_class_baseline_by_five_points(spark, folder):
    test_pdf = (
        queries.predict_missing_issue(spark, folder)
        .dropna(subset=["actual_issue"])
        .toPandas()
    )
    baseline_accuracy = test_pdf.actual_issue.value_counts(normalize=True).max()
    assert (
        test_pdf.predicted_issue == test_pdf.actual_issue
    ).mean() >= baseline_accuracy + 0.05


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, folder):
    incidents_pdf = read_table(spark, folder, "warehouse_incidents").toPandas()
    daily_counts = (
        incidents_pdf.groupby([ISSUE, incidents_pdf[PUBLISHED].dt.date])
        .size()
        .to_dict()
    )
    test_pdf = queries.forecast_daily_counts(spark, folder).toPandas()
    issue_days = list(zip(test_pdf[ISSUE], test_pdf.incident_day))

    def get_lagged_counts(weeks):
        lag = timedelta(weeks=weeks)
        return pd.Series(
            [daily_counts.get((issue, day - lag), 0) for issue, day in issue_days]
        )

    def total_absolute_error(forecast):
        return (forecast - test_pdf.actual_count).abs().sum()

    assert total_absolute_error(get_lagged_counts(0)) == 0
    assert total_absolute_error(test_pdf.forecast_count) <= total_absolute_error(
        sum(map(get_lagged_counts, range(1, 9))) / 8
    )


def test_backtest_does_not_leak_held_out_data(spark):
    start = at("2023-01-02")
    train_rows = [
        make_incident("a", start + timedelta(day))
        for day in range(56)
        for _ in range(3)
    ]
    test_rows = [make_incident("b", start + timedelta(83), issue_reported="New")] * 9
    test_rows.append(make_incident("c", start + timedelta(56)))
    forecast_df = backtest(create_warehouse_df(spark, [*train_rows, *test_rows]))
    assert collect_rows(forecast_df) == [
        ("Minor Crash", date(2023, 2, 27) + timedelta(day), int(day == 0), 3.0)
        for day in range(28)
    ]


def test_edge_case_rows_get_valid_deterministic_predictions(spark, awkward_dir):
    first_run, second_run = (
        collect_rows(
            queries.predict_clearance_time(spark, awkward_dir), "predicted_seconds"
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert first_run and all(0 < seconds < np.inf for (seconds,) in first_run)


def test_predicts_known_issue_for_all_null_report(spark, root):
    train_rows = [
        report(issue_reported=" FIRE "),
        report(issue_reported="STALL", address="XR-41 SB"),
    ]
    train_issue_model(
        refine_reports(create_raw_df(spark, *train_rows, train_rows[0], {})), root
    )
    unlabelled_df = refine_reports(
        create_raw_df(spark, {}, report(issue_reported=None, address="XR-9 SB"))
    )
    actual = collect_rows(
        predict_issue(unlabelled_df, root), "address", "predicted_issue"
    )
    assert actual == [(None, "Fire"), ("Xr-9 Sb", "Stall")]


def test_models_fall_back_to_defaults_without_training_data(spark, root):
    df = create_warehouse_df(spark, [make_incident("a", at("2023-01-01"))])
    train_clearance_model(get_cleared_incidents(df.limit(0)), f"{root}/clearance")
    train_issue_model(df.limit(0), f"{root}/issue")
    assert (
        predict_clearance(df, f"{root}/clearance").first().predicted_seconds
        == DEFAULT_SECONDS
    )
    assert predict_issue(df, f"{root}/issue").first().predicted_issue is None
