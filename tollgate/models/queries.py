"""Queries that train each model on a dataset's earlier rows and apply it to the later ones."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.analytics.workload import get_cleared_incidents
from tollgate.feeds.incidents import ID, ISSUE, PUBLISHED, STATUS_TIME, refine_reports
from tollgate.models.clearance import predict_clearance, train_clearance_model
from tollgate.models.forecast import backtest
from tollgate.models.issue import issue_label, predict_issue, train_issue_model
from tollgate.models.zones import zone_centres
from tollgate.session import work_folder
from tollgate.sources.datasets import read_table


def predict_clearance_time(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2023, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return predicted and actual clearance times for held-out incidents."""
    incidents = read_table(spark, data_dir, "warehouse_incidents")
    cleared = get_cleared_incidents(
        incidents.filter(F.col(STATUS_TIME) > F.col(PUBLISHED))
    )
    is_training = F.col(PUBLISHED) < train_before
    model_path = work_folder(spark, "clearance_model")
    train_clearance_model(cleared.filter(is_training), model_path)
    return predict_clearance(cleared.filter(~is_training), model_path).select(
        ID,
        PUBLISHED,
        ISSUE,
        F.col("seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def predict_missing_issue(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2023, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict issues for unlabelled and held-out reports, alongside any actual label."""
    reports = refine_reports(read_table(spark, data_dir, "incident_reports"))
    is_training = (
        (F.col(PUBLISHED) < train_before) & issue_label().isNotNull()
    ).eqNullSafe(True)
    model_path = work_folder(spark, "issue_model")
    train_issue_model(reports.filter(is_training), model_path)
    return predict_issue(reports.filter(~is_training), model_path).select(
        ID, PUBLISHED, issue_label().alias("actual_issue"), "predicted_issue"
    )


def forecast_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last four weeks, returning forecast and actual daily counts per issue."""
    return backtest(read_table(spark, data_dir, "warehouse_incidents"))


def incident_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incident locations into twelve zones and return their centres."""
    return zone_centres(read_table(spark, data_dir, "warehouse_incidents"))
