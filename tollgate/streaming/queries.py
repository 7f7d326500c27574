"""Queries that run each streaming job over a data directory's full log and return its output.

The log is replayed in several batches, and the job is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS, ID, INCIDENTS, REFINED_SCHEMA
from tollgate.operators.quality import has_passed
from tollgate.session import work_folder
from tollgate.sources.datasets import read_table
from tollgate.sources.zones import RAW, REFINED, scan_zone
from tollgate.streaming.activity import HourlyIssueCounts, SurgeAlerts
from tollgate.streaming.bursts import AddressBursts
from tollgate.streaming.gate import HOUR_START, GatedPublish
from tollgate.streaming.inbox import replay_deliveries, replay_raw_lines
from tollgate.streaming.ingest import LandNewRecords, RefineRawFiles
from tollgate.streaming.job import StreamJob
from tollgate.streaming.reports import (
    LatestReportsJob,
    OpenCloseMatchJob,
    StatusChangesJob,
)


def stream_refine_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived raw lines as a file stream and return the refined zone."""
    job = RefineRawFiles(spark, work_folder(spark, "stream"))
    replay_raw_lines(job, read_table(spark, data_dir, "raw_lines"))
    return scan_zone(spark, job.root, REFINED, REFINED_SCHEMA)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone, deduplicated to one row per report version."""
    job = _run_replay_job(LandNewRecords, spark, data_dir)
    return scan_zone(spark, job.root, RAW, INCIDENTS.raw_schema).drop("run_date")


def stream_upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every report."""
    return _run_replay_job(LatestReportsJob, spark, data_dir).table.read()


def stream_hourly_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct reports per hour and issue, excluding those over a day late."""
    return _run_replay_job(HourlyIssueCounts, spark, data_dir).table.read()


def stream_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's quality gate result with its published and quarantined row counts."""
    job = _run_replay_job(GatedPublish, spark, data_dir)
    job.close()
    null_metrics = {"null_ids": ID, "null_addresses": ADDRESS}
    summary = (
        job.checks.read()
        .groupBy(HOUR_START)
        .agg(
            *[
                F.max(
                    F.when(F.col("column_name") == column, F.col("unexpected_count"))
                ).alias(name)
                for name, column in null_metrics.items()
            ],
            F.bool_and(has_passed()).alias("passed"),
        )
    )
    for name, table in (("published_rows", job.published), ("held_rows", job.held)):
        row_counts = table.read().groupBy(HOUR_START).agg(F.count("*").alias(name))
        summary = summary.join(row_counts, HOUR_START, "left").fillna({name: 0})
    return summary


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's status changes, with late versions sequenced by event time."""
    return _run_replay_job(StatusChangesJob, spark, data_dir).table.read()


def stream_address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of reports at each address."""
    return _run_replay_job(AddressBursts, spark, data_dir).table.read()


def stream_open_close_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opened report with its close time, or flagged if not closed within four hours."""
    return _run_replay_job(OpenCloseMatchJob, spark, data_dir).table.read()


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows where an issue had at least twice its baseline share in the warehouse."""
    warehouse = read_table(spark, data_dir, "warehouse_incidents")
    return _run_replay_job(SurgeAlerts, spark, data_dir, warehouse).table.read()


def _run_replay_job[J: StreamJob](
    kind: type[J], spark: SparkSession, data_dir: str, *args
) -> J:
    job = kind(spark, work_folder(spark, "stream"), *args)
    replay_deliveries(job, read_table(spark, data_dir, "incident_updates"))
    return job
