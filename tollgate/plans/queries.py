"""Named queries that run each batch job on a data directory, using an isolated storage root."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.analytics.counts import CUBE_COLUMNS
from tollgate.audits.operations import run_totals
from tollgate.errors import BatchFailed
from tollgate.feeds.incidents import INCIDENTS, REFINED_SCHEMA, refine_reports
from tollgate.feeds.spec import FeedSpec, load_feed
from tollgate.operators.quality import has_passed
from tollgate.plans import quarantine
from tollgate.plans.archive import ExtractArchive
from tollgate.plans.backfill import load_batches, rebuild_refined
from tollgate.plans.daily import LOADED, DailyBatch, RunOutcome, outcomes_to_dataframe
from tollgate.plans.extracts import DataFrameSource, ResponseLogSource
from tollgate.plans.incremental import detect_drift, incremental_table, merge_extracts
from tollgate.plans.publish import PublishedReports
from tollgate.plans.status_history import StatusHistory
from tollgate.plans.upsert import MonthlySummary, merge_deliveries, plan_merge
from tollgate.plans.validate import make_run_id, validate_batches
from tollgate.session import create_small_dataframe, work_folder
from tollgate.sources import zones
from tollgate.sources.datasets import (
    EXTRACT_DATE,
    read_table,
    refine_snapshots,
    create_scratch_table,
    table_path,
)
from tollgate.sources.results import import_history, read_history
from tollgate.sources.warehouse import ORIGIN, WarehouseTable
from tollgate.sources.zones import run_dates_of

# Example: "04/01/2023 02:15:00 PM".
TWELVE_HOUR_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily job's outcome per response log date, starting from the warehouse table."""
    job = _build_daily_job(spark, INCIDENTS)
    job.table.adopt(table_path(data_dir, "warehouse_incidents"))
    responses = read_table(spark, data_dir, "feed_pages")
    return outcomes_to_dataframe(
        spark, job.run_dates(run_dates_of(responses), ResponseLogSource(responses))
    )


def run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily job's outcome for each daily extract, starting from an empty table."""
    snapshots = read_table(spark, data_dir, "daily_snapshots")
    job = _build_daily_job(spark, INCIDENTS)
    return outcomes_to_dataframe(
        spark, job.run_dates(run_dates_of(snapshots), DataFrameSource(snapshots))
    )


def run_batch_other_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the user events feed and return the published table."""
    job = _build_daily_job(spark, load_feed("events"))
    run = job.run(EXTRACT_DATE, DataFrameSource(read_table(spark, data_dir, "events")))
    if run.outcome != LOADED and run.extracted_rows:
        raise BatchFailed(f"{run.outcome}: {run.reason}")
    return job.table.read()


def refresh_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics from both published reports after running the daily job on each extract."""
    table = _create_scratch_warehouse(spark, data_dir)
    import_history(read_table(spark, data_dir, "validation_history"), table.root)
    reports = PublishedReports(f"{table.database}.quality", f"{table.database}.totals")
    job = DailyBatch(spark, INCIDENTS, table.root, table.database, reports)
    snapshots = zones.materialize_by_date(
        read_table(spark, data_dir, "daily_snapshots")
    )
    runs = (
        job.run(run_date, DataFrameSource(snapshots))
        for run_date in run_dates_of(snapshots)
    )
    schema = (
        "run_date string, outcome string, report_runs bigint, failed_runs bigint,"
        " failed_checks string, dashboard_rows bigint, incident_count bigint, distinct_ids bigint"
    )
    return create_small_dataframe(
        spark, [_published_figures(job, run) for run in runs], schema
    )


def refine_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract as raw JSON, refine it, and return the refined batch."""
    root = work_folder(spark, "refine")
    zones.land_raw(read_table(spark, data_dir, "incident_reports"), root, EXTRACT_DATE)
    raw = zones.scan_raw_json(spark, root, EXTRACT_DATE, INCIDENTS.raw_schema)
    zones.write_refined(refine_reports(raw), root, EXTRACT_DATE)
    return zones.scan_refined(spark, root, EXTRACT_DATE)


def backfill_refined_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the refined zone for all dates from the archived raw files and return it."""
    root = work_folder(spark, "backfill")
    zones.restore_raw_files(read_table(spark, data_dir, "raw_lines"), root)
    rebuild_refined(spark, INCIDENTS, root)
    return zones.scan_zone(spark, root, zones.REFINED, REFINED_SCHEMA)


def validate_refined_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily batch and return its stored check results and overall pass/fail flag."""
    root = work_folder(spark, "validate")
    validate_batches(spark, INCIDENTS, root, refine_snapshots(spark, data_dir, root))
    return read_history(spark, root).select(
        F.date_format("run_time", "yyyyMMdd").alias("run_date"),
        "expectation",
        "column_name",
        "success",
        "element_count",
        "unexpected_count",
        "unexpected_percent",
        F.bool_and(has_passed())
        .over(Window.partitionBy("run_id"))
        .alias("batch_success"),
    )


def store_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the daily batches, rerun the latest, and return totals for every stored run."""
    root = work_folder(spark, "history")
    import_history(read_table(spark, data_dir, "validation_history"), root)
    run_dates = refine_snapshots(spark, data_dir, root)
    validate_batches(spark, INCIDENTS, root, run_dates)
    validate_batches(spark, INCIDENTS, root, run_dates[-1:])
    return run_totals(read_history(spark, root))


def load_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after loading or rejecting each daily batch in order."""
    table = _create_scratch_warehouse(spark, data_dir)
    load_batches(table, refine_snapshots(spark, data_dir, table.root))
    return spark.table(table.name)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract and return each row with its destination and any quarantine reason."""
    table = create_scratch_table(spark, INCIDENTS.table)
    raw = read_table(spark, data_dir, "incident_reports")
    rejected = quarantine.load_with_quarantine(raw, INCIDENTS, table, EXTRACT_DATE)
    loaded = table.read().withColumns(
        {"destination": F.lit("table"), "null_columns": F.lit("")}
    )
    return loaded.unionByName(
        rejected.drop("raw").withColumn("destination", F.lit("quarantine"))
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine twice with 12-hour time parsing and return each row's destination."""
    table = create_scratch_table(spark, INCIDENTS.table)
    raw = read_table(spark, data_dir, "incident_reports")
    quarantine.load_with_quarantine(raw, INCIDENTS, table, EXTRACT_DATE)
    rules = replace(INCIDENTS.refinement, time_formats=[TWELVE_HOUR_TIME_FORMAT])
    updated_feed = replace(INCIDENTS, refinement=rules)
    for _ in range(2):
        rejected = quarantine.replay_quarantine(updated_feed, table, EXTRACT_DATE)
    labels = {
        "destination": F.coalesce(ORIGIN, F.lit("table")),
        "null_columns": F.lit(""),
    }
    loaded = table.read(with_origin=True).withColumns(labels).drop(ORIGIN)
    return loaded.unionByName(
        rejected.drop("raw").withColumn("destination", F.lit("quarantine"))
    )


def upsert_live_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live deliveries and return the warehouse table with each row's merge action."""
    table = _create_scratch_warehouse(spark, data_dir)
    plan = merge_deliveries(table, read_table(spark, data_dir, "incident_updates"))
    return plan.with_actions(table.read())


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly issue counts, incrementally updated with the live deliveries."""
    stored = read_table(spark, data_dir, "warehouse_incidents")
    summary = MonthlySummary(spark, work_folder(spark, "summary"))
    summary.rebuild(stored)
    summary.apply(
        plan_merge(stored, read_table(spark, data_dir, "incident_updates")), "live"
    )
    return summary.table.read()


def incremental_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after an initial full load and an incremental merge for each later date."""
    table = incremental_table(spark, work_folder(spark, "incremental"))
    merge_extracts(table, read_table(spark, data_dir, "daily_snapshots"))
    return table.read()


def reconcile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that differ between the incremental table and the latest full extract."""
    snapshots = read_table(spark, data_dir, "daily_snapshots")
    table = incremental_table(spark, work_folder(spark, "incremental"))
    merge_extracts(table, snapshots)
    return detect_drift(table, snapshots.filter(F.col("run_date") == table.last_tag()))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history, built from the earlier extracts and extended with the latest."""
    snapshots = read_table(spark, data_dir, "daily_snapshots")
    refined = refine_reports(snapshots, keep=["run_date"])
    run_dates = run_dates_of(snapshots)
    history = StatusHistory(spark, work_folder(spark, "history"))
    history.rebuild(refined, run_dates[:-1])
    for latest_date in run_dates[-1:]:
        history.extend(refined.filter(F.col("run_date") == latest_date), latest_date)
    return history.table.read()


def archive_old_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all extracts but the latest, verify they can be restored, and return the archive."""
    root = work_folder(spark, "archive")
    zones.overwrite_date_partitions(
        read_table(spark, data_dir, "daily_snapshots"), root, zones.RAW, "json"
    )
    archive = ExtractArchive(spark, INCIDENTS, root)
    if mismatched_dates := archive.archive_old().differing_dates:
        raise BatchFailed(f"the archive does not restore {mismatched_dates}")
    return archive.table.read()


def _published_figures(job: DailyBatch, run: RunOutcome) -> dict:
    quality = job.spark.table(job.reports.quality)
    totals = job.spark.table(job.reports.totals)
    is_this_run = F.col("run_id") == make_run_id(job.feed, run.run_date)
    is_this_run &= (F.col("suite") == job.feed.suite.name) & F.lit(
        run.failed_checks is not None
    )
    quality_metrics = quality.agg(
        F.count("*").alias("report_runs"),
        F.count_if(~F.col("success")).alias("failed_runs"),
        F.max(F.when(is_this_run, F.col("failed_checks"))).alias("failed_checks"),
    )
    is_grand_total = F.coalesce(
        *(F.col(name).cast("string") for name in CUBE_COLUMNS)
    ).isNull()
    totals_metrics = totals.agg(
        F.count("*").alias("dashboard_rows"),
        F.max(F.when(is_grand_total, F.col("incident_count"))).alias("incident_count"),
        F.max(F.when(is_grand_total, F.col("distinct_ids"))).alias("distinct_ids"),
    ).fillna(0)
    metrics = quality_metrics.first().asDict() | totals_metrics.first().asDict()
    return {"run_date": run.run_date, "outcome": run.outcome} | metrics


def _build_daily_job(spark: SparkSession, feed: FeedSpec) -> DailyBatch:
    table = create_scratch_table(spark, feed.table)
    return DailyBatch(spark, feed, table.root, table.database)


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> WarehouseTable:
    return create_scratch_table(
        spark, INCIDENTS.table, table_path(data_dir, "warehouse_incidents")
    )
