"""Batch commands that write to the zones and tables. Each prints a one-line JSON summary."""

import json
from argparse import Action, Namespace
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tollgate.cli.options import (
    EXIT_BATCH_FAILED,
    add_command,
    resolve_extract,
    resolve_source,
    resolve_table,
    dated,
    run_date,
    source,
    storage,
    timed,
)
from tollgate.plans.archive import ExtractArchive
from tollgate.plans.backfill import rebuild_refined
from tollgate.plans.daily import LOADED, DailyBatch
from tollgate.plans.incremental import incremental_table, merge_extracts
from tollgate.plans.publish import PublishedReports
from tollgate.plans.quarantine import load_with_quarantine, replay_quarantine
from tollgate.plans.status_history import StatusHistory
from tollgate.plans.upsert import merge_deliveries
from tollgate.sources.feed import SINCE_PLACEHOLDER
from tollgate.sources.jdbc import get_jdbc_config, export_jdbc
from tollgate.sources.zones import RAW, land_raw, scan_refined, list_run_dates


def register(subparsers: Action) -> None:
    """Register the batch subcommands."""
    run_parser = add_command(subparsers, run, storage, dated, timed, source)
    run_parser.add_argument(
        "--publish", action="store_true", help="refresh the published reports"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip the steps that have finished"
    )
    add_command(subparsers, extract, storage, dated, source)
    for command in (refine, validate):
        add_command(subparsers, command, storage, dated, timed)
    for command in (publish, archive):
        add_command(subparsers, command, storage)
    for command in (load, salvage, replay, merge, history, restore):
        add_command(subparsers, command, storage, dated)
    add_command(subparsers, backfill, storage).add_argument(
        "--run-dates", nargs="+", type=run_date
    )
    add_command(subparsers, upsert, storage).add_argument("--deliveries", required=True)
    add_command(subparsers, rollback, storage).add_argument(
        "--steps", type=int, default=1
    )
    add_command(subparsers, export, storage).add_argument(
        "--table", help="the table to recreate"
    )


def run(spark: SparkSession, args: Namespace) -> int:
    """Extract, refine, validate and load the batch for a run date."""
    if SINCE_PLACEHOLDER in (args.url or ""):
        raise SystemExit(
            f"loading a {SINCE_PLACEHOLDER} extract would erase history; use extract, then merge"
        )
    job = _build_job(spark, args, _build_reports(args) if args.publish else None)
    result = job.run(
        args.run_date, resolve_source(spark, args), args.resume, args.run_time
    )
    _print_json(**asdict(result))
    return 0 if result.outcome == LOADED else EXIT_BATCH_FAILED


def extract(spark: SparkSession, args: Namespace) -> None:
    """Land a run date's records in the raw zone."""
    _print_json(
        **_build_job(spark, args).extract(args.run_date, resolve_source(spark, args))
    )


def refine(spark: SparkSession, args: Namespace) -> None:
    """Transform a run date's raw files into a refined batch."""
    _build_job(spark, args).refine(args.run_date, args.run_time)
    _print_json(refined=[args.run_date])


def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a run date's refined batch and store the results."""
    _print_json(**_build_job(spark, args).validate(args.run_date, args.run_time))


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse table with the files that passed validation for a run date."""
    _print_json(**_build_job(spark, args).load(args.run_date))


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse table with a run date's complete rows and quarantine the rest."""
    table = resolve_table(spark, args)
    quarantined_df = load_with_quarantine(
        resolve_extract(spark, args), args.feed, table, args.run_date
    )
    _print_json(table_rows=table.row_count(), quarantined_rows=quarantined_df.count())


def replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a run date's quarantined rows and load those that the feed's rules can repair."""
    table = resolve_table(spark, args)
    quarantined_df = replay_quarantine(args.feed, table, args.run_date)
    _print_json(table_rows=table.row_count(), quarantined_rows=quarantined_df.count())


def publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh the quality report and dashboard aggregates in the catalog database."""
    reports = _build_reports(args)
    reports.refresh(spark, resolve_table(spark, args))
    _print_json(published=[reports.quality, reports.totals])


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a run date's reports into the incremental table, using a one-day lookback."""
    table = incremental_table(spark, args.root)
    merge_extracts(
        table, resolve_extract(spark, args).withColumn("run_date", F.lit(args.run_date))
    )
    _print_json(merged_through=table.last_tag())


def history(spark: SparkSession, args: Namespace) -> None:
    """Update the report status history from a run date's refined batch."""
    status_history = StatusHistory(spark, args.root)
    status_history.extend(scan_refined(spark, args.root, args.run_date), args.run_date)
    _print_json(history_through=status_history.table.last_tag())


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the refined zone from the raw files."""
    _print_json(refined=rebuild_refined(spark, args.feed, args.root, args.run_dates))


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive all but the latest extract and list the raw directories that are no longer needed."""
    _print_json(**ExtractArchive(spark, args.feed, args.root).archive_old()._asdict())


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore an archived extract to the raw zone after its directory has expired."""
    if args.run_date in list_run_dates(spark, args.root, RAW):
        raise SystemExit(f"the raw zone still has a folder for {args.run_date}")
    restored_df = ExtractArchive(spark, args.feed, args.root).restore([args.run_date])
    _print_json(
        restored_rows=land_raw(restored_df.drop("run_date"), args.root, args.run_date)
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet table of live feed deliveries into the warehouse table."""
    table = resolve_table(spark, args)
    merge_result = merge_deliveries(table, spark.read.parquet(args.deliveries))
    _print_json(
        table_rows=table.row_count(), rejected_rows=merge_result.rejected.count()
    )


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back the warehouse table to a previous version."""
    table = resolve_table(spark, args)
    table.roll_back(args.steps)
    _print_json(table_rows=table.row_count())


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse table to the database configured by spark.tollgate.jdbc.* settings."""
    url, options = get_jdbc_config(spark)
    df = resolve_table(spark, args).read()
    _print_json(
        exported_rows=export_jdbc(df, url, args.table or args.feed.table.name, options)
    )


def _build_job(
    spark: SparkSession, args: Namespace, reports: PublishedReports | None = None
) -> DailyBatch:
    return DailyBatch(spark, args.feed, args.root, args.database, reports)


def _build_reports(args: Namespace) -> PublishedReports:
    return PublishedReports(
        f"{args.database}.quality_report", f"{args.database}.dashboard_cube"
    )


def _print_json(**fields: Any) -> None:
    print(json.dumps(fields))
