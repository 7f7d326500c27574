"""Read-only commands for reports, audits, check results and named queries."""

from argparse import Action, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.analytics import (
    counts,
    estimates,
    maps,
    rankings,
    related,
    trends,
    workload,
)
from tollgate.audits import (
    addresses,
    duplicates,
    extract,
    operations,
    schema,
    snapshots,
    warehouse,
)
from tollgate.catalogue import get_all_queries
from tollgate.cli.options import (
    add_command,
    resolve_extract,
    resolve_table,
    dated,
    output_result,
    output,
    run_date,
    storage,
)
from tollgate.feeds.incidents import INCIDENTS, refine_reports
from tollgate.models.forecast import backtest
from tollgate.models.zones import zone_centres
from tollgate.operators.quality import failed_expectations, quality_report
from tollgate.plans.incremental import detect_drift, incremental_table
from tollgate.sources.results import read_history
from tollgate.sources.zones import RAW, scan_raw_lines, scan_refined, scan_zone

type Report = Callable[[DataFrame], DataFrame]

WAREHOUSE_REPORTS: dict[str, Report] = {
    "active_backlog": workload.active_backlog,
    "approx_clearance_quantiles": estimates.clearance_quantiles,
    "approx_frequent_addresses": estimates.frequent_addresses,
    "clearance_time_by_issue": workload.clearance_time_by_issue,
    "counts_by_category": counts.issue_status_shares,
    "counts_by_period": counts.counts_by_period,
    "daily_trend": trends.daily_trend,
    "dashboard_cube": counts.dashboard_cube,
    "fill_missing_coordinates": maps.fill_missing_coordinates,
    "forecast_daily_counts": backtest,
    "hotspot_regions": maps.hotspot_regions,
    "hour_weekday_profile": trends.hour_weekday_profile,
    "incident_zone_centres": zone_centres,
    "link_duplicate_reports": related.link_duplicate_reports,
    "map_grid_counts": maps.grid_counts,
    "nearby_followups": related.nearby_followups,
    "open_incidents_by_hour": workload.open_incidents_by_hour,
    "plausibility_checks": warehouse.plausibility_checks,
    "sample_for_review": estimates.sample_for_review,
    "top_addresses": rankings.top_addresses,
    "top_addresses_per_issue": rankings.top_addresses_per_issue,
    "unusual_days": trends.unusual_days,
    "year_over_year": trends.year_over_year,
}
EXTRACT_REPORTS: dict[str, Report] = {
    "aliases": addresses.match_aliases,
    "duplicates": duplicates.duplicate_ids,
    "latest": lambda raw_df: duplicates.get_latest_versions(refine_reports(raw_df)),
    "losses": lambda raw_df: extract.refinement_losses(raw_df, INCIDENTS.refinement),
    "positions": extract.recover_positions,
    "profile": extract.profile_columns,
    "spellings": addresses.spelling_groups,
}
CROSS_EXTRACT_REPORTS: dict[str, Report] = {
    "changes": snapshots.snapshot_changes,
    "drift": snapshots.snapshot_drift,
    "missed": snapshots.missed_by_incremental,
}
CHECK_RESULT_REPORTS: dict[str, Report] = {
    "runs": quality_report,
    "attempts": operations.validation_attempts,
    "failures": failed_expectations,
    "streaks": operations.failure_streaks,
}


def register(subparsers: Action) -> None:
    """Register the reporting subcommands."""
    add_command(subparsers, report, storage, output).add_argument(
        "name", choices=WAREHOUSE_REPORTS
    )
    add_command(subparsers, quality, storage, output).add_argument(
        "name", choices=CHECK_RESULT_REPORTS
    )
    audit_parser = add_command(subparsers, audit, storage, dated, output)
    audit_parser.add_argument("name", choices=EXTRACT_REPORTS)
    compare_parser = add_command(subparsers, compare, storage, output)
    compare_parser.add_argument("name", choices=[*CROSS_EXTRACT_REPORTS, "schema"])
    compare_parser.add_argument(
        "--since", type=run_date, metavar="YYYYMMDD", help="the first date to read"
    )
    for command in (impact, reconcile):
        add_command(subparsers, command, storage, dated, output)
    query_parser = add_command(subparsers, query, output)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of Parquet tables"
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report on the warehouse table."""
    output_result(WAREHOUSE_REPORTS[args.name](resolve_table(spark, args).read()), args)


def quality(spark: SparkSession, args: Namespace) -> None:
    """Summarise the stored data quality check results."""
    output_result(CHECK_RESULT_REPORTS[args.name](read_history(spark, args.root)), args)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Audit a run date's raw extract."""
    output_result(EXTRACT_REPORTS[args.name](resolve_extract(spark, args)), args)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare the raw extracts of consecutive run dates."""
    date_filter = F.col("run_date") >= (args.since or "")
    if args.name == "schema":
        lines_df = scan_raw_lines(spark, args.root).filter(date_filter)
        output_result(schema.schema_drift(lines_df, list(args.feed.raw_fields)), args)
    else:
        extracts_df = scan_zone(spark, args.root, RAW, args.feed.raw_schema).filter(
            date_filter
        )
        output_result(CROSS_EXTRACT_REPORTS[args.name](extracts_df), args)


def impact(spark: SparkSession, args: Namespace) -> None:
    """Show how loading a run date's refined batch would change monthly warehouse row counts."""
    refined_df = scan_refined(spark, args.root, args.run_date)
    output_result(
        warehouse.reload_impact(resolve_table(spark, args).read(), refined_df), args
    )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """List the reports that differ between the incremental table and a run date's full extract."""
    output_result(
        detect_drift(incremental_table(spark, args.root), resolve_extract(spark, args)),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    output_result(get_all_queries()[args.name](spark, args.data), args)


def list_queries() -> None:
    """Print each query's name and description."""
    print(
        "\n".join(
            f"{name:28} {query_fn.__doc__}"
            for name, query_fn in get_all_queries().items()
        )
    )
