"""Entry points that run each analytics report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tollgate.analytics import (
    counts,
    estimates,
    maps,
    rankings,
    related,
    trends,
    workload,
)
from tollgate.feeds.incidents import ISSUE, refine_reports
from tollgate.session import materialize
from tollgate.sources.datasets import read_table


def counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year and month, with periods numbered chronologically."""
    return counts.counts_by_period(_read_warehouse(spark, data_dir))


def counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident counts and shares per issue and status."""
    return counts.issue_status_shares(_read_warehouse(spark, data_dir))


def monthly_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per month and issue directly from the raw extract."""
    return counts.counts_by_category(
        _read_refined_extract(spark, data_dir), ["year", "month", ISSUE]
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize totals for every combination of dashboard filters."""
    return materialize(
        counts.dashboard_cube(_read_warehouse(spark, data_dir)), "dashboard_cube"
    )


def top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses by report count in the raw extract."""
    return rankings.top_addresses(_read_refined_extract(spark, data_dir))


def top_addresses_per_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five addresses per year and issue, with their previous-year rank."""
    return rankings.top_addresses_per_issue(_read_warehouse(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issue's monthly count with the same month of the previous year."""
    return trends.year_over_year(_read_warehouse(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by weekday and hour for a heat map."""
    return trends.hour_weekday_profile(_read_warehouse(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per day, with moving averages and a running total."""
    return trends.daily_trend(_read_warehouse(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each issue's daily count against its baseline for that weekday."""
    return trends.unusual_days(_read_warehouse(spark, data_dir))


def clearance_time_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise clearance times per year and issue, with exact percentiles."""
    return workload.clearance_time_by_issue(_read_warehouse(spark, data_dir))


def open_incidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open incident count and peak concurrency per hour."""
    return workload.open_incidents_by_hour(_read_warehouse(spark, data_dir))


def active_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active reports by issue and age."""
    return workload.active_backlog(_read_warehouse(spark, data_dir))


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per grid cell for a heat map."""
    return maps.grid_counts(_read_warehouse(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense grid cells into regions and corridors."""
    return maps.hotspot_regions(_read_warehouse(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's coordinates, imputed from its address if missing or invalid."""
    return maps.fill_missing_coordinates(_read_warehouse(spark, data_dir))


def nearby_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents with follow-ups within 500 metres and 30 minutes."""
    return related.nearby_followups(_read_warehouse(spark, data_dir))


def link_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report id to the event it describes."""
    return related.link_duplicate_reports(_read_warehouse(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses and reports per period from materialized monthly sketches."""
    sketches = estimates.monthly_sketches(_read_warehouse(spark, data_dir))
    return estimates.estimate_distinct_counts(materialize(sketches, "monthly_sketches"))


def approx_clearance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clearance-time percentiles per issue and overall."""
    return estimates.clearance_quantiles(_read_warehouse(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for more than 0.2% of reports in the raw extract."""
    return estimates.frequent_addresses(_read_refined_extract(spark, data_dir))


def sample_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 20 reports per issue, with sampling weights."""
    return estimates.sample_for_review(_read_refined_extract(spark, data_dir))


def _read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_incidents")


def _read_refined_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_reports(read_table(spark, data_dir, "incident_reports"))
