"""Queries that run each source and sink on the tables in a data folder and read the output back."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.errors import ExtractFailed
from tollgate.feeds.incidents import (
    ADDRESS,
    ID,
    INCIDENTS,
    PUBLISHED,
    REFINED_SCHEMA,
    refine_reports,
)
from tollgate.operators.queries import run_suite
from tollgate.session import work_folder
from tollgate.sources import feed, jdbc, results, warehouse, zones
from tollgate.sources.datasets import (
    EXTRACT_DATE,
    read_table,
    refine_snapshots,
    create_scratch_table,
)

log = logging.getLogger(__name__)


def feed_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feed was fetched completely on each run date."""
    return feed.audit_fetches(read_table(spark, data_dir, "feed_pages"))


def extract_feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every run date that has no missing pages and return the raw zone."""
    root = work_folder(spark, "extract")
    outcomes = feed.land_responses(read_table(spark, data_dir, "feed_pages"), root)
    for run_date, outcome in sorted(outcomes.items()):
        if isinstance(outcome, ExtractFailed):
            log.warning("%s was not landed: %s", run_date, outcome)
    return zones.scan_zone(spark, root, zones.RAW, INCIDENTS.raw_schema)


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract as JSON in its run date partition and read it back."""
    root = work_folder(spark, "land")
    zones.land_raw(read_table(spark, data_dir, "incident_reports"), root, EXTRACT_DATE)
    return zones.scan_raw_json(spark, root, EXTRACT_DATE, INCIDENTS.raw_schema)


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived raw files into records, preserving malformed lines."""
    root = work_folder(spark, "scan")
    zones.restore_raw_files(read_table(spark, data_dir, "raw_lines"), root)
    return zones.parse_raw_lines(
        zones.scan_raw_lines(spark, root), INCIDENTS.raw_fields
    )


def write_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refined extract to its run date partition and read it back."""
    root = work_folder(spark, "refined")
    refined_df = refine_reports(read_table(spark, data_dir, "incident_reports"))
    zones.write_refined(refined_df, root, EXTRACT_DATE)
    return zones.scan_refined(spark, root, EXTRACT_DATE)


def scan_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the daily extracts and read all partitions of the refined zone."""
    root = work_folder(spark, "refined")
    refine_snapshots(spark, data_dir, root)
    return zones.scan_zone(spark, root, zones.REFINED, REFINED_SCHEMA)


def discover_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined extract, located by searching the whole zone for its run date."""
    root = work_folder(spark, "discover")
    refined_df = refine_reports(read_table(spark, data_dir, "incident_reports"))
    refine_snapshots(spark, data_dir, root)
    zones.write_refined(refined_df, root, EXTRACT_DATE)
    return zones.discover_batch(
        spark, f"{root}/{zones.REFINED}", f"^run_date={EXTRACT_DATE}/"
    )


def refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse rows into a catalog table and read it back."""
    return spark.table(_create_catalog_table(spark, data_dir))


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse rows into a catalog table and return its row count."""
    return warehouse.table_row_count(spark, _create_catalog_table(spark, data_dir))


def store_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite on the extract, store the results and return the validation history."""
    root = work_folder(spark, "results")
    results.store_results(
        run_suite(spark, data_dir), root, INCIDENTS.suite.name, EXTRACT_DATE
    )
    return results.read_history(spark, root)


def export_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse table over JDBC and return monthly aggregates of the rows read back."""
    url, options = jdbc.get_jdbc_config_or_embedded(spark)
    table = INCIDENTS.table.name
    jdbc.export_jdbc(
        read_table(spark, data_dir, "warehouse_incidents"), url, table, options
    )
    return (
        jdbc.scan_jdbc(spark, url, table, PUBLISHED, options)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(ID).alias("distinct_ids"),
            F.sum(F.length(ADDRESS)).alias("address_chars"),
            F.min(PUBLISHED).alias("first_published"),
            F.max(PUBLISHED).alias("last_published"),
        )
    )


def export_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the validation history over JDBC and read it back."""
    url, options = jdbc.get_jdbc_config_or_embedded(spark)
    table = "validation_history"
    jdbc.export_jdbc(read_table(spark, data_dir, table), url, table, options)
    return jdbc.scan_jdbc(spark, url, table, "run_time", options)


def _create_catalog_table(spark: SparkSession, data_dir: str) -> str:
    table = create_scratch_table(spark, INCIDENTS.table)
    incidents_df = read_table(spark, data_dir, "warehouse_incidents")
    warehouse.refresh_table(incidents_df, table.name, table.root)
    return table.name
