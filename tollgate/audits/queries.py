"""Entry points that run each audit on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tollgate.audits import (
    addresses,
    duplicates,
    extract,
    operations,
    schema,
    snapshots,
    warehouse,
)
from tollgate.feeds.incidents import INCIDENTS, RAW_FIELDS, refine_reports
from tollgate.operators import quality
from tollgate.session import materialize
from tollgate.sources.datasets import read_table


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the raw extract."""
    return extract.profile_columns(read_table(spark, data_dir, "incident_reports"))


def refinement_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that refinement nulls, defaults or recases, per column."""
    raw = read_table(spark, data_dir, "incident_reports")
    return extract.refinement_losses(raw, INCIDENTS.refinement)


def recover_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extract's invalid positions, recovering each from its own record where possible."""
    return extract.recover_positions(read_table(spark, data_dir, "incident_reports"))


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the raw schema per date and flag added fields, removed fields and type changes."""
    lines = read_table(spark, data_dir, "raw_lines").withColumnRenamed(
        "line_text", "value"
    )
    return schema.schema_drift(lines, RAW_FIELDS)


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extract's duplicate ids, distinguishing exact copies from conflicting versions."""
    return duplicates.duplicate_ids(read_table(spark, data_dir, "incident_reports"))


def latest_report_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each report in the extract."""
    raw = read_table(spark, data_dir, "incident_reports")
    return duplicates.get_latest_versions(refine_reports(raw))


def address_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses with multiple spellings in the extract."""
    return addresses.spelling_groups(read_table(spark, data_dir, "incident_reports"))


def match_address_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address in the extract to its canonical place name."""
    return addresses.match_aliases(read_table(spark, data_dir, "incident_reports"))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive daily snapshots by row count, issue distribution and missing values."""
    return snapshots.snapshot_drift(read_table(spark, data_dir, "daily_snapshots"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of added, removed and updated reports from the daily snapshots."""
    return snapshots.snapshot_changes(read_table(spark, data_dir, "daily_snapshots"))


def missed_by_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that an incremental load would miss but a full reload would capture."""
    return snapshots.missed_by_incremental(
        read_table(spark, data_dir, "daily_snapshots")
    )


def plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausibility violations in the warehouse per year and rule."""
    return warehouse.plausibility_checks(
        read_table(spark, data_dir, "warehouse_incidents")
    )


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-month impact of overwriting the warehouse with the extract."""
    refined = refine_reports(read_table(spark, data_dir, "incident_reports"))
    return warehouse.reload_impact(
        read_table(spark, data_dir, "warehouse_incidents"), refined
    )


def failed_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored check results that did not pass."""
    return quality.failed_expectations(
        read_table(spark, data_dir, "validation_history")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a report of each validation run's outcome and failed checks."""
    history = read_table(spark, data_dir, "validation_history")
    return materialize(quality.quality_report(history), "quality_report")


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each check's failure streaks and recovery times."""
    return operations.failure_streaks(read_table(spark, data_dir, "validation_history"))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the live feed's ingestion lag per day."""
    return operations.arrival_lag(read_table(spark, data_dir, "incident_updates"))
