"""Queries that demonstrate each operator in isolation against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ID, INCIDENTS, PUBLISHED, STATUS, refine_reports
from tollgate.functions.parsing import parse_time
from tollgate.functions.periods import run_start
from tollgate.operators import cleanse, layout, quality
from tollgate.session import work_folder
from tollgate.sources.datasets import EXTRACT_DATE, read_table

ROWS_PER_FILE = 2_000_000

_SPEC = INCIDENTS.refinement


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract without the columns that the refinement spec drops."""
    return cleanse.drop_columns(_read_extract(spark, data_dir), _SPEC.drop)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily extract columns that are part of the refined schema, in schema order."""
    columns = [name for name in _SPEC.columns if name in INCIDENTS.raw_fields]
    return cleanse.select_columns(
        read_table(spark, data_dir, "daily_snapshots"), columns
    )


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each report's coordinates to float. Invalid values become null."""
    return cleanse.cast_float(_read_extract(spark, data_dir), _SPEC.floats).select(
        ID, *_SPEC.floats
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's issue, address and status to title case."""
    return cleanse.title_case(_read_extract(spark, data_dir), _SPEC.titles).select(
        ID, *_SPEC.titles
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's two timestamp columns. Invalid values become null."""
    timestamp_cols = _SPEC.timestamps
    return cleanse.parse_timestamps(
        _read_extract(spark, data_dir), timestamp_cols
    ).select(ID, *timestamp_cols)


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's publication year."""
    return cleanse.derive_year(
        parse_timestamps(spark, data_dir).select(ID, PUBLISHED), PUBLISHED
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the dashboard label for each report's publication month."""
    return cleanse.month_label(
        parse_timestamps(spark, data_dir).select(ID, PUBLISHED), PUBLISHED
    )


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's publication month as a number."""
    return cleanse.month_number(
        parse_timestamps(spark, data_dir).select(ID, PUBLISHED), PUBLISHED
    )


def default_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing raw statuses with the default value."""
    status_df = _read_extract(spark, data_dir).select(ID, STATUS)
    return cleanse.default_text(status_df, [STATUS], _SPEC.defaults[STATUS])


def default_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or invalid coordinates with 0."""
    return cleanse.default_number(cast_float(spark, data_dir), _SPEC.floats)


def refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the extract directly, bypassing the storage zones."""
    return refine_reports(_read_extract(spark, data_dir))


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the refined extract to the warehouse table's schema, preserving nulls."""
    return cleanse.conform_to_table(
        refine(spark, data_dir), INCIDENTS.table.columns, "keep"
    )


def filter_since(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Filter the extract to reports published no earlier than `days` days before its run date."""
    return cleanse.filter_since(
        _read_extract(spark, data_dir), PUBLISHED, EXTRACT_DATE, days
    )


def filter_since_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each daily extract to reports published since the start of the previous day."""
    snapshots_df = read_table(spark, data_dir, "daily_snapshots")
    return cleanse.filter_since(snapshots_df, PUBLISHED, F.col("run_date"))


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the extract to one request's row cap, ordered by id, and flag truncation."""
    return layout.cap_rows(_read_extract(spark, data_dir))


def cap_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the extract's latest records, up to the request's row cap, and flag truncation."""
    return layout.keep_latest_rows(
        _read_extract(spark, data_dir), parse_time(PUBLISHED)
    )


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition the warehouse rows by id and sort within each partition."""
    incidents_df = read_table(spark, data_dir, "warehouse_incidents")
    return layout.cluster_by_key(incidents_df, [ID], split_keys=True)


def cluster_table_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse rows to evenly sized files and return their disjoint id ranges."""
    incidents_df = read_table(spark, data_dir, "warehouse_incidents")
    num_files = max(
        4, spark.sparkContext.defaultParallelism, incidents_df.count() // ROWS_PER_FILE
    )
    clustered_df = layout.write_range_partitioned(
        incidents_df, ID, work_folder(spark, "clustered"), num_files
    )
    return layout.describe_file_ranges(clustered_df, ID)


def expect_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each daily batch has exactly the refined columns."""
    return _evaluate_daily_checks(spark, data_dir, quality.ColumnSet)


def expect_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each daily batch's columns have the expected types."""
    return _evaluate_daily_checks(spark, data_dir, quality.ColumnType)


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily batch for nulls in non-nullable columns."""
    return _evaluate_daily_checks(spark, data_dir, quality.NotNull)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily batch passes the quality gate for loading."""
    return quality.quality_gate(_evaluate_daily_checks(spark, data_dir), ["run_date"])


def run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full data quality suite on the refined extract and return the results."""
    refined_df = refine(spark, data_dir)
    return quality.run_suite(
        refined_df, INCIDENTS.suite, EXTRACT_DATE, run_start(EXTRACT_DATE)
    )


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def _evaluate_daily_checks(
    spark: SparkSession, data_dir: str, check_type: type = object
) -> DataFrame:
    batches_df = refine_reports(
        read_table(spark, data_dir, "daily_snapshots"), keep=["run_date"]
    )
    checks = [
        check for check in INCIDENTS.suite.checks if isinstance(check, check_type)
    ]
    return quality.evaluate_checks(batches_df, checks, by=["run_date"])
