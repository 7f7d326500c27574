"""The Parquet tables that the named queries read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tollgate.feeds.incidents import DELIVERY_SCHEMA, INCIDENTS, refine_reports
from tollgate.feeds.spec import TableSpec, to_ddl
from tollgate.operators.quality import RESULT_COLUMNS
from tollgate.session import configure, work_folder
from tollgate.sources.warehouse import WarehouseTable
from tollgate.sources.zones import REFINED, overwrite_date_partitions, list_run_dates

# The run date of the full extract in `incident_reports`.
EXTRACT_DATE = "20240131"

SCHEMAS = {
    "incident_reports": INCIDENTS.raw_schema,
    "daily_snapshots": f"run_date string, {INCIDENTS.raw_schema}",
    "feed_pages": (
        "response_id bigint, run_date string, page_no bigint, fetched_at timestamp,"
        " http_status int, body string"
    ),
    "raw_lines": "line_id bigint, run_date string, line_text string",
    "incident_updates": DELIVERY_SCHEMA,
    "warehouse_incidents": to_ddl(INCIDENTS.table.columns),
    "validation_history": to_ddl(RESULT_COLUMNS),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name`.parquet after applying the session settings that affect query results.

    Known tables use explicit schemas, which avoids a schema inference job.
    """
    reader = configure(spark).read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def refine_snapshots(spark: SparkSession, data_dir: str, root: str) -> list[str]:
    """Write a refined batch under `root` for each daily extract and return the run dates."""
    batches = refine_reports(
        read_table(spark, data_dir, "daily_snapshots"), keep=["run_date"]
    )
    overwrite_date_partitions(batches, root, REFINED, "parquet")
    return list_run_dates(spark, root, REFINED)


def create_scratch_table(
    spark: SparkSession, spec: TableSpec, seed_path: str | None = None
) -> WarehouseTable:
    """Create a warehouse table with an isolated storage root and catalog database.

    It is seeded with the Parquet data at `seed_path` if given, and is empty otherwise.
    """
    root = work_folder(configure(spark), "tollgate")
    table = WarehouseTable(spark, root, spec, database=root.rpartition("/")[2])
    if seed_path:
        table.adopt(seed_path)
    return table
