"""Incremental loading: after an initial full load, upsert only reports published since yesterday.

Unlike a full reload, this retains reports deleted from the feed. It misses late-arriving reports
and updates to older ones; use `detect_drift` to tell when another full load is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ID, PUBLISHED, REFINED_SCHEMA, refine_reports
from tollgate.functions.parsing import parse_time
from tollgate.functions.periods import is_within_lookback
from tollgate.operators.reconcile import find_mismatched_keys
from tollgate.sources.versioned import VersionedTable
from tollgate.sources.zones import run_dates_of, materialize_by_date


def incremental_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the merge target: the refined columns plus the `source_run_date` of each row."""
    schema = f"{REFINED_SCHEMA}, source_run_date string"
    return VersionedTable(spark, f"{root}/incremental", schema, keys=[ID])


def merge_extracts(table: VersionedTable, extracts_df: DataFrame) -> None:
    """Upsert raw extracts in date order, with one commit per `run_date`.

    A new table gets a full load for its first date. After that, an id's recent rows replace all its
    stored rows, so re-merging the latest date is idempotent. Rows with a null id are skipped.
    The extracts are read once, and only the selected rows are refined.
    """
    run_dates = run_dates_of(extracts_df)
    if not run_dates:
        return
    first_date = run_dates[0]
    last_merged_date = table.last_tag()
    if first_date < last_merged_date:
        raise ValueError(
            f"the table already reaches {last_merged_date}; {first_date} would undo that"
        )
    full_load_date = (
        first_date if all(tag == first_date for tag in table.tags()) else ""
    )

    should_load = (F.col("run_date") == full_load_date) | is_within_lookback(
        parse_time(PUBLISHED), "run_date"
    )
    refined_df = refine_reports(
        extracts_df.filter(F.isnotnull(ID) & should_load), keep=["run_date"]
    )
    staged_df = materialize_by_date(refined_df).withColumnRenamed(
        "run_date", "source_run_date"
    )
    for run_date in run_dates:
        write = table.replace if run_date == full_load_date else table.merge
        write(staged_df.filter(F.col("source_run_date") == run_date), tag=run_date)


def detect_drift(table: VersionedTable, full_extract_df: DataFrame) -> DataFrame:
    """Compare the table with a full raw extract and return the missing, extra or different ids."""
    return find_mismatched_keys(
        table.read(), refine_reports(full_extract_df.filter(F.isnotnull(ID))), ID
    )
