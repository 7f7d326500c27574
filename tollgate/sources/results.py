"""Storage for the history of validation results.

    <root>/validation/runs/suite=<suite>/run_id=<run>/    one partition per stored run
    <root>/validation/imported/                           bulk-imported historical results
    <root>/validation/suites/<suite>/<run>.json           the suite definition used by each run

Storing a run writes only that run's partition, regardless of the size of the history.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tollgate.feeds.spec import to_ddl
from tollgate.operators.quality import RESULT_COLUMNS, Suite
from tollgate.operators.skew import join_lookup
from tollgate.session import create_small_dataframe
from tollgate.sources.files import list_child_names, exists, read_record, write_record
from tollgate.sources.versioned import VersionedTable

_RUN_KEYS = ["suite", "run_id"]


def store_results(
    results_df: DataFrame, root: str, suite: str, run_id: str
) -> DataFrame:
    """Overwrite a run's partition with its results, passed or failed, and read them back."""
    folder = _run_folder(root, suite, run_id)
    results_df.select(*RESULT_COLUMNS).drop(*_RUN_KEYS).write.parquet(
        folder, "overwrite"
    )
    return _scan_runs(results_df.sparkSession, root, folder)


def clear_results(spark: SparkSession, root: str, suite: str, run_id: str) -> None:
    """Clear a stored run's results. Used when the batch it validated no longer exists."""
    if exists(spark, _run_folder(root, suite, run_id)):
        store_results(
            create_small_dataframe(spark, [], to_ddl(RESULT_COLUMNS)),
            root,
            suite,
            run_id,
        )


def import_history(results_df: DataFrame, root: str) -> None:
    """Import externally stored results. Storing a run again supersedes its imported rows."""
    _imported_results_table(results_df.sparkSession, root).append(results_df)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Return all validation results, both imported and stored."""
    imported = _imported_results_table(spark, root).read()
    if not list_child_names(spark, f"{root}/validation/runs"):
        return imported
    stored = _scan_runs(spark, root, f"{root}/validation/runs")
    return stored.unionByName(
        join_lookup(imported, stored.select(*_RUN_KEYS).distinct(), _RUN_KEYS, "anti")
    )


def save_suite(spark: SparkSession, root: str, suite: Suite, run_id: str) -> None:
    """Save a run's full suite definition, regardless of which checks later fail."""
    write_record(spark, _suite_file(root, suite.name, run_id), suite.to_dict())


def load_suite(spark: SparkSession, root: str, suite_name: str, run_id: str) -> Suite:
    """Load the suite definition used by a past run."""
    return Suite.from_dict(read_record(spark, _suite_file(root, suite_name, run_id)))


def _imported_results_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/validation/imported", to_ddl(RESULT_COLUMNS))


def _scan_runs(spark: SparkSession, root: str, folder: str) -> DataFrame:
    reader = spark.read.schema(to_ddl(RESULT_COLUMNS)).option(
        "basePath", f"{root}/validation/runs"
    )
    return reader.parquet(folder).select(*RESULT_COLUMNS)


def _run_folder(root: str, suite: str, run_id: str) -> str:
    return f"{root}/validation/runs/suite={_validate_path_segment(suite)}/run_id={_validate_path_segment(run_id)}"


def _suite_file(root: str, suite: str, run_id: str) -> str:
    return f"{root}/validation/suites/{_validate_path_segment(suite)}/{_validate_path_segment(run_id)}.json"


def _validate_path_segment(name: str) -> str:
    """Guard against path traversal, since the name becomes part of a path that is overwritten."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"a suite or run name may hold letters, digits, '_', '.', '-': {name!r}"
        )
    return name
