"""Spark session configuration and shared storage for intermediate tables."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.sources.files import temporary_folder

# These settings affect results, so they are also applied to caller-provided sessions.
RESULT_SETTINGS = {
    # Use UTC for date parts and for timestamps without an offset.
    "spark.sql.session.timeZone": "UTC",
    # Keep title casing a one-to-one character mapping, with a fast path for ASCII text.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike the default encoding, this one has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every run date and micro-batch repeats the same plans. These let them share compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SCRATCH_FOLDER_KEY = "spark.tollgate.scratchFolder"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tollgate")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings that affect query results."""
    for key, value in RESULT_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tollgate-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    parent = (
        spark.conf.get(_SCRATCH_FOLDER_KEY, None) or f"{shared_folder(spark)}/tollgate"
    )
    return f"{parent}/{prefix}_{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place the block's work folders under a temporary folder that is deleted on exit.

    Results can depend on intermediate tables, so write them out before leaving the block.
    """
    previous = spark.conf.get(_SCRATCH_FOLDER_KEY, "")
    with temporary_folder(
        spark, previous or f"{shared_folder(spark)}/tollgate"
    ) as folder:
        spark.conf.set(_SCRATCH_FOLDER_KEY, folder)
        try:
            yield
        finally:
            spark.conf.set(_SCRATCH_FOLDER_KEY, previous)


def materialize(
    df: DataFrame, label: str = "stage", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back.

    Use it for a result that is read more than once or that ends a loop iteration. The table
    survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
    """
    folder = work_folder(df.sparkSession, label)
    df.write.parquet(folder, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few JSON-serializable rows without starting Python workers."""
    records = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], max_workers: int = 8
) -> list[R]:
    """Run one independent Spark job per item in a thread pool and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
