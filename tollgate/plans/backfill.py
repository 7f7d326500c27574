"""Backfill jobs that process multiple run dates at once."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tollgate.errors import LoadRefused
from tollgate.feeds.spec import FeedSpec
from tollgate.operators.cleanse import refine
from tollgate.sources.warehouse import WarehouseTable
from tollgate.sources.zones import (
    RAW,
    REFINED,
    parse_raw_lines,
    overwrite_date_partitions,
    scan_raw_lines,
    scan_refined,
    list_run_dates,
)

log = logging.getLogger(__name__)


def rebuild_refined(
    spark: SparkSession,
    feed: FeedSpec,
    root: str,
    run_dates: Sequence[str] | None = None,
) -> list[str]:
    """Rebuild the refined partitions for `run_dates` (default: all) in one job; return the dates.

    No date is rejected. A corrupt line becomes a row with a null id, which validation will catch.
    """
    raw_dates = list_run_dates(spark, root, RAW)
    run_dates = raw_dates if run_dates is None else sorted(run_dates)
    if missing_dates := sorted(set(run_dates) - set(raw_dates)):
        raise FileNotFoundError(
            f"the raw zone has no folder for {', '.join(missing_dates)}"
        )
    if run_dates:
        lines_df = scan_raw_lines(spark, root).filter(F.col("run_date").isin(run_dates))
        raw_df = parse_raw_lines(lines_df, feed.raw_fields)
        refined_df = refine(raw_df, feed.refinement, keep=["run_date"])
        overwrite_date_partitions(refined_df, root, REFINED, "parquet", run_dates)
    return run_dates


def load_batches(
    table: WarehouseTable, run_dates: Iterable[str]
) -> dict[str, int | None]:
    """Load refined batches in date order.

    Returns the table's row count after each date's load, or None if that load was refused.
    """
    row_counts: dict[str, int | None] = {}
    for run_date in sorted(run_dates):
        try:
            row_counts[run_date] = table.load(
                scan_refined(table.spark, table.root, run_date)
            )
            log.info(
                "%s loaded: %s holds %d rows",
                run_date,
                table.name,
                row_counts[run_date],
            )
        except LoadRefused as exc:
            row_counts[run_date] = None
            log.warning("%s refused: %s", run_date, exc)
    return row_counts
