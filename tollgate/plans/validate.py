"""Validation job: check a date's refined batch, store the results, and approve or reject the batch.

An approval lists the validated files, and only those files can be loaded.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tollgate.errors import GateFailed, LoadRefused
from tollgate.feeds.spec import FeedSpec
from tollgate.functions.periods import run_start
from tollgate.operators.quality import check_label, has_passed, run_suite
from tollgate.session import run_concurrently
from tollgate.sources.files import RecordLog
from tollgate.sources.results import save_suite, store_results
from tollgate.sources.zones import REFINED, dated_folder, find_files, read_files

log = logging.getLogger(__name__)


def make_run_id(feed: FeedSpec, run_date: str, run_time: datetime | None = None) -> str:
    """Build the validation run id from `run_time`, which defaults to the start of `run_date`."""
    return f"{(run_time or run_start(run_date)).astimezone(UTC):%Y%m%d-%H%M%S}-{feed.run_name}"


def validate_batch(
    spark: SparkSession,
    feed: FeedSpec,
    root: str,
    run_date: str,
    run_time: datetime | None = None,
) -> None:
    """Validate a date's batch files and approve them for loading, or raise GateFailed.

    The suite and results are stored first, pass or fail. Without `run_time`, revalidating a date
    overwrites its results. Pass a distinct `run_time` per attempt to keep them all.
    """
    revoke_approval(spark, root, run_date)
    folder = dated_folder(root, REFINED, run_date)
    suite = feed.suite
    files = find_files(spark, folder, feed.batch_pattern)
    run_id = make_run_id(feed, run_date, run_time)
    save_suite(spark, root, suite, run_id)
    batch = read_files(spark, folder, files)
    results = run_suite(batch, suite, run_id, run_time or run_start(run_date))
    stored_results = store_results(results, root, suite.name, run_id)
    failed_checks = stored_results.filter(~has_passed()).select(check_label()).collect()
    if failed_checks:
        raise GateFailed(sorted(label for (label,) in failed_checks))
    _approval_log(spark, root, run_date).add(files)


def validate_batches(
    spark: SparkSession, feed: FeedSpec, root: str, run_dates: Sequence[str]
) -> list[str]:
    """Validate several dates concurrently, log any failures, and return the dates that pass."""

    def try_validate(run_date: str) -> bool:
        try:
            validate_batch(spark, feed, root, run_date)
        except GateFailed as error:
            log.warning("%s may not be loaded; %s", run_date, error)
            return False
        return True

    results = run_concurrently(spark, try_validate, run_dates)
    return [
        run_date for run_date, passed in zip(run_dates, results, strict=True) if passed
    ]


def read_approved_batch(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Read exactly the files that passed a date's latest validation, or raise LoadRefused."""
    files = next(_approval_log(spark, root, run_date).newest_first(), [])
    if not files:
        raise LoadRefused(f"the batch of {run_date} has not passed validation")
    folder = dated_folder(root, REFINED, run_date)
    if not set(files) <= set(find_files(spark, folder, "")):
        raise LoadRefused(f"the batch of {run_date} was replaced after its validation")
    batch = read_files(spark, folder, files)
    if batch.isEmpty():
        raise LoadRefused(f"the batch of {run_date} is empty")
    return batch


def revoke_approval(spark: SparkSession, root: str, run_date: str) -> None:
    """Block a date from being loaded until it passes validation again."""
    approvals = _approval_log(spark, root, run_date)
    if next(approvals.newest_first(), []):
        approvals.add([])


def _approval_log(spark: SparkSession, root: str, run_date: str) -> RecordLog:
    return RecordLog(spark, dated_folder(root, "validation/approved", run_date))
