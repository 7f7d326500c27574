"""The daily pipeline: extract, refine, validate and load a feed for one run date."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollgate.errors import BatchFailed, BatchRejected, GateFailed
from tollgate.feeds.spec import FeedSpec
from tollgate.functions.periods import run_start
from tollgate.operators.cleanse import refine
from tollgate.operators.quality import find_all_null_columns
from tollgate.plans.extracts import Extract, DataFrameSource
from tollgate.plans.journal import Facts, StepJournal
from tollgate.plans.publish import PublishedReports
from tollgate.plans.validate import (
    read_approved_batch,
    make_run_id,
    validate_batch,
    revoke_approval,
)
from tollgate.session import configure, run_concurrently, create_small_dataframe
from tollgate.sources.feed import Landings, get_landed_row_count
from tollgate.sources.files import exists
from tollgate.sources.results import clear_results
from tollgate.sources.warehouse import DEFAULT_DATABASE, WarehouseTable
from tollgate.sources.zones import REFINED, dated_folder, scan_raw_json, write_refined

log = logging.getLogger(__name__)

LOADED = "loaded"

type Step = Callable[[str], Facts]


@dataclass(frozen=True)
class RunOutcome:
    """The result for one run date. A metric is None if its step did not run or did not report it.

    Attributes:
        outcome: "loaded", or the `outcome` of the BatchFailed that stopped the run.
        table_rows: The warehouse table's row count after the run.
        reason: The error message, if the batch failed.
    """

    run_date: str
    outcome: str
    table_rows: int
    extracted_rows: int | None = None
    failed_checks: int | None = None
    reason: str | None = None


class DailyBatch:
    """Runs a feed through its four steps, which share data only through folders under `root`.

    The warehouse table is overwritten only if every step succeeds. Each step is idempotent and is
    recorded in a journal on completion, so an interrupted run can be resumed. The `reports` are
    refreshed after every date, regardless of its outcome.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: FeedSpec,
        root: str,
        database: str = DEFAULT_DATABASE,
        reports: PublishedReports | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.feed = feed
        self.root = root
        self.table = WarehouseTable(spark, root, feed.table, database)
        self.reports = reports

    def run(
        self,
        run_date: str,
        source: Extract,
        resume: bool = False,
        run_time: datetime | None = None,
    ) -> RunOutcome:
        """Run one date from its first step, or from its first unfinished step if `resume` is set.

        A rerun overwrites the date's check results, unless each attempt has its own `run_time`.
        """
        return self.run_dates([run_date], source, resume, lambda _: run_time)[0]

    def run_dates(
        self,
        run_dates: Iterable[str],
        source: Extract,
        resume: bool = False,
        get_run_time: Callable[[str], datetime | None] = run_start,
    ) -> list[RunOutcome]:
        """Run multiple dates with the same result as running them sequentially.

        A failed date does not stop later ones. Only the loads depend on each other, so all dates
        are extracted in one call, then refined and validated concurrently.
        """
        journals = [
            StepJournal(self.spark, self.root, run_date)
            for run_date in sorted(set(run_dates))
        ]
        if not resume:
            for journal in journals:
                journal.restart()
        dates_to_extract = [
            j.run_date for j in journals if "extract" not in j.finished()
        ]
        landings = (
            source.land(self.spark, self.root, dates_to_extract)
            if dates_to_extract
            else {}
        )
        steps = {
            "extract": partial(_extract_metrics, landings),
            "refine": lambda run_date: self.refine(run_date, get_run_time(run_date)),
            "validate": lambda run_date: self.validate(
                run_date, get_run_time(run_date)
            ),
        }
        run_concurrently(self.spark, partial(_advance, steps), journals)

        outcomes = []
        for journal in journals:
            results = _advance(steps | {"load": self.load}, journal)
            if "table_rows" not in results:
                results["table_rows"] = self.table.row_count()
            outcomes.append(RunOutcome(journal.run_date, **results))
            if self.reports:
                self.reports.refresh(self.spark, self.table)
        return outcomes

    def extract(self, run_date: str, source: Extract) -> Facts:
        """Write the date's unprocessed records to the raw zone."""
        return _extract_metrics(
            source.land(self.spark, self.root, [run_date]), run_date
        )

    def refine(self, run_date: str, run_time: datetime | None = None) -> Facts:
        """Transform the date's raw files into its refined batch.

        If the batch is rejected, stale output from earlier runs is invalidated: the date's refined
        batch is emptied, and the check results that this run would have overwritten are cleared.
        """
        spark = self.spark
        feed = self.feed
        root = self.root
        revoke_approval(spark, root, run_date)
        raw_df = scan_raw_json(spark, root, run_date, feed.raw_schema)
        refined_df = refine(raw_df, feed.refinement)
        if all_null_cols := find_all_null_columns(raw_df, feed.required):
            if exists(spark, dated_folder(root, REFINED, run_date)):
                write_refined(refined_df.limit(0), root, run_date)
            clear_results(
                spark, root, feed.suite.name, make_run_id(feed, run_date, run_time)
            )
            raise BatchRejected(f"no record has a value for {', '.join(all_null_cols)}")
        write_refined(refined_df, root, run_date)
        return {}

    def validate(self, run_date: str, run_time: datetime | None = None) -> Facts:
        """Validate the date's refined batch and store the results."""
        validate_batch(self.spark, self.feed, self.root, run_date, run_time)
        return {"failed_checks": 0}

    def load(self, run_date: str) -> Facts:
        """Overwrite the warehouse table with exactly the files that passed the date's validation."""
        row_count = self.table.load(
            read_approved_batch(self.spark, self.root, run_date)
        )
        return {"outcome": LOADED, "table_rows": row_count}


def _extract_metrics(landings: Landings, run_date: str) -> Facts:
    return {"extracted_rows": get_landed_row_count(landings, run_date)}


def _advance(steps: Mapping[str, Step], journal: StepJournal) -> Facts:
    """Run a date's unfinished steps in order, stopping once a step reports a final outcome."""
    finished_steps = journal.finished()
    results: Facts = {}
    for name, step in steps.items():
        if name not in finished_steps:
            finished_steps[name] = _run_step(name, step, journal.run_date)
            journal.record(name, finished_steps[name])
        results |= finished_steps[name]
        if "outcome" in results:
            break
    return results


def _run_step(name: str, step: Step, run_date: str) -> Facts:
    """Run a step and return its results, or the failure details if it raises BatchFailed."""
    try:
        results = step(run_date)
    except BatchFailed as exc:
        log.warning("%s stops at %s: %s", run_date, name, exc)
        results = {"outcome": exc.outcome, "reason": str(exc)}
        if isinstance(exc, GateFailed):
            results["failed_checks"] = len(exc.failed_checks)
    else:
        log.info("%s finished %s: %s", run_date, name, results)
    return results


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: Iterable[RunOutcome]
) -> DataFrame:
    """Convert run outcomes to a DataFrame with one row per run date."""
    schema = (
        "run_date string, outcome string, extracted_rows bigint, failed_checks int,"
        " table_rows bigint"
    )
    return create_small_dataframe(spark, map(asdict, outcomes), schema)


def run_batch(
    raw_df: DataFrame,
    spec: FeedSpec,
    root: str,
    run_date: str,
    database: str = DEFAULT_DATABASE,
) -> RunOutcome:
    """Ingest, refine, validate and load records from an existing DataFrame."""
    return DailyBatch(raw_df.sparkSession, spec, root, database).run(
        run_date, DataFrameSource(raw_df)
    )
