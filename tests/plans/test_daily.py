import json
from dataclasses import dataclass, replace
from pathlib import Path

import pytest

from tests.support import at, inject_task_failure, create_raw_df, report, collect_rows
from tollgate.audits.operations import validation_attempts
from tollgate.errors import LoadRefused
from tollgate.feeds.incidents import ID, INCIDENTS, refine_reports
from tollgate.plans.backfill import rebuild_refined
from tollgate.plans.daily import DailyBatch, RunOutcome, run_batch
from tollgate.plans.extracts import DataFrameSource
from tollgate.plans.publish import PublishedReports
from tollgate.sources.datasets import create_scratch_table
from tollgate.sources.results import load_suite, read_history
from tollgate.sources.warehouse import read_stored_table
from tollgate.sources.zones import RAW, REFINED, dated_folder, scan_refined

DAY_ONE, DAY_TWO = "20240101", "20240102"


@dataclass
class RawTextSource:
    """Test source that writes the given text to the raw zone verbatim."""

    text: str

    def land(self, spark, root, run_dates):
        (run_date,) = run_dates
        folder = Path(dated_folder(root, RAW, run_date))
        folder.mkdir(parents=True)
        (folder / "incidents.json").write_text(self.text)
        return {run_date: self.text.count("\n") + 1}


@pytest.fixture
def job(spark):
    """Return a daily batch job whose table is preloaded with the report "old"."""
    table = create_scratch_table(spark, INCIDENTS.table)
    seed_df = create_raw_df(spark, report("old"))
    initial_outcome = run_batch(seed_df, INCIDENTS, table.root, DAY_ONE, table.database)
    assert initial_outcome == RunOutcome(
        DAY_ONE, "loaded", table_rows=1, extracted_rows=1, failed_checks=0
    )
    return DailyBatch(spark, INCIDENTS, table.root, table.database)


def ids_in_table(job):
    return [
        report_id for (report_id,) in collect_rows(job.spark.table(job.table.name), ID)
    ]


@pytest.mark.parametrize(
    ("records", "outcome", "failed_checks"),
    [
        ([], "rejected", None),
        ([report(latitude=None)], "rejected", None),
        ([report(), report(None, address=None)], "gate_failed", 2),
        ([report(), report(published_date="soon")], "load_failed", 0),
    ],
    ids=["empty feed", "vanished field", "null id and address", "unreadable time"],
)
def test_invalid_batch_leaves_table_unchanged(
    spark, job, records, outcome, failed_checks
):
    result = job.run(DAY_TWO, DataFrameSource(create_raw_df(spark, *records)))
    expected = RunOutcome(DAY_TWO, outcome, 1, len(records), failed_checks)
    assert replace(result, reason=None) == expected
    assert ids_in_table(job) == ["old"]
    assert read_history(spark, job.root).count() == (
        13 if failed_checks is None else 26
    )


def test_single_truncated_line_fails_quality_gate(job):
    line = json.dumps(report())
    assert (
        job.run(DAY_TWO, RawTextSource(f"{line}\n{line[:-9]}")).outcome == "gate_failed"
    )


def test_rerun_overwrites_table_and_its_validation_results(spark, job):
    job.run(
        DAY_ONE,
        DataFrameSource(create_raw_df(spark, report("b"), report("a"), report("a"))),
    )
    assert ids_in_table(job) == ["a", "a", "b"]
    history_df = read_history(spark, job.root)
    assert collect_rows(history_df, "element_count") == [(None,)] * 8 + [(3,)] * 5
    saved_suite = load_suite(
        spark, job.root, INCIDENTS.suite.name, history_df.first().run_id
    )
    assert saved_suite == INCIDENTS.suite


def test_rejected_rerun_clears_partition_and_blocks_load(spark, job):
    assert job.run(DAY_ONE, DataFrameSource(create_raw_df(spark))).outcome == "rejected"
    assert scan_refined(spark, job.root, DAY_ONE).count() == 0
    assert read_history(spark, job.root).count() == 0
    with pytest.raises(LoadRefused, match="has not passed"):
        job.load(DAY_ONE)
    job.validate(DAY_ONE)
    with pytest.raises(LoadRefused, match="is empty"):
        job.load(DAY_ONE)
    assert ids_in_table(job) == ["old"]


def test_history_retains_failed_attempt_after_retries(spark, job):
    attempts = {"06:00": [report(), report(None)], "07:30": [report()], "09:00": []}
    for start_time, records in attempts.items():
        job.run(
            DAY_TWO,
            DataFrameSource(create_raw_df(spark, *records)),
            run_time=at(f"2024-01-02T{start_time}"),
        )
    attempts_df = validation_attempts(read_history(spark, job.root)).filter(
        f"run_date = '{DAY_TWO}'"
    )
    assert collect_rows(
        attempts_df, "run_id", "attempt_no", "null_ids", "success", "is_latest"
    ) == [
        ("20240102-060000-daily", 1, 1, False, False),
        ("20240102-073000-daily", 2, 0, True, True),
    ]


def test_skips_non_matching_folders_and_folders_added_after_validation(spark, job):
    def write_refined_record(folder, record):
        path = f"{dated_folder(job.root, REFINED, DAY_ONE)}/{folder}"
        refine_reports(create_raw_df(spark, record)).write.parquet(path)

    write_refined_record("late/incidents.parquet", report("checked"))
    write_refined_record("review.parquet", report("decoy", address=None))
    job.validate(DAY_ONE)
    write_refined_record("extra/incidents.parquet", report("unchecked"))
    job.load(DAY_ONE)
    assert ids_in_table(job) == ["checked", "old"]

    rebuild_refined(spark, INCIDENTS, job.root)
    with pytest.raises(LoadRefused, match="replaced after"):
        job.load(DAY_ONE)


def test_each_run_refreshes_published_reports(spark, job):
    quality_table, totals_table = (
        f"{job.table.database}.{name}" for name in ("quality", "totals")
    )
    job.reports = PublishedReports(
        quality_table, totals_table, lambda df: df.groupBy().count()
    )

    job.run(DAY_TWO, DataFrameSource(create_raw_df(spark, report(), report(None))))
    assert collect_rows(spark.table(quality_table), "success") == [(False,), (True,)]
    assert collect_rows(spark.table(totals_table)) == [(1,)]
    job.run(DAY_TWO, DataFrameSource(create_raw_df(spark, report("a"), report("b"))))
    assert collect_rows(spark.table(quality_table), "success") == [(True,), (True,)]

    spark.sql(f"DROP TABLE {totals_table}")
    job.reports.refresh(spark, job.table)

    job.reports = replace(
        job.reports, summarise=lambda df: inject_task_failure(df.groupBy().count())
    )
    with pytest.raises(Exception, match="broken on purpose"):
        job.run(DAY_TWO, DataFrameSource(create_raw_df(spark, report("c"))))
    assert collect_rows(spark.table(totals_table)) == [(2,)]
    assert collect_rows(read_stored_table(spark, totals_table, job.root)) == [(2,)]


@pytest.mark.parametrize("step", ["refine", "validate", "load"])
def test_run_resumes_from_first_step_not_marked_complete(spark, job, monkeypatch, step):
    def run_step_then_interrupt(*args):
        getattr(DailyBatch, step)(job, *args)
        raise KeyboardInterrupt

    monkeypatch.setattr(job, step, run_step_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        job.run(DAY_TWO, DataFrameSource(create_raw_df(spark, report("new"))))

    restarted_job = DailyBatch(spark, INCIDENTS, job.root, job.table.database)
    outcome = restarted_job.run(
        DAY_TWO, DataFrameSource(create_raw_df(spark, report("unread"))), resume=True
    )
    assert outcome == RunOutcome(DAY_TWO, "loaded", 1, 1, 0)
    assert ids_in_table(job) == ["new"]
    assert read_history(spark, job.root).count() == 26


def test_resume_retries_failed_write(spark, job):
    raw_df = create_raw_df(spark, report("a"), report("b")).repartition(2)
    with pytest.raises(Exception, match="broken on purpose"):
        job.run(DAY_TWO, DataFrameSource(inject_task_failure(raw_df, f"{ID} = 'b'")))
    assert ids_in_table(job) == ["old"]

    assert job.run(DAY_TWO, DataFrameSource(raw_df), resume=True).extracted_rows == 2
    assert ids_in_table(job) == ["a", "b"]


def test_config_rejects_mismatched_table_schema():
    with pytest.raises(ValueError, match="weather"):
        replace(
            INCIDENTS, table=replace(INCIDENTS.table, columns={"weather": "string"})
        )
