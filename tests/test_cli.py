import json
import shutil

import pytest

from tests.support import at, create_df, create_raw_df, report, collect_rows
from tollgate.cli import main
from tollgate.cli.options import EXIT_BATCH_FAILED
from tollgate.feeds.incidents import DELIVERY_SCHEMA, ID
from tollgate.session import default_settings
from tollgate.streaming.reports import LatestReportsJob


@pytest.fixture
def call(spark, root, capsys):
    """Run a CLI command on the test's storage root and return its exit code and JSON output."""

    def run_cli(*args):
        exit_code = main([*args, "--root", root, "--database", "command_line"])
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_cli


@pytest.fixture
def result_of(spark, call, tmp_path_factory):
    def run_and_read_output(*args):
        output_dir = str(tmp_path_factory.mktemp("result") / "rows")
        call(*args, "--output", output_dir)
        return spark.read.parquet(output_dir)

    return run_and_read_output


@pytest.fixture
def records(spark, tmp_path_factory):
    def write_records(*reports):
        records_dir = str(tmp_path_factory.mktemp("records") / "rows")
        create_raw_df(spark, *reports).write.parquet(records_dir)
        return f"--records={records_dir}"

    return write_records


def test_run_loads_table_used_by_other_commands(spark, call, records, result_of, root):
    exit_code, output = call(
        "run", "--run-date=20240101", records(report("a"), report("b"))
    )
    assert (exit_code, output["outcome"], output["table_rows"]) == (0, "loaded", 2)
    assert collect_rows(result_of("report", "counts_by_period"), "incident_count") == [
        (2,)
    ]
    assert collect_rows(result_of("impact", "--run-date=20240101"), "verdict") == [
        ("same",)
    ]
    assert call("history", "--run-date=20240101") == (
        0,
        {"history_through": "20240101"},
    )

    delivery = report("c") | {"delivery_id": 1, "received_at": at("2024-01-01")}
    create_df(spark, [delivery], DELIVERY_SCHEMA).write.parquet(f"{root}/inbox")
    assert call("upsert", f"--deliveries={root}/inbox")[1] == {
        "table_rows": 3,
        "rejected_rows": 0,
    }
    call("stream", "upsert_current")
    assert collect_rows(LatestReportsJob(spark, root).table.read(), ID) == [("c",)]

    with default_settings(
        spark, {"spark.tollgate.jdbc.url": "jdbc:derby:memory:cli;create=true"}
    ):
        assert call("export") == (0, {"exported_rows": 3})
    assert call("rollback") == (0, {"table_rows": 2})


def test_individual_steps_report_quality_gate_failure(call, records, result_of):
    date_arg = "--run-date=20240101"
    assert call("extract", date_arg, records(report(), report(None))) == (
        0,
        {"extracted_rows": 2},
    )
    assert call("refine", date_arg)[0] == 0
    assert call("validate", date_arg)[0] == EXIT_BATCH_FAILED
    assert call("load", date_arg)[0] == EXIT_BATCH_FAILED
    assert collect_rows(result_of("quality", "runs"), "failed_checks") == [
        (f"not_null:{ID}",)
    ]
    assert call("salvage", date_arg) == (0, {"table_rows": 1, "quarantined_rows": 1})
    assert call("replay", date_arg) == (0, {"table_rows": 1, "quarantined_rows": 1})


def test_all_timestamped_runs_are_retained_and_published(
    spark, call, records, result_of
):
    run_args = "run", "--run-date=20240101", "--publish"
    assert (
        call(*run_args, "--run-time=2024-01-01T06:00", records(report(), report(None)))[
            0
        ]
        != 0
    )
    assert (
        call(*run_args, "--run-time=2024-01-01T09:00+02:00", records(report()))[0] == 0
    )
    expected = [("20240101-060000-daily", False), ("20240101-070000-daily", True)]
    assert (
        collect_rows(result_of("quality", "attempts"), "run_id", "success") == expected
    )
    quality_table, _ = call("publish")[1]["published"]
    assert collect_rows(spark.table(quality_table), "run_id", "success") == expected


def test_landed_extracts_can_be_audited_merged_and_refined(call, records, result_of):
    call("extract", "--run-date=20240101", records(report("a"), report("a")))
    call("extract", "--run-date=20240102", records(report("b")))
    assert collect_rows(result_of("audit", "duplicates", "--run-date=20240101")) == [
        ("a", 2, 1, "")
    ]
    assert collect_rows(result_of("compare", "changes"), "change_type") == [
        ("added",),
        ("removed",),
    ]
    assert (
        collect_rows(result_of("compare", "schema", "--since=20240102"), "drift")
        == [("none",)] * 9
    )
    assert call("merge", "--run-date=20240101") == (0, {"merged_through": "20240101"})
    drift_df = result_of("reconcile", "--run-date=20240102")
    assert collect_rows(drift_df, ID, "verdict") == [("a", "extra"), ("b", "missing")]
    assert call("backfill") == (0, {"refined": ["20240101", "20240102"]})


def test_partial_extract_cannot_overwrite_table(call):
    with pytest.raises(SystemExit, match="erase history"):
        call("run", "--run-date=20240101", "--url=file:///{since}/{offset}")


def test_named_queries_are_listed_and_run(spark, awkward_dir, capsys):
    assert main(["list"]) == 0
    assert "feed_fetch_audit" in capsys.readouterr().out
    assert main(["query", "feed_fetch_audit", "--data", awkward_dir]) == 0
    assert "retried_pages" in capsys.readouterr().out


def test_expired_extract_is_restored_from_archive(call, records, root):
    call("extract", "--run-date=20240101", records(report("a"), report("a")))
    call("extract", "--run-date=20240102", records(report("b")))
    partition_dir = f"{root}/raw/run_date=20240101"
    assert call("archive") == (
        0,
        {"expendable_folders": [partition_dir], "differing_dates": []},
    )
    with pytest.raises(SystemExit, match="still has"):
        call("restore", "--run-date=20240101")
    shutil.rmtree(partition_dir)
    assert call("restore", "--run-date=20240101") == (0, {"restored_rows": 2})
