"""Tests for the contents of streaming output tables between micro-batches."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    at,
    create_df,
    make_incident,
    report,
    collect_rows,
    create_warehouse_df,
)
from tollgate.feeds.incidents import DELIVERY_SCHEMA, ID, PUBLISHED, STATUS, STATUS_TIME
from tollgate.streaming.activity import HourlyIssueCounts, SurgeAlerts
from tollgate.streaming.bursts import AddressBursts
from tollgate.streaming.gate import GatedPublish
from tollgate.streaming.inbox import read_delivery_stream
from tollgate.streaming.reports import OpenCloseMatchJob, StatusChangesJob


def make_delivery(report_id, time_of_day, received=None, **overrides):
    published = f"2024-01-01T{time_of_day}"
    metadata = {"delivery_id": 0, "received_at": at(received or published)}
    return report(report_id, published_date=published, **overrides) | metadata


def make_delivery_at(report_id, event_time, status="ACTIVE", received=None):
    fields = {
        PUBLISHED: event_time.isoformat(),
        STATUS_TIME: event_time.isoformat(),
        STATUS: status,
    }
    return report(report_id, **fields) | {
        "delivery_id": 0,
        "received_at": received or event_time,
    }


def process_deliveries(job, *deliveries):
    inbox = f"{job.root}/inbox"
    create_df(job.spark, deliveries, DELIVERY_SCHEMA).write.parquet(inbox, "append")
    job.catch_up(read_delivery_stream(job.spark, inbox))


def test_hour_is_published_when_next_starts_and_retracted_by_invalid_late_record(
    spark, root
):
    job = GatedPublish(spark, root)
    process_deliveries(job, make_delivery("a", "09:10"))
    assert collect_rows(job.published.read()) == []

    process_deliveries(job, make_delivery("b", "10:00"))
    assert collect_rows(job.published.read(), ID) == [("a",)]

    process_deliveries(job, make_delivery("c", "09:59", address=None))
    job.close()
    job.close()
    assert collect_rows(job.published.read(), ID) == [("b",)]
    assert collect_rows(job.held.read(), ID) == [("a",), ("c",)]
    assert job.checks.read().count() == 2 * 13


def test_delivery_is_late_only_when_delay_exceeds_one_day(spark, root):
    job = HourlyIssueCounts(spark, root)
    process_deliveries(
        job,
        make_delivery("a", "09:00", "2024-01-02T09:00"),
        make_delivery("b", "09:00", "2024-01-02T09:00:01"),
    )
    assert collect_rows(job.table.read()) == [
        (at("2024-01-01T09:00"), "Minor Crash", 1, 1)
    ]
    assert collect_rows(spark.read.parquet(job.late_folder), ID) == [("b",)]


def test_lateness_check_handles_extreme_arrival_timestamps(spark, root):
    earliest, latest = ({"received_at": micros} for micros in (1 - 2**63, 2**63 - 1))
    pre_epoch_delivery = make_delivery_at("b", at("1969-12-31"))
    job = HourlyIssueCounts(spark, root)
    process_deliveries(
        job, make_delivery("a", "09:00") | earliest, pre_epoch_delivery | latest
    )
    assert collect_rows(job.table.read()) == [
        (at("2024-01-01T09:00"), "Minor Crash", 1, 1)
    ]
    assert collect_rows(spark.read.parquet(job.late_folder), ID) == [("b",)]


def test_late_report_merges_two_bursts(spark, root):
    job = AddressBursts(spark, root)
    process_deliveries(
        job,
        make_delivery("a", "09:00"),
        make_delivery("b", "09:30"),
        make_delivery("c", "10:30"),
        make_delivery("d", "10:31"),
    )
    assert collect_rows(job.table.read(), "incidents") == [(2,), (2,)]

    process_deliveries(job, make_delivery("a", "10:00"))
    assert collect_rows(job.table.read(), "incidents") == [(4,)]


def test_burst_extends_across_multiple_days_in_both_directions(spark, root):
    event_times = [at("2024-01-01") + timedelta(minutes=30 * i) for i in range(300)]
    deliveries = [
        make_delivery_at(f"TR{i}", event_time)
        for i, event_time in enumerate(event_times)
    ]
    job = AddressBursts(spark, root)
    process_deliveries(job, *deliveries[1:170], *deliveries[171:])
    process_deliveries(job, deliveries[170])
    process_deliveries(job, deliveries[0])
    actual = collect_rows(
        job.table.read(), "first_published", "last_published", "incidents"
    )
    assert actual == [(event_times[0], event_times[-1], 300)]


@pytest.mark.parametrize(
    ("kind", "column", "rewritten"),
    [
        (AddressBursts, "last_published", [(at("2024-01-03T09:20"),)]),
        (OpenCloseMatchJob, "closed_at", [(at("2024-01-03T09:20"),)]),
        (StatusChangesJob, "to_status", [("Active",), ("Archived",)]),
    ],
)
def test_batch_reads_and_rewrites_only_affected_data(
    spark, root, kind, column, rewritten
):
    job = kind(spark, root)
    days = [at(f"2024-01-0{day}T09:00") for day in range(1, 8)]
    process_deliveries(
        job,
        *(
            make_delivery_at(f"{prefix}{day.day}", day)
            for day in days
            for prefix in "ab"
        ),
    )
    for file in Path(job.log.folder).rglob("*.parquet"):
        if f"period={days[2].timestamp() // 86_400:.0f}/" not in str(file):
            file.write_text("spoilt on purpose, so that reading it fails")

    process_deliveries(
        job,
        make_delivery_at(
            "a3", at("2024-01-03T09:20"), "ARCHIVED", received=at("2024-01-09")
        ),
    )
    assert collect_rows(job.table.read_last_write(), column) == rewritten


def test_stateful_job_requires_explicit_shuffle_partitions_on_cluster(
    spark, root, monkeypatch
):
    job = StatusChangesJob(spark, root)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="shuffle.partitions"):
        job.start(spark.range(0))


def test_alert_is_retracted_when_issue_share_drops(spark, root):
    issues = ["Minor Crash", "Fire"]
    baseline_rows = [
        make_incident("old", at("2023-01-01"), issue_reported=issue) for issue in issues
    ]
    job = SurgeAlerts(spark, root, create_warehouse_df(spark, baseline_rows))
    process_deliveries(job, make_delivery("a", "09:00"), make_delivery("b", "09:01"))
    assert collect_rows(job.table.read(), "incidents", "usual_share") == [(2, 0.5)] * 4

    process_deliveries(job, make_delivery("c", "09:02", issue_reported="FIRE"))
    assert collect_rows(job.table.read()) == []
