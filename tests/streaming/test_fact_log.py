"""Tests for late-arriving facts spread sparsely across many periods."""

from datetime import timedelta
from pathlib import Path

from tests.streaming.test_live_results import process_deliveries, make_delivery_at
from tests.support import (
    at,
    create_df,
    make_incident,
    collect_rows,
    create_warehouse_df,
)
from tollgate.feeds.incidents import DELIVERY_SCHEMA
from tollgate.streaming.activity import SurgeAlerts
from tollgate.streaming.bursts import AddressBursts
from tollgate.streaming.derived import FactLog
from tollgate.streaming.inbox import read_delivery_stream

FACT_SCHEMA = "fact bigint, period bigint"


def list_parquet_dirs(log):
    return {file.parent for file in Path(log.folder).rglob("*.parquet")}


def facts_of(spark, log, *periods):
    return collect_rows(
        log.facts_of(
            create_df(spark, [(period,) for period in periods], "period bigint")
        )
    )


def test_bursts_across_many_past_days_are_detected_with_few_log_dirs(spark, root):
    days = [at("2023-01-01T23:50") + timedelta(days=i) for i in range(100)]
    job = AddressBursts(spark, root)
    process_deliveries(job, *(make_delivery_at("a", day) for day in days))
    assert len(list_parquet_dirs(job.log)) <= 20

    gap = timedelta(minutes=20)
    process_deliveries(job, *(make_delivery_at("b", day + gap) for day in days))
    actual = collect_rows(
        job.table.read(), "first_published", "last_published", "incidents"
    )
    assert actual == [(day, day + gap, 2) for day in days]


def test_surges_across_many_past_weeks_are_detected_with_few_log_dirs(spark, root):
    weeks = [at("2023-01-01T09:00") + timedelta(weeks=i) for i in range(40)]
    baseline_df = create_warehouse_df(
        spark, [make_incident("old", at("2022-01-01"), issue_reported="Fire")]
    )
    job = SurgeAlerts(spark, root, baseline_df)
    process_deliveries(job, *(make_delivery_at("a", week) for week in weeks))
    assert len(list_parquet_dirs(job.log)) <= 20

    process_deliveries(job, *(make_delivery_at("b", week) for week in weeks))
    window_starts = [
        week - timedelta(minutes=offset) for week in weeks for offset in (45, 30, 15, 0)
    ]
    actual = collect_rows(job.table.read(), "window_start", "incidents")
    assert actual == [(start, 2) for start in window_starts]


def test_replayed_batch_does_not_duplicate_sparse_facts(spark, root):
    log = FactLog(root, "fact bigint")
    periods = range(-70, 30)
    for _ in range(2):
        log.add(create_df(spark, [(1, period) for period in periods], FACT_SCHEMA), 0)
    log.add(create_df(spark, [(2, -1)], FACT_SCHEMA), 1)

    assert facts_of(spark, log, *periods) == [(1, period, 0) for period in periods] + [
        (2, -1, 1)
    ]
    assert facts_of(spark, log, -1) == [(1, -1, 0), (2, -1, 1)]
    assert facts_of(spark, log) == []


def test_reading_small_period_prunes_adjacent_large_periods(spark, root, monkeypatch):
    monkeypatch.setattr("tollgate.streaming.derived.LARGE_PERIOD_FACTS", 2)
    log = FactLog(root, "fact bigint")
    large_period_rows = [(fact, period) for period in range(1, 21) for fact in (1, 2)]
    log.add(create_df(spark, [(1, 0), *large_period_rows], FACT_SCHEMA), 0)

    files = log.facts_of(create_df(spark, [(0,)], "period bigint")).inputFiles()
    assert spark.read.parquet(*files).count() == 1


def test_facts_spanning_centuries_round_trip_with_few_log_dirs(spark, root):
    log = FactLog(root, "fact bigint")
    periods = range(-70_000, 70_000, 700)
    for _ in range(2):
        log.add(create_df(spark, [(1, period) for period in periods], FACT_SCHEMA), 0)

    assert len(list_parquet_dirs(log)) <= 90
    assert facts_of(spark, log, *periods) == [(1, period, 0) for period in periods]
    assert facts_of(spark, log, -700, 1) == [(1, -700, 0)]


def test_running_stateful_stream_writes_small_period_to_one_file_per_batch(spark, root):
    baseline_df = create_warehouse_df(
        spark, [make_incident("old", at("2022-01-01"), issue_reported="Fire")]
    )
    job = SurgeAlerts(spark, root, baseline_df)
    inbox = f"{root}/inbox"
    Path(inbox).mkdir(parents=True)
    (query,) = job.start(read_delivery_stream(spark, inbox), processingTime="0 seconds")
    try:
        for num_reports in (40, 60):
            deliveries = [
                make_delivery_at(f"TR{i}", at("2024-01-01")) for i in range(num_reports)
            ]
            create_df(spark, deliveries, DELIVERY_SCHEMA).coalesce(1).write.parquet(
                inbox, "append"
            )
            query.processAllAvailable()
    finally:
        query.stop()

    assert [
        len(list(directory.glob("*.parquet")))
        for directory in list_parquet_dirs(job.log)
    ] == [1, 1]
    assert collect_rows(job.table.read(), "incidents") == [(60,)] * 4
