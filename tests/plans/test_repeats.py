"""Tests that rerunning a job or running it incrementally produces the same final state."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.awkward import RUN_DATES
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    get_physical_plan,
    create_raw_df,
    report,
    collect_rows,
)
from tollgate.feeds.incidents import (
    DELIVERY_SCHEMA,
    ID,
    INCIDENTS,
    REFINED_SCHEMA,
    refine_reports,
)
from tollgate.plans.backfill import rebuild_refined
from tollgate.plans.incremental import incremental_table, merge_extracts
from tollgate.plans.quarantine import load_with_quarantine, replay_quarantine
from tollgate.plans.queries import TWELVE_HOUR_TIME_FORMAT
from tollgate.plans.status_history import StatusHistory
from tollgate.plans.upsert import (
    MonthlySummary,
    merge_deliveries,
    get_latest_stored_times,
    plan_merge,
    rejected_deliveries,
)
from tollgate.sources import zones
from tollgate.sources.datasets import read_table, create_scratch_table
from tollgate.sources.versioned import VersionedTable


@pytest.fixture
def snapshots(spark, awkward_dir):
    return read_table(spark, awkward_dir, "daily_snapshots")


def test_backfill_is_idempotent(spark, awkward_dir, root):
    zones.restore_raw_files(read_table(spark, awkward_dir, "raw_lines"), root)
    run_dates = rebuild_refined(spark, INCIDENTS, root)
    rebuild_refined(spark, INCIDENTS, root, run_dates[1:])
    refined_df = zones.scan_zone(spark, root, zones.REFINED, REFINED_SCHEMA)
    assert_matches_sql(refined_df, "backfill_refined_zone", awkward_dir)


def test_incremental_merge_is_idempotent_for_latest_run_date(
    spark, snapshots, awkward_dir, root
):
    table = incremental_table(spark, root)
    for run_dates in (RUN_DATES[:1], RUN_DATES[:3], RUN_DATES[2:]):
        merge_extracts(table, snapshots.filter(F.col("run_date").isin(run_dates)))
    assert_matches_sql(table.read(), "incremental_daily_merge", awkward_dir)
    with pytest.raises(ValueError, match="already reaches"):
        merge_extracts(table, snapshots)


def test_incremental_status_history_matches_full_build(
    spark, snapshots, awkward_dir, root
):
    history = StatusHistory(spark, root)
    for run_date in [*RUN_DATES, RUN_DATES[-1]]:
        history.extend(
            refine_reports(snapshots.filter(F.col("run_date") == run_date)), run_date
        )
    assert_matches_sql(history.table.read(), "status_history", awkward_dir)


def test_monthly_summary_update_is_idempotent(spark, awkward_dir, root):
    stored_df = read_table(spark, awkward_dir, "warehouse_incidents")
    merge_plan = plan_merge(
        stored_df, read_table(spark, awkward_dir, "incident_updates")
    )
    summary = MonthlySummary(spark, root)
    summary.rebuild(stored_df)
    for _ in range(2):
        summary.apply(merge_plan, "monday")
    assert_matches_sql(summary.table.read(), "refresh_monthly_summary", awkward_dir)


def test_replayed_deliveries_do_not_revert_or_duplicate_rows(spark):
    def delivery(delivery_id, **overrides):
        return report(**overrides) | {
            "delivery_id": delivery_id,
            "received_at": at("2024-01-01"),
        }

    stale_delivery = delivery(
        2, address="STALE", traffic_report_status_date_time="2020"
    )
    deliveries = [delivery(1), stale_delivery, delivery(3, address=None)]
    table = create_scratch_table(spark, INCIDENTS.table)
    for batch in (deliveries, deliveries[1:]):
        merge_deliveries(table, create_df(spark, batch, DELIVERY_SCHEMA))

    assert collect_rows(table.read(), ID, "address") == [("TR1", "Elm St / Oak Ave")]
    rejected_df = rejected_deliveries(spark, table.root).read()
    assert collect_rows(rejected_df, "delivery_id", "null_columns") == [(3, "address")]
    assert len(list(table.files.tags())) == 1


def test_latest_stored_times_filters_to_delivered_ids_before_aggregating(
    spark, awkward_dir
):
    stored_df = read_table(spark, awkward_dir, "warehouse_incidents")
    plan = get_physical_plan(
        get_latest_stored_times(
            stored_df, read_table(spark, awkward_dir, "incident_updates")
        )
    )
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")
    assert plan.rindex("hashpartitioning") < plan.index("LeftSemi")


def test_quarantine_stores_reasons_and_raw_values_without_duplicates(spark):
    table = create_scratch_table(spark, INCIDENTS.table)
    raw_df = create_raw_df(spark, report("good"), report("bad", published_date="soon"))
    for _ in range(2):
        quarantine_df = load_with_quarantine(raw_df, INCIDENTS, table, "20240101")

    assert collect_rows(table.read(), ID) == [("good",)]
    expected = [("bad", "month,published_date,year", "soon")]
    assert (
        collect_rows(quarantine_df, ID, "null_columns", "raw.published_date")
        == expected
    )


@pytest.mark.parametrize("stops_in", ["replace", "adopt"])
def test_interrupted_quarantine_replay_recovers_without_data_loss_or_duplicates(
    spark, stops_in
):
    recoverable_times = [" 04/01/2023 02:15:00 PM"] * 2 + ["12/31/2023 12:00:00 AM"]
    invalid_times = [
        "02/30/2023 02:15:00 PM",
        "04/01/2023 00:15:00 AM",
        "04/01/2023 02:15:00 pm",
    ]
    times = ["2023-04-01T14:15", *recoverable_times, *invalid_times]
    table = create_scratch_table(spark, INCIDENTS.table)
    raw_df = create_raw_df(spark, *(report(published_date=time) for time in times))
    load_with_quarantine(raw_df, INCIDENTS, table, "20240101")

    rules = replace(INCIDENTS.refinement, time_formats=[TWELVE_HOUR_TIME_FORMAT])
    updated_feed = replace(INCIDENTS, refinement=rules)
    with patch.object(VersionedTable, stops_in, side_effect=OSError), pytest.raises(
        OSError
    ):
        replay_quarantine(updated_feed, table, "20240101")
    for _ in range(2):
        remaining_df = replay_quarantine(updated_feed, table, "20240101")

    expected = [(at("2023-04-01T14:15"), "4.April")] * 3 + [
        (at("2023-12-31"), "12.December")
    ]
    assert collect_rows(table.read(), "published_date", "month") == expected
    assert collect_rows(remaining_df, "raw.published_date") == [
        (time,) for time in invalid_times
    ]
