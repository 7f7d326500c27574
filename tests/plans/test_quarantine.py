from dataclasses import replace

import pytest

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    create_raw_df,
    report,
    collect_rows,
)
from tollgate.feeds.incidents import ID, INCIDENTS
from tollgate.plans import queries
from tollgate.plans.quarantine import load_with_quarantine, replay_quarantine
from tollgate.sources.datasets import create_scratch_table, table_path
from tollgate.sources.warehouse import read_stored_table

# Synthetic timestamps. Each needs a custom format pattern to be parsed.
TWELVE_HOUR = "04/01/2023 02:15:00 PM"
DOTTED = "01.04.2023 14:15"


def replayed(spark, data_dir, *records):
    create_raw_df(spark, *records).write.parquet(
        table_path(data_dir, "incident_reports")
    )
    return queries.replay_quarantine(spark, data_dir)


def test_table_and_quarantine_are_scanned_once_without_shuffle(spark, root):
    plan = get_physical_plan(
        replayed(spark, root, report("a"), report("b", published_date=TWELVE_HOUR))
    )
    assert plan.count("FileScan") == 2
    assert "Exchange" not in plan


def test_replayed_rows_are_distinguished_from_identical_existing_rows(spark, root):
    valid, replayable = (
        report(published_date=timestamp)
        for timestamp in ("2023-04-01T14:15", TWELVE_HOUR)
    )
    incomplete = [replayable | {ID: None}, replayable | {"address": None}]
    result_df = replayed(
        spark, root, valid, valid, replayable, replayable, replayable, *incomplete
    )
    assert collect_rows(result_df, ID, "destination", "null_columns") == [
        (None, "quarantine", ID),
        ("TR1", "quarantine", "address"),
        *[("TR1", "replayed", "")] * 3,
        *[("TR1", "table", "")] * 2,
    ]


@pytest.mark.parametrize("times", [[], ["2023-04-01"], [TWELVE_HOUR], [None, ""]])
def test_replay_handles_empty_table_or_quarantine(spark, root, times):
    result_df = replayed(
        spark, root, *(report(published_date=timestamp) for timestamp in times)
    )
    assert_matches_sql(result_df, "replay_quarantine", root)


def test_origin_column_persists_across_replays_and_is_hidden_by_default(spark):
    table = create_scratch_table(spark, INCIDENTS.table)
    unparseable = [
        report("b", published_date=TWELVE_HOUR),
        report("c", published_date=DOTTED),
    ]
    load_with_quarantine(
        create_raw_df(spark, report("a"), *unparseable), INCIDENTS, table, "20240101"
    )
    for time_format in (queries.TWELVE_HOUR_TIME_FORMAT, "dd.MM.yyyy HH:mm"):
        spark.sql(f"DROP TABLE {table.name}")
        refinement = replace(INCIDENTS.refinement, time_formats=[time_format])
        replay_quarantine(replace(INCIDENTS, refinement=refinement), table, "20240101")

    origins = collect_rows(table.read(with_origin=True), ID, "_origin")
    assert origins == [("a", None), ("b", "replayed"), ("c", "replayed")]
    stored_df = read_stored_table(spark, table.name, table.root)
    for df in (table.read(), spark.table(table.name), stored_df):
        assert df.columns == list(INCIDENTS.table.columns)
