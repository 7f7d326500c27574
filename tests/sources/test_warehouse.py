from unittest.mock import patch

import pytest

from tests.support import inject_task_failure, create_raw_df, report, collect_rows
from tollgate.errors import LoadRefused
from tollgate.feeds.incidents import ID, INCIDENTS, refine_reports
from tollgate.operators.layout import describe_file_ranges
from tollgate.sources.datasets import create_scratch_table
from tollgate.sources.warehouse import WarehouseTable, refresh_table


@pytest.fixture
def table(spark):
    table = create_scratch_table(spark, INCIDENTS.table)
    table.load(refine_reports(create_raw_df(spark, report("old"))))
    return table


def test_load_overwrites_table_with_sorted_files(spark, table, many_tasks):
    ids = [f"TR{i * 7 % 50:02}" for i in range(100)]
    assert table.load(refine_reports(create_raw_df(spark, *map(report, ids)))) == 100
    assert collect_rows(spark.table(table.name), ID) == [
        (report_id,) for report_id in sorted(ids)
    ]
    assert set(collect_rows(describe_file_ranges(table.read(), ID), "in_order")) == {
        (True,)
    }


def test_null_value_rejects_entire_batch(spark, table):
    batch_df = refine_reports(
        create_raw_df(spark, report(), report(issue_reported=None))
    )
    with pytest.raises(LoadRefused, match="issue_reported"):
        table.load(batch_df)
    assert collect_rows(spark.table(table.name), ID) == [("old",)]


def test_row_count_does_not_rescan_loaded_data(table):
    with patch.object(table.files, "read", wraps=table.files.read) as read_spy:
        assert table.row_count() == 1
    read_spy.assert_not_called()


def test_row_count_reflects_other_writers_and_rollbacks(spark, table):
    other_writer = WarehouseTable(spark, table.root, table.spec, table.database)
    other_writer.load(refine_reports(create_raw_df(spark, report(), report())))
    assert table.row_count() == other_writer.row_count() == 2
    other_writer.roll_back()
    assert table.row_count() == other_writer.row_count() == 1
    table.replace(table.read().limit(0))
    assert table.row_count() == other_writer.row_count() == 0


def test_failed_write_leaves_catalog_table_readable(spark, table):
    with pytest.raises(Exception, match="broken on purpose"):
        refresh_table(inject_task_failure(table.read()), table.name, table.root)
    assert collect_rows(spark.table(table.name), ID) == [("old",)]


def test_rollback_requires_and_restores_previous_version(spark, table):
    with pytest.raises(ValueError, match="no version"):
        table.roll_back()
    table.load(refine_reports(create_raw_df(spark, report("wrong"))))
    table.roll_back()
    assert collect_rows(spark.table(table.name), ID) == [("old",)]


def test_refresh_table_rejects_schema_mismatch(spark, table):
    with pytest.raises(TypeError, match="other columns"):
        refresh_table(table.read().drop("month"), table.name, table.root)


def test_table_can_be_reregistered_in_catalog(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    WarehouseTable(spark, table.root, table.spec, table.database).register()
    assert collect_rows(spark.table(table.name), ID) == [("old",)]


def test_databases_sharing_a_root_are_isolated(spark, table):
    trial_table = WarehouseTable(
        spark, table.root, table.spec, f"{table.database}_trial"
    )
    trial_table.load(refine_reports(create_raw_df(spark, report("trial"))))
    assert (
        collect_rows(table.read(), ID)
        == collect_rows(spark.table(table.name), ID)
        == [("old",)]
    )
    assert (
        collect_rows(trial_table.read(), ID)
        == collect_rows(spark.table(trial_table.name), ID)
        == [("trial",)]
    )


def test_rejects_sql_injection_in_database_name(spark, root):
    with pytest.raises(ValueError):
        WarehouseTable(spark, root, INCIDENTS.table, "a; DROP DATABASE b")
