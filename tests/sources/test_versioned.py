import pytest

from tests.support import inject_task_failure, create_df, collect_rows
from tollgate.sources import versioned
from tollgate.sources.files import RecordLog
from tollgate.sources.versioned import VersionedTable

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, root):
    return VersionedTable(spark, root, SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def test_new_table_is_empty(table):
    assert collect_rows(table.read()) == []
    assert table.last_tag() == ""


def test_merge_upserts_and_deletes_all_rows_by_key(table, rows, many_tasks):
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.merge(rows(("a", 3), (None, 3), ("d", 3), ("d", 3)), clear=rows(("b", 0)))
    table.append(rows(("a", 4)))
    assert collect_rows(table.read()) == [
        (None, 3),
        ("a", 3),
        ("a", 4),
        ("c", 1),
        ("d", 3),
        ("d", 3),
    ]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            inject_task_failure(rows(("b", 1), ("c", 2)).repartition(2), "value = 2")
        )
    assert collect_rows(table.read()) == [("a", 1)]


def test_reads_are_snapshot_isolated(table, rows):
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    old_folder = table.writes()[0].folder
    table.replace(rows(("b", 2)))
    assert collect_rows(snapshot_df) == [("a", 1)]
    assert table.unused_folders() == [old_folder]


def test_compaction_preserves_rows_and_tags(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_OPEN_MERGES", 2)
    for i in range(3):
        table.merge(rows(("a", i), (f"k{i}", i)), tag=f"day-{i}")
    assert len(table.writes()) == 2
    assert collect_rows(table.read()) == [("a", 2), ("k0", 0), ("k1", 1), ("k2", 2)]
    assert table.last_tag() == "day-2" and "day-0" in table.tags()


def test_small_merges_do_not_rewrite_large_base(spark, table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_OPEN_MERGES", 3)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "0 AS value"))
    base_write = table.writes()[0]
    for i in range(1, 9):
        table.merge(rows(("0", i), (f"new {i}", 1)), clear=rows((str(i), 0)))
    assert table.writes()[0] == base_write and len(table.writes()) <= 4
    upserted_rows = [("0", 8), *((f"new {i}", 1) for i in range(1, 9))]
    assert collect_rows(table.read().filter("value > 0")) == upserted_rows
    assert collect_rows(table.read().filter("length(key) = 1"), "key") == [
        ("0",),
        ("9",),
    ]


def test_merge_does_not_modify_adopted_external_files(spark, table, rows, tmp_path):
    external_folder = str(tmp_path / "elsewhere")
    rows(("a", 1), ("b", 1)).write.parquet(external_folder)
    table.adopt(external_folder)
    table.merge(rows(("a", 2)))
    assert collect_rows(table.read()) == [("a", 2), ("b", 1)]
    assert collect_rows(spark.read.parquet(external_folder)) == [("a", 1), ("b", 1)]


def test_append_rejects_mismatched_column_types(spark, table):
    with pytest.raises(TypeError):
        table.append(create_df(spark, [("a", "1")], "key string, value string"))


def test_record_log_length_is_correct_as_log_grows(spark, root):
    writer = RecordLog(spark, root)
    reader = RecordLog(spark, root)
    for i in range(18):
        assert len(reader) == len(RecordLog(spark, root)) == i
        writer.add(i)
    assert list(reader.newest_first()) == list(reversed(range(18)))


def test_record_log_rejects_conflicting_write_to_same_index(spark, root):
    RecordLog(spark, root).add("first", 0)
    with pytest.raises(FileExistsError):
        RecordLog(spark, root).add("second", 0)
    assert RecordLog(spark, root).read(0) == "first"
