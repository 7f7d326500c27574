import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, create_raw_df, report, collect_rows
from tollgate.feeds.incidents import ID, INCIDENTS
from tollgate.plans.backfill import rebuild_refined
from tollgate.sources import zones
from tollgate.streaming.job import write_batch

FIELDS = {"a": "string", "b": "string"}


def parse_lines(spark, *lines):
    lines_df = create_df(
        spark, [("20240101", line) for line in lines], "run_date string, value string"
    )
    return collect_rows(zones.parse_raw_lines(lines_df, FIELDS).drop("run_date"))


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_raw_records_round_trip_unchanged(spark, root):
    raw_df = create_raw_df(
        spark, report(address='"A"\\\n\r\t  ñ \U0001f6a7'), report(address=""), {}
    )
    assert zones.land_raw(raw_df, root, "20240101") == 3
    landed_df = zones.scan_raw_json(spark, root, "20240101", INCIDENTS.raw_schema)
    assert collect_rows(landed_df) == collect_rows(raw_df)


@pytest.mark.parametrize(
    ("zone", "write"),
    [(zones.RAW, zones.land_raw), (zones.REFINED, zones.write_refined)],
)
def test_empty_rerun_overwrites_only_its_date_partition(spark, root, zone, write):
    for run_date in ("20240101", "20240102"):
        write(create_raw_df(spark, report(run_date)), root, run_date)
    original_mtimes = get_file_mtimes(zones.dated_folder(root, zone, "20240102"))

    write(create_raw_df(spark), root, "20240101")

    stored_df = zones.scan_zone(spark, root, zone, INCIDENTS.raw_schema)
    assert collect_rows(stored_df, "run_date", ID) == [("20240102", "20240102")]
    assert (
        get_file_mtimes(zones.dated_folder(root, zone, "20240102")) == original_mtimes
    )


def test_overwrite_clears_requested_partitions_without_new_rows(spark, root):
    run_dates = ["20240101", "20240102", "20240103"]
    df = create_df(
        spark, [(run_date, 1) for run_date in run_dates], "run_date string, n int"
    )
    zones.overwrite_date_partitions(df, root, zones.REFINED, "parquet")
    rerun_df = df.filter("run_date = '20240101'").withColumn("n", F.lit(2))
    zones.overwrite_date_partitions(
        rerun_df, root, zones.REFINED, "parquet", run_dates[:2]
    )
    stored_df = zones.scan_zone(spark, root, zones.REFINED, "n int")
    assert collect_rows(stored_df) == [("20240101", 2), ("20240103", 1)]


def test_partition_supports_both_batch_and_streaming_files(spark, root):
    zones.land_raw(create_raw_df(spark, report("a"), report("b")), root, "20240101")
    micro_batch_df = create_raw_df(spark, report("c")).withColumn(
        "run_date", F.lit("20240101")
    )
    write_batch(micro_batch_df, f"{root}/{zones.RAW}", 0, "run_date", "json")

    expected = [("a",), ("b",), ("c",)]
    assert collect_rows(zones.scan_raw_json(spark, root, "20240101"), ID) == expected
    rebuild_refined(spark, INCIDENTS, root)
    assert collect_rows(zones.scan_refined(spark, root, "20240101"), ID) == expected


def test_run_date_filter_prunes_other_partitions(spark, root):
    zones.write_refined(spark.range(1), root, "20240101")
    corrupt_partition = Path(zones.dated_folder(root, zones.REFINED, "20240102"))
    corrupt_partition.mkdir()
    (corrupt_partition / "part-0.parquet").write_text("not Parquet, on purpose")
    refined_df = zones.scan_zone(spark, root, zones.REFINED, "id bigint")
    assert collect_rows(refined_df.filter("run_date = '20240101'")) == [("20240101", 0)]


@pytest.mark.parametrize("indent", [None, 2])
def test_json_array_file_is_read_with_inferred_schema(spark, root, indent):
    folder = Path(zones.dated_folder(root, zones.RAW, "20240101"))
    folder.mkdir(parents=True)
    (folder / "incidents.json").write_text(
        json.dumps([{"a": "x"}, {"b": 2}], indent=indent)
    )
    raw_df = zones.scan_raw_json(spark, root, "20240101", multi_line=bool(indent))
    assert collect_rows(raw_df) == [(None, 2), ("x", None)]


def test_parsing_preserves_number_formatting(spark):
    numbers = [
        "43.50",
        "4.35e1",
        "-0",
        "0.0001",
        "12345678.5",
        "1E400",
        "9" * 30,
        "7",
        "-1.25",
    ]
    lines = [f'[{{"a": {number}, "b": "x: 1.50, y"}}]' for number in numbers]
    assert parse_lines(spark, *lines) == [
        (number, "x: 1.50, y", None) for number in sorted(numbers)
    ]


def test_nested_values_are_parsed_as_json_strings(spark):
    line = '{"a": {"at": [1.50, 2]}, "b": true, "B": "other", "c": 1}'
    assert parse_lines(spark, line) == [('{"at":[1.50,2]}', "true", None)]


def test_malformed_line_is_preserved_as_single_corrupt_record(spark):
    # These lines are intentionally malformed.
    lines = [
        '{"a": "x"',
        '[{"a": "x"}, {"a"',
        '{"a": 1} x',
        "{}, {}",
        "[{}] []",
        "[{}, 1]",
    ]
    lines += [
        "[null]",
        "[[{}]]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "7",
        '"x"',
        "<p>",
    ]
    lines += [
        '[{}],"next":"page2"',
        '{}],"more":[1',
        '[{}],"records":[]',
        '[{}],"x":[]',
        "[{}]}",
    ]
    assert parse_lines(spark, *lines) == [(None, None, line) for line in sorted(lines)]


def test_parsing_preserves_reserved_characters_in_values(spark):
    assert parse_lines(spark, '{"a": "\ufdd0x\ufdd0", "b": 1.50}') == [
        ("\ufdd0x\ufdd0", "1.50", None)
    ]


def test_blank_lines_and_empty_arrays_produce_no_rows(spark):
    assert parse_lines(spark, "", " \t", "[]", " { } ") == [(None, None, None)]


def test_discover_batch_matches_relative_paths_recursively(spark, tmp_path):
    prefix = tmp_path / "incidents.parquet" / "a b+c"
    for i, folder in enumerate(
        ["incidents.parquet", "late/incidents.parquet", "review"]
    ):
        spark.range(i, i + 1).write.parquet(str(prefix / folder))

    assert collect_rows(
        zones.discover_batch(spark, str(prefix), r"incidents\.parquet")
    ) == [(0,), (1,)]
    with pytest.raises(FileNotFoundError):
        zones.discover_batch(spark, str(prefix), "Incidents")
