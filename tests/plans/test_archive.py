from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import get_physical_plan, create_raw_df, report, collect_rows
from tollgate.feeds.incidents import ID, INCIDENTS
from tollgate.plans.archive import FIRST, LAST, ExtractArchive
from tollgate.sources import zones
from tollgate.sources.zones import RAW, dated_folder, land_raw, list_run_dates

EXTRACTS = {
    "20240101": ["a", "b", "b", None],
    "20240102": ["a", "b", None],
    "20240105": ["a", "A", "b"],
    "20240106": [],
    "20240107": ["a"],
    "20240108": ["a", "c"],
}
OLD = list(EXTRACTS)[:-1]


@pytest.fixture
def archive(spark, root):
    for run_date, ids in EXTRACTS.items():
        land_raw(create_raw_df(spark, *map(report, ids)), root, run_date)
    return ExtractArchive(spark, INCIDENTS, root)


@pytest.mark.parametrize(
    "steps", [[range(5)] * 2, [[0], [1], [2, 3], [4]], [[2, 4], [0, 3], [1]]]
)
def test_archiving_is_order_independent(archive, steps):
    for date_indices in steps:
        archive.add(OLD[index] for index in date_indices)
    assert collect_rows(archive.table.read(), ID, FIRST, LAST, "copies") == [
        (None, "20240101", "20240102", 1),
        ("A", "20240105", "20240105", 1),
        ("a", "20240101", "20240105", 1),
        ("a", "20240107", "20240107", 1),
        ("b", "20240101", "20240101", 2),
        ("b", "20240102", "20240105", 1),
    ]


def test_archived_extracts_are_restorable_and_raw_folders_are_preserved(
    spark, archive, root
):
    assert archive.archive_old() == (
        [dated_folder(root, RAW, run_date) for run_date in OLD],
        [],
    )
    assert collect_rows(archive.restore(OLD[:1]), ID) == [
        (None,),
        ("a",),
        ("b",),
        ("b",),
    ]
    assert list_run_dates(spark, root, RAW) == list(EXTRACTS)
    with pytest.raises(ValueError, match="20240108"):
        archive.restore(["20240108"])
    with pytest.raises(FileNotFoundError, match="20240103"):
        archive.add(["20240103"])


def test_folder_with_unarchived_data_is_not_marked_deletable(spark, archive, root):
    # Synthetic lines: one is truncated, and two have a field that is not in the schema.
    for run_date, line in zip(
        OLD, ['{"address": "x', '{"units": 2}', '[{}, {"units": [2]}]']
    ):
        Path(dated_folder(root, RAW, run_date), "more.json").write_text(line)
    archive.add(OLD)
    land_raw(create_raw_df(spark, report("a"), report("a")), root, OLD[4])
    assert archive.archive_old() == (
        [dated_folder(root, RAW, OLD[3])],
        [*OLD[:3], OLD[4]],
    )


def test_differing_dates_scans_raw_folders_once(archive):
    archive.add(OLD)
    with patch.object(zones, "run_dates_of", wraps=zones.run_dates_of) as run_dates_spy:
        assert archive.differing_dates(OLD) == []
    plans = [get_physical_plan(call.args[0]) for call in run_dates_spy.call_args_list]
    assert sum(plan.count("FileScan text") for plan in plans) == 1


def test_edge_case_lines_block_deletion_only_if_archiving_is_lossy(spark, root):
    # Synthetic lines. Each string is the full extract for one run date.
    restorable = [
        "",
        " \n[]",
        '{}\n{}\n{"address": null}\n{"address": ""}',
        '[{"latitude": 43.50}, {"latitude": 43.50}]',
        '{"location": {"type": "Point"}}',
    ]
    lossy = [
        '{"units": null}',
        '{}\n{"units": 1}\n{"units": 1}',
        '{"Address": "x"}',
        "{}\nnull",
    ]
    payloads = [*restorable, *lossy, "{}"]
    run_dates = [f"202401{day:02}" for day in range(1, len(payloads) + 1)]
    folders = [dated_folder(root, RAW, run_date) for run_date in run_dates]
    for folder, payload in zip(folders, payloads):
        Path(folder).mkdir(parents=True)
        Path(folder, "incidents.json").write_text(payload)

    result = ExtractArchive(spark, INCIDENTS, root).archive_old()
    assert result == (folders[: len(restorable)], run_dates[len(restorable) : -1])
