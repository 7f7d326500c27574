from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, max_partition_share, collect_rows
from tollgate.functions.parsing import parse_time
from tollgate.operators import layout
from tollgate.operators.queries import cluster_table_by_id
from tollgate.session import materialize
from tollgate.sources.datasets import read_table

TIMES = [
    "2024-01-03T09:00",
    "2024-01-02T23:00",
    "2024-01-02T01:00",
    "1960-01-01",
    "soon",
    None,
]
NAMES = ["a", "b", "c", None]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    return [(rng.choice(NAMES), rng.choice(TIMES)) for _ in range(120)]


@pytest.mark.parametrize("cap", [0, 47, 120])
def test_cap_rows_keeps_first_rows_with_nulls_last(spark, many_tasks, rows, cap):
    capped_df = layout.cap_rows(create_df(spark, rows, "name string, time string"), cap)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value or "") for value in row]
    )
    assert Counter(collect_rows(capped_df)) == Counter(
        (*row, cap < len(rows)) for row in sorted_rows[:cap]
    )


@pytest.mark.parametrize("cap", [1, 33, 119, 120])
def test_keeps_latest_rows_with_unparseable_timestamps_last(
    spark, many_tasks, rows, cap
):
    def sort_key(row):
        name_rank = NAMES.index(row[0])
        time_rank = TIMES.index(row[1])
        return min(time_rank, TIMES.index("soon")), name_rank, time_rank

    df = create_df(spark, rows, "name string, time string")
    latest_df = layout.keep_latest_rows(df, parse_time("time"), cap)
    expected = [(*row, cap < len(rows)) for row in sorted(rows, key=sort_key)[:cap]]
    assert Counter(collect_rows(latest_df)) == Counter(expected)


def test_cluster_by_key_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000).withColumn("key", F.expr("if(id % 3 = 0, 4000, id)"))
    assert (
        max_partition_share(
            layout.cluster_by_key(skewed_df, ["key"], 8, split_keys=True)
        )
        < 0.2
    )


def test_clustered_files_are_balanced_with_disjoint_key_ranges(spark, awkward_dir):
    incidents_df = read_table(spark, awkward_dir, "warehouse_incidents")
    ids = [
        report_id for (report_id,) in collect_rows(incidents_df, "traffic_report_id")
    ]
    assert_balanced_and_disjoint(
        collect_rows(cluster_table_by_id(spark, awkward_dir)), ids
    )


@pytest.mark.parametrize("hot", ["000", "100", "200"])
def test_hot_key_gets_dedicated_file_regardless_of_sort_position(spark, root, hot):
    ids = [f"{i:03}" for i in range(201)] + [hot] * 2_000
    df = create_df(spark, [(key,) for key in ids], "key string")
    files = collect_rows(
        layout.describe_file_ranges(
            layout.write_range_partitioned(df, "key", root, 8), "key"
        )
    )
    assert (hot, hot) in [file[1:3] for file in files]
    assert_balanced_and_disjoint(files, ids)


def assert_balanced_and_disjoint(files, ids):
    assert len(files) > 1
    assert [file[0] for file in files] == list(range(1, len(files) + 1))
    assert all(prev_file[2] < next_file[1] for prev_file, next_file in pairwise(files))
    assert sum(file[3] for file in files) == len(ids)
    for _, min_id, max_id, row_count, is_sorted in files:
        assert is_sorted
        assert row_count == sum(min_id <= report_id <= max_id for report_id in ids)
        assert row_count <= 2 * len(ids) / len(files) + max(Counter(ids).values())


def test_describe_file_ranges_flags_unsorted_file(spark):
    unsorted_df = materialize(
        create_df(spark, [("a",), ("b",), ("a",)], "key string").coalesce(1)
    )
    assert collect_rows(layout.describe_file_ranges(unsorted_df, "key")) == [
        (1, "a", "b", 3, False)
    ]
