from datetime import timedelta
from itertools import groupby
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    at,
    create_df,
    max_partition_share,
    get_physical_plan,
    collect_rows,
)
from tollgate.operators.ordered import (
    lower_medians,
    running_total,
    find_state_changes,
    top_per_group,
)


@pytest.fixture(scope="module")
def grouped(spark):
    return spark.range(3_000).selectExpr("id", "if(id % 9 = 0, 'small', NULL) AS group")


def test_running_total_matches_window_and_splits_skewed_group(many_tasks, grouped):
    group_window = Window.partitionBy("group")
    preceding_sum = F.sum("id").over(group_window.orderBy("id")) - F.col("id")
    totals_df = running_total(grouped, ["group"], ["id"], "id")
    assert collect_rows(totals_df) == collect_rows(
        grouped.select("*", preceding_sum, F.sum("id").over(group_window))
    )
    assert max_partition_share(totals_df) < 0.6


def test_medians_are_exact_and_skip_nulls(spark, many_tasks):
    rng = Random(2)
    rows = [(rng.choice("aab"), rng.choice([None, *range(40)])) for _ in range(301)]
    expected = [
        (
            group,
            median_low(
                value for key, value in rows if key == group and value is not None
            ),
        )
        for group in "ab"
    ]
    df = create_df(spark, rows, "group string, value int")
    assert collect_rows(lower_medians(df, ["group"], ["value"])) == expected


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_rows_per_group_for_small_and_large_limits(many_tasks, grouped, k):
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("id")))
    expected_df = grouped.withColumn("rank", rank).filter(F.col("rank") <= k)
    assert collect_rows(
        top_per_group(grouped, ["group"], [F.desc("id")], k)
    ) == collect_rows(expected_df)


def random_versions(keys):
    rng, start = Random(3), at("2024-01-01")
    times = [start + timedelta(minutes=20 * step) for step in range(300)]
    versions = [(key, rng.choice(times), rng.choice("aab")) for key in keys]
    return versions + versions[::5]


def reference_state_changes(versions):
    for key, key_versions in groupby(sorted(versions), lambda version: version[0]):
        change_number = 0
        prev_state = None
        prev_change_time = None
        for _, time, state in key_versions:
            if state != prev_state:
                change_number += 1
                yield key, change_number, time, prev_state, state, prev_change_time
                prev_state, prev_change_time = state, time


def compute_state_changes(spark, versions):
    versions_df = create_df(spark, versions, "key int, time timestamp, state string")
    return find_state_changes(versions_df, "key", "time", "state")


def test_state_changes_use_one_shuffle_without_skew(spark, many_tasks):
    versions = random_versions([*range(50)] * 4)
    changes_df = compute_state_changes(spark, versions)
    assert get_physical_plan(changes_df).count("Exchange") == 1
    assert collect_rows(changes_df) == list(reference_state_changes(versions))


def test_state_changes_split_hot_key_across_partitions(spark, many_tasks):
    versions = random_versions([*range(10)] * 4 + [10] * 600)
    changes_df = compute_state_changes(spark, versions)
    assert collect_rows(changes_df) == list(reference_state_changes(versions))
    assert max_partition_share(changes_df) < 0.4
