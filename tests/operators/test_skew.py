import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    max_partition_share,
    get_physical_plan,
    collect_rows,
)
from tollgate.operators.skew import find_hot_key_hashes, join_lookup
from tollgate.session import materialize


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(9_000, numPartitions=12).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(7, "hot"), (7, "again"), (None, "none"), (4, "plain"), (-1, "unused")]
    return materialize(create_df(spark, rows, "key bigint, label string"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(many_tasks, skewed, lookup, how):
    right_df = lookup.withColumnRenamed("key", "other")
    expected_df = skewed.join(right_df, F.expr("key <=> other"), how).drop("other")
    assert collect_rows(join_lookup(skewed, lookup, ["key"], how)) == collect_rows(
        expected_df
    )


def test_hot_keys_are_split_across_partitions(many_tasks, skewed, lookup):
    assert max_partition_share(join_lookup(skewed, lookup, ["key"], "left")) < 0.3


def test_only_skewed_keys_are_detected_as_hot(spark, skewed):
    assert len(find_hot_key_hashes(skewed, ["key"])) == 2
    assert find_hot_key_hashes(spark.range(9_000), ["id"]) == []
    assert find_hot_key_hashes(spark.range(0), ["id"]) == []


def test_small_lookup_is_broadcast_without_shuffle(skewed, lookup):
    plan = get_physical_plan(join_lookup(skewed, lookup, ["key"], "left"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "_salt" not in plan
