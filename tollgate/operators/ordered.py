"""Running totals, exact percentiles and state changes over groups of any size.

A window partitioned by a group sorts the whole group in one task. These operators split each group
into consecutive blocks, process the blocks in parallel, and propagate one summary row per block to
the blocks that follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions import ColumnOrName, column
from tollgate.functions.periods import HOUR, time_bucket
from tollgate.operators.skew import find_hot_key_hashes
from tollgate.session import materialize

_GROUP = "_group"
_BLOCK = "_block"
_WEIGHT = "_weight"


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
) -> DataFrame:
    """Add each group's exclusive running sum of `weight` (`total_before`) and its `group_total`.

    `keys` and `order_by` together should uniquely identify a row, so aggregate duplicates first.
    Blocks are range partitions, which keeps them balanced under skew. Their boundaries are sampled,
    so the blocks are materialized to give both sides of the join the same assignment.
    """
    group = F.struct(*keys) if keys else F.lit(0)
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _BLOCK, F.spark_partition_id()
        )
    ).withColumns({_GROUP: group, _WEIGHT: column(weight).cast("bigint")})

    by_group = Window.partitionBy(_GROUP)
    offsets = (
        blocks.groupBy(_GROUP, _BLOCK)
        .agg(F.sum(_WEIGHT).alias(_WEIGHT))
        .select(
            _GROUP,
            _BLOCK,
            (F.sum(_WEIGHT).over(by_group.orderBy(_BLOCK)) - F.col(_WEIGHT)).alias(
                "total_before"
            ),
            F.sum(_WEIGHT).over(by_group).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(_GROUP, _BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_before = (
        F.col("total_before") + F.sum(_WEIGHT).over(running_window) - F.col(_WEIGHT)
    )
    return blocks.join(offsets, [_GROUP, _BLOCK]).select(
        *df.columns, total_before.alias("total_before"), "group_total"
    )


def ranked_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram per group for `exact_percentile`, with counts in `copies`.

    Nulls are counted in their own row but excluded from the running totals.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    non_null_count = F.when(F.isnull(value_col), 0).otherwise(F.col("copies"))
    return running_total(histogram, keys, [value_col], non_null_count)


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the lowest value with `percent`% of rows at or below it."""
    cum_count = F.col("total_before") + F.col("copies")
    return F.min(
        F.when(cum_count * 100 >= F.col("group_total") * percent, F.col(value_col))
    )


def lower_medians(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Return exact medians of `cols` per group, using the lower middle value for even counts."""
    unpivoted = df.unpivot(list(keys), list(cols), "measure", "value")
    median = exact_percentile("value", 50)
    histogram = ranked_histogram(unpivoted, [*keys, "measure"], "value")
    return histogram.groupBy(*keys).pivot("measure", list(cols)).agg(median)


def find_state_changes(df: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Find each key's state transitions, ordering its rows by time and then state.

    All three columns must be non-null. Returns the key, `change_no`, `changed_at`, `from_state`,
    `to_state` and `previous_change_at`. Only hot keys are split into hourly blocks, since doing so
    costs several extra shuffles.
    """
    versions = materialize(df.select(key, time, state), "versions")
    hot_hashes = find_hot_key_hashes(versions, [key])
    if not hot_hashes:
        return _changes_by_key(versions, key, time, state)
    is_hot = F.xxhash64(key).isin(hot_hashes)
    non_hot_changes = _changes_by_key(versions.filter(~is_hot), key, time, state)
    return non_hot_changes.unionByName(
        _changes_by_block(versions.filter(is_hot), key, time, state)
    )


def _changes_by_key(df: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Find state changes with one window per key.

    Duplicate rows sort together and never count as a change, so no deduplication is needed.
    """
    by_key = Window.partitionBy(key).orderBy(time, state)
    return (
        df.withColumn("from_state", F.lag(state).over(by_key))
        .filter(~F.col("from_state").eqNullSafe(F.col(state)))
        .select(
            key,
            F.row_number().over(by_key).cast("bigint").alias("change_no"),
            F.col(time).alias("changed_at"),
            "from_state",
            F.col(state).alias("to_state"),
            F.lag(time).over(by_key).alias("previous_change_at"),
        )
    )


def _changes_by_block(df: DataFrame, key: str, time: str, state: str) -> DataFrame:
    by_block = Window.partitionBy(key, _BLOCK).orderBy(time, state)
    versions = (
        df.distinct()
        .withColumn(_BLOCK, time_bucket(time, HOUR))
        .withColumn("from_state", F.lag(state).over(by_block))
        .withColumn("is_last", F.lead(state).over(by_block).isNull())
    )

    is_first = F.isnull("from_state")
    is_change = F.col("from_state") != F.col(state)
    summaries = versions.groupBy(key, _BLOCK).agg(
        F.min(time).alias("first_at"),
        F.min(F.when(is_first, F.col(state))).alias("first_state"),
        F.min(F.when(F.col("is_last"), F.col(state))).alias("last_state"),
        F.count_if(is_change).alias("inner_changes"),
        F.max(F.when(is_change, F.col(time))).alias("last_inner_at"),
    )

    by_key = Window.partitionBy(key).orderBy(_BLOCK)
    preceding = by_key.rowsBetween(Window.unboundedPreceding, -1)
    entry_changed = ~F.col("entry_state").eqNullSafe(F.col("first_state"))
    last_change_at = F.coalesce(
        "last_inner_at", F.when(entry_changed, F.col("first_at"))
    )
    entry_states = summaries.withColumn(
        "entry_state", F.lag("last_state").over(by_key)
    ).select(
        key,
        _BLOCK,
        "entry_state",
        F.sum(F.col("inner_changes") + entry_changed.cast("int"))
        .over(preceding)
        .alias("entry_no"),
        F.max(last_change_at).over(preceding).alias("entry_at"),
    )

    change_no = F.coalesce("entry_no", F.lit(0)) + F.row_number().over(by_block)
    return (
        versions.join(entry_states, [key, _BLOCK])
        .withColumn("from_state", F.coalesce("from_state", "entry_state"))
        .filter(~F.col("from_state").eqNullSafe(F.col(state)))
        .select(
            key,
            change_no.alias("change_no"),
            F.col(time).alias("changed_at"),
            "from_state",
            F.col(state).alias("to_state"),
            F.coalesce(F.lag(time).over(by_block), "entry_at").alias(
                "previous_change_at"
            ),
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered in `rank_no`.

    Up to the window group limit threshold (1,000 by default), Spark also applies the limit before
    the shuffle, so each task sends at most `k` rows per group. Above it, rows are ranked in blocks.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)
    ranked = running_total(df, keys, order_by, F.lit(1)).filter(
        F.col("total_before") < k
    )
    return ranked.select(
        *df.columns, (F.col("total_before") + 1).cast("int").alias("rank_no")
    )
