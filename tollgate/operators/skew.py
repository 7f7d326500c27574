"""Lookup joins that mitigate data skew by salting hot keys.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
That excludes a side that was just aggregated by the join key, as most lookups are.
"""

import re
from collections.abc import Sequence
from itertools import accumulate
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.sources.files import get_size_bytes

# A hot key accounts for at least 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 1_000
# Fraction of rows sampled to detect hot keys. This affects partitioning only, not join results.
SAMPLE_FRACTION = 0.1
MIN_SAMPLE_COUNT = 10
MIN_SALT_BUCKETS = 32

_SALT = "_salt"


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, shuffling only the key hashes of a sample."""
    counts_df = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key"))
        .count()
    )
    threshold = F.greatest(
        counts_df.agg(F.sum("count") / MAX_HOT_KEYS).scalar(), F.lit(MIN_SAMPLE_COUNT)
    )
    return [row.key for row in counts_df.filter(F.col("count") >= threshold).collect()]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` that has few rows per key.

    A lookup within the session's broadcast threshold needs no shuffle, so skew is not a concern.
    Otherwise, hot keys are salted across many tasks, and only their lookup rows are replicated.
    Detecting hot keys takes an extra scan of `df`, unless their hashes are passed as `hot`.
    The join is null-safe. Join keys must have the same types on both sides.
    """
    keys = list(keys)
    if hot is None:
        hot = (
            []
            if _within_broadcast_threshold(lookup_df)
            else find_hot_key_hashes(df, keys)
        )
    if hot:
        df, lookup_df = _salt_hot_keys(df, lookup_df, keys, hot)
        keys.append(_SALT)
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop(_SALT, *key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this scales to groups of any size.

    `df` is scanned up to three times, so pass a materialized table.
    """
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    num_buckets = max(MIN_SALT_BUCKETS, df.sparkSession.sparkContext.defaultParallelism)
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    is_hot = F.expr(
        f"xxhash64({quoted_keys}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    )
    # Include the input partition id to spread duplicate rows across buckets. Unlike a random
    # number or a row's position, it is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_buckets))
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    return (
        df.withColumn(_SALT, F.when(is_hot, salt).otherwise(0)),
        lookup_df.withColumn(_SALT, F.explode(lookup_salts)),
    )


def _within_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether `df` has input files whose total size is within the broadcast threshold."""
    spark = df.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    threshold_bytes = int(amount) * 1024 ** "bkmgtp".index(unit or "b")
    files = df.inputFiles()
    sizes = (get_size_bytes(spark, unquote(path)) for path in files)
    return bool(files) and all(total <= threshold_bytes for total in accumulate(sizes))
