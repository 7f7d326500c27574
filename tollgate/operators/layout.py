"""Row limits, range partitioning and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tollgate.functions import ColumnOrName
from tollgate.operators.ordered import running_total
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize

# Maximum number of records returned by a single request to the feed.
REQUEST_CAP = 500_000

_BLOCK = "_block"
_NULL_TIME_BLOCK = 2**31 - 1


def cap_rows(
    df: DataFrame, n: int = REQUEST_CAP, order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Keep the first `n` rows by `order_by`, and set `truncated` if any were dropped.

    Ties are broken by all columns in order, nulls last. `orderBy().limit()` would shuffle up to `n`
    rows from every task to a single one. Instead, rows are range-partitioned into evenly sized
    blocks, and only the block containing the cutoff is sorted.
    """
    if df.count() <= n:
        return df.withColumn("truncated", F.lit(False))
    order = [*(order_by or ()), *[F.asc_nulls_last(name) for name in df.columns]]
    # Salt with the input partition ID so a large group of identical rows can span several blocks.
    partitioned = df.withColumn(_BLOCK, F.spark_partition_id()).repartitionByRange(
        *order, _BLOCK
    )
    blocks = materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
    block = F.col(_BLOCK)
    if cutoff := _find_cutoff_block(blocks, block, n):
        last_block = (
            blocks.filter(block == cutoff.block).orderBy(*order).limit(cutoff.room)
        )
        blocks = blocks.filter(block < cutoff.block).union(last_block)
    return blocks.drop(_BLOCK).withColumn("truncated", F.lit(True))


def keep_latest_rows(df: DataFrame, time: Column, n: int = REQUEST_CAP) -> DataFrame:
    """Keep the latest `n` rows, null timestamps last, and set `truncated` if any were dropped.

    Daily row counts locate the day containing the cutoff. Newer rows are kept without a shuffle,
    and only that day's rows are ranked.
    """
    age = F.coalesce(-F.unix_date(F.to_date(time)), F.lit(_NULL_TIME_BLOCK))
    cutoff = _find_cutoff_block(df, age, n)
    if cutoff:
        cutoff_day = materialize(df.filter(age == cutoff.block))
        capped = cap_rows(cutoff_day, cutoff.room, [time.desc_nulls_last()]).select(
            *df.columns
        )
        df = df.filter(age < cutoff.block).union(capped)
    return df.withColumn("truncated", F.lit(cutoff is not None))


def _find_cutoff_block(df: DataFrame, block: Column, n: int) -> Row | None:
    """Return the `block` containing row `n` + 1, if any, and how many of its rows fit (`room`)."""
    sizes = df.groupBy(block.alias("block")).count()
    remaining = n - (F.sum("count").over(Window.orderBy("block")) - F.col("count"))
    over_limit = sizes.withColumn("room", remaining).filter(
        F.col("count") > F.col("room")
    )
    return over_limit.orderBy("block").first()


def cluster_by_key(
    df: DataFrame, keys: Sequence[str], n: int | None = None, split_keys: bool = False
) -> DataFrame:
    """Range-partition rows by `keys` into evenly sized, sorted partitions.

    Without `n`, adaptive query execution picks the number of partitions. With `split_keys`, keys
    are salted so that a hot key can span several partitions instead of ending up in one task.
    """
    range_cols = [*keys, "_scatter"] if split_keys else list(keys)
    if split_keys:
        df = df.withColumn("_scatter", F.hash(F.spark_partition_id(), *df.columns))
    partitioned = (
        df.repartitionByRange(*range_cols)
        if n is None
        else df.repartitionByRange(n, *range_cols)
    )
    return partitioned.drop("_scatter").sortWithinPartitions(*keys)


def write_range_partitioned(
    df: DataFrame, key: str, path: str, num_files: int
) -> DataFrame:
    """Write about `num_files` sorted Parquet files with disjoint key ranges, and read them back.

    Range boundaries come from exact counts per key. A key with enough rows to fill a file gets its
    own file, regardless of its position in the sort order.
    """
    counts = running_total(
        df.groupBy(key).agg(F.count("*").alias("_rows")), [], [key], "_rows"
    )
    rows_per_file = F.col("group_total") / num_files
    range_id = 2 * F.floor(F.col("total_before") / rows_per_file) + (
        F.col("_rows") >= rows_per_file
    ).cast("int")
    with_range = join_lookup(df, counts.select(key, range_id.alias("key_range")), [key])
    sorted_df = with_range.repartition("key_range").sortWithinPartitions(
        "key_range", key
    )
    sorted_df.write.parquet(path, partitionBy="key_range")
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )


def describe_file_ranges(scan: DataFrame, key: str) -> DataFrame:
    """Return the key range, row count and sortedness of each file in a Parquet scan.

    `file_no` numbers the files in key order.
    """
    row_index = F.col("_metadata.row_index")
    key_spans = scan.groupBy(F.col("_metadata.file_path").alias("file"), key).agg(
        F.min(row_index).alias("first_row"),
        F.max(row_index).alias("last_row"),
        F.count("*").alias("rows"),
    )
    prev_last_row = F.lag("last_row", 1, -1).over(
        Window.partitionBy("file").orderBy(key)
    )
    files = (
        key_spans.withColumn("follows", F.col("first_row") > prev_last_row)
        .groupBy("file")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.sum("rows").alias("row_count"),
            F.bool_and("follows").alias("in_order"),
        )
    )
    file_no = F.row_number().over(Window.orderBy("first_id", "last_id", "file"))
    return files.select(
        file_no.alias("file_no"), "first_id", "last_id", "row_count", "in_order"
    )
