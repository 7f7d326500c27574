"""File sources for streaming jobs, and helpers to replay a stored log through them."""

from collections.abc import Iterator
from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.feeds.incidents import DELIVERY_SCHEMA
from tollgate.sources.zones import RAW, run_date_of_file
from tollgate.streaming.job import StreamJob

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_delivery_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream deliveries from Parquet files as they arrive in `path`."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.schema(DELIVERY_SCHEMA).parquet(path)


def read_raw_line_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw zone files as one row per line, with columns `value` and `run_date`."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return reader.text(f"{root}/{RAW}").select("value", run_date_of_file())


def replay_deliveries(job: StreamJob, deliveries: DataFrame, batches: int = 3) -> None:
    """Replay stored deliveries in arrival order, stopping and resuming the job between batches."""
    inbox_path = f"{job.root}/inbox"
    with job.sized_for(deliveries.count()):
        for batch in _split_into_batches(
            deliveries, F.unix_seconds("received_at"), batches
        ):
            batch.write.parquet(inbox_path, "append")
            job.catch_up(read_delivery_stream(job.spark, inbox_path))


def replay_raw_lines(job: StreamJob, lines: DataFrame, batches: int = 3) -> None:
    """Write archived lines to the raw zone in `line_id` order, running the job after each batch."""
    with job.sized_for(lines.count()):
        for batch in _split_into_batches(lines, F.col("line_id"), batches):
            writer = batch.select("run_date", "line_text").write.partitionBy("run_date")
            writer.mode("append").text(f"{job.root}/{RAW}")
            job.catch_up(read_raw_line_stream(job.spark, job.root))


def _split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into consecutive `sort_key` ranges of roughly equal size that cover all rows."""
    probabilities = [index / num_batches for index in range(1, num_batches)]
    positions = df.select(sort_key.alias("position"))
    boundaries = (
        positions.approxQuantile("position", probabilities, 0.01)
        if probabilities
        else []
    )
    for lower, upper in pairwise([-inf, *sorted(set(boundaries)), inf]):
        yield df.filter((sort_key > lower) & (sort_key <= upper))
