"""Base class and helpers for streaming jobs: startup, checkpointing and exactly-once processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tollgate.session import configure, default_settings, is_local_mode

# State grows with the number of reports, so keep it off-heap and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this progress metric would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Catch-up runs unload each partition's state store when its task ends. Otherwise the stores outlive
# the run and keep using executor memory and disk alongside those of the next run.
CATCH_UP_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
# Target rows per shuffle partition when the stream's total row count is known.
ROWS_PER_PARTITION = 250_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A query copies the session config at startup, so jobs must configure and start one at a time.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its outputs and checkpoints under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root
        self._expected_rows: int | None = None

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by names that are unique across jobs."""

    @contextmanager
    def sized_for(self, expected_rows: int) -> Iterator[None]:
        """Size shuffle partitions for `expected_rows` total rows when starting within this context.

        Uses at least one partition per core. An explicit session setting takes precedence.
        The sizing applies only to this job, so others can run concurrently in the same session.
        """
        previous, self._expected_rows = self._expected_rows, expected_rows
        try:
            yield
        finally:
            self._expected_rows = previous

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job with a trigger such as `processingTime="1 minute"`.

        A query's shuffle partition count is fixed on its first run, so on a cluster it must be set
        explicitly, either in the session config or with `sized_for`.
        """
        trigger_settings = CATCH_UP_SETTINGS if trigger.get("availableNow") else {}
        with _START_LOCK, default_settings(
            self.spark, self._stream_defaults() | trigger_settings
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/progress/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the job last ran, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _stream_defaults(self) -> dict[str, str]:
        is_sized = self._expected_rows is not None or self.spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        )
        if not (is_sized or is_local_mode(self.spark)):
            raise ValueError(
                f"set {_SHUFFLE_PARTITIONS_KEY} for the size that the stream's state will reach"
            )
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, ceil((self._expected_rows or 0) / ROWS_PER_PARTITION)
        )
        return STATE_SETTINGS | {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}


def write_batch(
    df: DataFrame, path: str, batch_id: int, by: str, file_format: str = "parquet"
) -> None:
    """Write a micro-batch partitioned by `by` and batch ID, so a replay overwrites its output."""
    writer = df.withColumn("batch", F.lit(batch_id)).write.partitionBy(by, "batch")
    writer.save(path, file_format, "overwrite", partitionOverwriteMode="dynamic")


def aggregate_and_flag_new_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys`, setting `is_new` in the micro-batch where a key first appears.

    In update mode, each key in a micro-batch is emitted once. Aggregates are cumulative and may
    reference `batch_time`. Streaming `dropDuplicates` would send every duplicate of a hot key to
    one task, whereas partial aggregation combines them before the shuffle.
    """
    # In a stream, `current_timestamp` is the micro-batch timestamp, which is stable across replays.
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped.groupBy(*keys).agg(*aggregates, is_new.alias("is_new"))
