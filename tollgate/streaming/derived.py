"""Streaming jobs that incrementally maintain a result table and accept arbitrarily late data."""

from abc import abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollgate.functions.periods import floor_div
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize, scratch_space, create_small_dataframe
from tollgate.sources.files import existing_child_paths
from tollgate.sources.versioned import VersionedTable
from tollgate.streaming.job import StreamJob, write_batch

# A period gets its own partition if it is in the batch's top N by row count, or if it is large.
MAX_DENSE_PERIODS = 16
LARGE_PERIOD_FACTS = 10_000
# Sparse periods are grouped into span partitions of this many consecutive periods.
PERIODS_PER_SPAN = 64
# Maximum span partitions written per batch. The remaining periods are partitioned by era.
MAX_SPANS = 64
PERIODS_PER_ERA = 65_536

_PERIODS_PER_LEVEL = {"span": PERIODS_PER_SPAN, "era": PERIODS_PER_ERA}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class FactLog:
    """A fact log partitioned by `period` and `batch`. The time range bounds the period count.

    Late deliveries spread a few facts over many past periods. The overhead of writing and listing
    a partition for each would dominate, so sparse periods are partitioned by the coarser `span`.
    Bad dates can in turn spread facts over thousands of spans; those are partitioned by `era`.
    """

    def __init__(self, path: str, schema: str) -> None:
        self.folder = path
        self.schema = f"{schema}, period bigint, batch bigint"
        self._folders = {
            "period": path,
            "span": f"{path}/scattered",
            "era": f"{path}/stray",
        }

    def add(self, facts: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's facts. Replaying the batch overwrites the same partitions.

        `facts` is read up to four times, so pass a materialized DataFrame.
        """
        counts = sorted(
            facts.groupBy("period").count().select("count", "period").collect()
        )
        sparse = [
            period
            for n, period in counts[:-MAX_DENSE_PERIODS]
            if n < LARGE_PERIOD_FACTS
        ]
        self._write(facts.filter(~_period_filter(sparse)), "period", batch_id)
        spans = dict(
            Counter(period // PERIODS_PER_SPAN for period in sparse).most_common(
                MAX_SPANS
            )
        )
        span_periods = [
            period for period in sparse if period // PERIODS_PER_SPAN in spans
        ]
        era_periods = [
            period for period in sparse if period // PERIODS_PER_SPAN not in spans
        ]
        for level, periods in (("span", span_periods), ("era", era_periods)):
            if periods:
                bucket = floor_div(F.col("period"), _PERIODS_PER_LEVEL[level])
                self._write(
                    facts.filter(_period_filter(periods)).withColumn(level, bucket),
                    level,
                    batch_id,
                )

    def facts_of(self, scan_keys: DataFrame) -> DataFrame:
        """Return the facts matching `scan_keys` on all its columns, which must include `period`.

        Partitions for other periods, spans and eras are pruned without being listed.
        """
        spark = scan_keys.sparkSession
        periods = [
            period for (period,) in scan_keys.select("period").distinct().collect()
        ]
        span_facts, era_facts = (
            self._scan(spark, level, {period // width for period in periods}).drop(
                level
            )
            for level, width in _PERIODS_PER_LEVEL.items()
        )
        sparse_facts = span_facts.unionByName(era_facts).filter(_period_filter(periods))
        facts = self._scan(spark, "period", periods).unionByName(sparse_facts)
        return join_lookup(facts, scan_keys.distinct(), scan_keys.columns, "semi")

    def _write(self, facts: DataFrame, level: str, batch_id: int) -> None:
        """Write large partitions as well-sized files and spread small files across all cores."""
        parallelism = facts.sparkSession.sparkContext.defaultParallelism
        rebalanced = facts.hint("rebalance", level).withColumn(
            "part", F.spark_partition_id()
        )
        repartitioned = rebalanced.repartition(parallelism, level, "part").drop("part")
        write_batch(repartitioned, self._folders[level], batch_id, level)

    def _scan(
        self, spark: SparkSession, level: str, values: Iterable[int]
    ) -> DataFrame:
        base_path = self._folders[level]
        paths = existing_child_paths(
            spark, base_path, [f"{level}={value}" for value in values]
        )
        if not paths:
            return create_small_dataframe(spark, [], self.schema).limit(0)
        return (
            spark.read.schema(self.schema).option("basePath", base_path).parquet(*paths)
        )


class FactLogJob(StreamJob):
    """Logs each micro-batch's facts, then updates the affected rows of the result table.

    Late facts can change old rows, and a row can depend on more facts than fit in a state entry.
    Facts are therefore written to a narrow log, and a distributed job reads the affected periods.

    Attributes:
        name: Name of the table directory and the streaming query.
        keys: Merge key columns of the table.
        unique: Whether each key has at most one row.
    """

    name: ClassVar[str]
    keys: ClassVar[list[str]]
    unique: ClassVar[bool] = False
    fact_schema: ClassVar[str]
    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        table_path = f"{root}/{self.name}"
        self.log = FactLog(f"{table_path}_facts", self.fact_schema)
        self.table = VersionedTable(
            spark, table_path, self.schema, self.keys, self.unique
        )

    @abstractmethod
    def prepare(self, deliveries: DataFrame) -> DataFrame:
        """Reduce the delivery stream to the data the table depends on. May be stateful."""

    @abstractmethod
    def facts(self, batch: DataFrame) -> DataFrame:
        """Convert a prepared micro-batch into the facts to log, including a `period` column."""

    @abstractmethod
    def revise(self, new_facts: DataFrame, batch_id: int) -> None:
        """Update the table with the facts just logged by a batch."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.prepare(stream).writeStream.outputMode("update")
        return {self.name: writer.foreachBatch(self._update)}

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(batch.sparkSession), self._adaptively(batch.sparkSession):
            new_facts = materialize(self.facts(batch), "facts")
            if not new_facts.isEmpty():
                self.log.add(new_facts, batch_id)
                self.revise(new_facts, batch_id)

    @contextmanager
    def _adaptively(self, stream_session: SparkSession) -> Iterator[None]:
        """Temporarily apply the job session's adaptive query execution (AQE) setting.

        Spark disables AQE for stateful streams and then ignores rebalance hints. The stateful part
        of the micro-batch is already planned, so downstream operations can safely use AQE.
        """
        previous = stream_session.conf.get(_AQE_ENABLED_KEY)
        stream_session.conf.set(_AQE_ENABLED_KEY, self.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            yield
        finally:
            stream_session.conf.set(_AQE_ENABLED_KEY, previous)


class DerivedTableJob(FactLogJob):
    """Maintains a table by recomputing each affected key's rows from all of its facts.

    All facts for a key must have the same period.

    Attributes:
        withdraws: Whether new facts can retract all of a key's existing rows.
    """

    withdraws: ClassVar[bool] = False

    @abstractmethod
    def derive(self, facts: DataFrame) -> DataFrame:
        """Compute the table rows for the keys in `facts`, given all facts for each key."""

    def revise(self, new_facts: DataFrame, batch_id: int) -> None:
        updates = self.derive(self.log.facts_of(new_facts.select("period", *self.keys)))
        self.table.merge(
            updates,
            clear=new_facts.select(*self.keys).distinct() if self.withdraws else None,
        )


def _period_filter(periods: Sequence[int]) -> Column:
    """Build a predicate on `period`, using SQL text to send a long list to the JVM in one call."""
    literals = ", ".join(f"{period}L" for period in periods)
    return F.expr(f"period IN ({literals})") if periods else F.lit(False)
