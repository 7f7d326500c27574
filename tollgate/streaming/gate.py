"""Streaming data quality gate that validates deliveries in hourly tumbling windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollgate.feeds.incidents import (
    INCIDENTS,
    REFINED_COLUMNS,
    REFINED_SCHEMA,
    refine_reports,
)
from tollgate.feeds.spec import to_ddl
from tollgate.functions.periods import DAY, time_bucket
from tollgate.operators.quality import CHECK_COLUMNS, evaluate_checks, has_passed
from tollgate.sources.files import RecordLog
from tollgate.sources.versioned import VersionedTable
from tollgate.streaming.job import StreamJob, write_batch

HOUR_START = "hour_start"

_ROW_SCHEMA = f"{HOUR_START} timestamp, delivery_id bigint, received_at timestamp, {REFINED_SCHEMA}"
_RESULT_SCHEMA = f"{HOUR_START} timestamp, {to_ddl(CHECK_COLUMNS)}"


class GatedPublish(StreamJob):
    """Writes an hour's deliveries to `published` if all checks pass, or quarantines them in `held`.

    Deliveries are staged by arrival day. The latest hour stays pending until a delivery for a
    later hour arrives or `close` is called. Late data for an already validated hour triggers
    revalidation, which may move its rows. `checks` stores the results for every validated hour.

    Hours are represented as epoch seconds. Their number per batch is bounded by the time range.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.published = VersionedTable(
            spark, f"{root}/gate/published", _ROW_SCHEMA, [HOUR_START]
        )
        self.held = VersionedTable(
            spark, f"{root}/gate/held", _ROW_SCHEMA, [HOUR_START]
        )
        self.checks = VersionedTable(
            spark, f"{root}/gate/checks", _RESULT_SCHEMA, [HOUR_START]
        )
        self._staged = f"{root}/gate/staged"
        self._waiting = RecordLog(spark, f"{root}/gate/waiting_hour")
        self._begun = RecordLog(spark, f"{root}/gate/latest_hour_begun")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        refined = refine_reports(stream, keep=["delivery_id", "received_at"])
        hourly = refined.withColumn(HOUR_START, F.date_trunc("hour", "received_at"))
        return {"gate": hourly.writeStream.foreachBatch(self._receive)}

    def close(self) -> None:
        """Validate and route the pending hour. Call this after the feed has ended."""
        self._judge(next(self._waiting.newest_first(), []))

    def _receive(self, batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        df = batch.observe(
            observation, F.collect_set(F.unix_seconds(HOUR_START)).alias("hours")
        )
        df = df.withColumn("day", time_bucket(HOUR_START, DAY))
        write_batch(df, self._staged, batch_id, by="day")

        pending_hours = next(self._waiting.newest_first(), [])
        hours = sorted({*observation.get["hours"], *pending_hours})
        self._judge(hours[:-1])
        if hours[-1:] != pending_hours:
            self._waiting.add(hours[-1:])

    def _judge(self, hours: Sequence[int]) -> None:
        """Validate `hours` (in ascending order) and route their rows. This is idempotent."""
        if not hours:
            return
        # Hours beyond any previous attempt cannot be in the tables yet, so they can be appended.
        high_water_mark = next(self._begun.newest_first(), hours[0] - 1)
        self._begun.add(max(high_water_mark, hours[-1]))
        day_paths = {f"{self._staged}/day={hour // DAY}" for hour in hours}
        staged = self.spark.read.schema(_ROW_SCHEMA).parquet(
            *day_paths, recursiveFileLookup=True
        )
        deliveries = staged.filter(_hour_filter(hours))

        def append_or_merge(table: VersionedTable, df: DataFrame) -> None:
            if hours[0] > high_water_mark:
                table.append(df)
            else:
                table.merge(df, clear=deliveries.select(HOUR_START).distinct())

        reports = deliveries.select(HOUR_START, *REFINED_COLUMNS)
        append_or_merge(
            self.checks, evaluate_checks(reports, INCIDENTS.suite.checks, [HOUR_START])
        )
        failures = self.checks.read_last_write().filter(~has_passed())
        failed = {
            hour for (hour,) in failures.select(F.unix_seconds(HOUR_START)).collect()
        }
        append_or_merge(self.held, staged.filter(_hour_filter(sorted(failed))))
        append_or_merge(
            self.published, staged.filter(_hour_filter(sorted(set(hours) - failed)))
        )


def _hour_filter(hours: Sequence[int]) -> Column:
    """Build a predicate for `hours` that can be pushed down to the Parquet scan."""
    timestamps = ", ".join(f"timestamp_seconds({hour})" for hour in hours)
    return F.expr(f"{HOUR_START} IN ({timestamps})") if hours else F.lit(False)
