"""Streaming jobs that track each report's current state, status changes and closure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollgate.feeds.incidents import (
    ACTIVE,
    ARCHIVED,
    ID,
    REFINED_COLUMNS,
    REFINED_SCHEMA,
    STATUS,
    STATUS_TIME,
    refine_reports,
)
from tollgate.functions.periods import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    time_bucket,
)
from tollgate.operators.ordered import find_state_changes
from tollgate.operators.skew import join_lookup, with_group_aggregates
from tollgate.session import materialize
from tollgate.sources.versioned import VersionedTable
from tollgate.streaming.derived import DerivedTableJob
from tollgate.streaming.job import StreamJob, aggregate_and_flag_new_keys

CLOSING_DEADLINE_SECONDS = 4 * HOUR


class LatestReportsJob(StreamJob):
    """Upserts each report's latest delivery and its delivery count into `table`.

    Deliveries are ordered by status time, then arrival time, then delivery ID. Streaming state
    holds one row per report, and each batch writes only the reports it updated.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"{REFINED_SCHEMA}, delivery_id bigint, deliveries bigint"
        self.table = VersionedTable(
            spark, f"{root}/current_reports", schema, [ID], unique=True
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sort_key = F.struct(STATUS_TIME, "received_at", "delivery_id")
        latest_delivery = F.max_by(F.struct(*REFINED_COLUMNS, "delivery_id"), sort_key)
        current = (
            refine_reports(
                stream.filter(F.isnotnull(ID)), keep=["delivery_id", "received_at"]
            )
            .groupBy(ID)
            .agg(latest_delivery.alias("winner"), F.count("*").alias("deliveries"))
            .select("winner.*", "deliveries")
        )
        writer = current.writeStream.outputMode("update")
        return {
            "current_reports": writer.foreachBatch(
                lambda batch, _: self.table.merge(batch)
            )
        }


class ReportVersionsJob(DerivedTableJob):
    """Base class for jobs whose facts are distinct report versions: (status time, status) pairs.

    A report's period is the day it was first seen in the stream. Streaming state tracks that day
    and the versions seen so far, so redeliveries are no-ops.
    """

    keys = [ID]
    fact_schema = f"{ID} string, {STATUS_TIME} timestamp, {STATUS} string"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        versions = refine_reports(deliveries, keep=["received_at"]).dropna(
            subset=[ID, STATUS_TIME]
        )
        # Emit an extra row with a null version per delivery to track the report's first-seen day.
        version = F.explode(F.array(F.struct(STATUS_TIME, STATUS), F.lit(None))).alias(
            "version"
        )
        day = F.coalesce(time_bucket("received_at", DAY), F.lit(0)).alias("day")
        first_day = F.min(F.struct("batch_time", "day"))["day"].alias("period")
        return aggregate_and_flag_new_keys(
            versions.select(ID, day, version), [ID, "version"], first_day
        )

    def facts(self, batch: DataFrame) -> DataFrame:
        entries = materialize(
            batch.filter(F.isnull("version") | F.col("is_new")), "entries"
        )
        periods = entries.filter(F.isnull("version")).select(ID, "period")
        versions = entries.filter(F.isnotnull("version")).select(ID, "version.*")
        return join_lookup(versions, periods, [ID])


class StatusChangesJob(ReportVersionsJob):
    """Maintains each report's status changes, including reopenings, ordered by status time."""

    name = "status_changes"
    schema = (
        f"{ID} string, change_no int, changed_at timestamp, from_status string, to_status string,"
        " seconds_in_previous bigint"
    )

    def derive(self, facts: DataFrame) -> DataFrame:
        return find_state_changes(facts, ID, STATUS_TIME, STATUS).select(
            ID,
            F.col("change_no").cast("int"),
            "changed_at",
            F.col("from_state").alias("from_status"),
            F.col("to_state").alias("to_status"),
            seconds_between("previous_change_at", "changed_at").alias(
                "seconds_in_previous"
            ),
        )


class OpenCloseMatchJob(ReportVersionsJob):
    """Matches a report's first open to its first close within the deadline, or flags it overdue."""

    name = "open_close_matches"
    unique = True
    schema = f"{ID} string, opened_at timestamp, closed_at timestamp, overdue boolean"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return super().prepare(
            deliveries.filter(F.initcap(STATUS).isin(ACTIVE, ARCHIVED))
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        status_time = F.col(STATUS_TIME)
        opened_at = F.min(F.when(F.col(STATUS) == ACTIVE, status_time)).alias(
            "opened_at"
        )
        is_on_time = micros_between("opened_at", status_time).between(
            0, CLOSING_DEADLINE_SECONDS * MICROS_PER_SECOND
        )
        closed_at = F.min(F.when((F.col(STATUS) == ARCHIVED) & is_on_time, status_time))
        return (
            with_group_aggregates(materialize(facts, "versions"), [ID], opened_at)
            .filter(F.isnotnull("opened_at"))
            .groupBy(ID, "opened_at")
            .agg(closed_at.alias("closed_at"), closed_at.isNull().alias("overdue"))
        )
