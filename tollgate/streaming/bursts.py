"""Incremental sessionization of the incident feed to detect bursts of reports per address."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS, ID, PUBLISHED, refine_reports
from tollgate.functions.periods import (
    DAY,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    time_bucket,
)
from tollgate.functions.text import is_blank
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize
from tollgate.streaming.derived import FactLogJob

GAP_SECONDS = 30 * 60
# Minimum number of distinct reports in a burst.
MIN_INCIDENTS = 2


class AddressBursts(FactLogJob):
    """Maintains bursts: sessions of reports at one address with gaps of at most 30 minutes.

    Facts are partitioned by publication day. Each batch reads the days around its facts, widens
    the range only where a burst extends past it, and rewrites only the bursts with a new fact.
    """

    name = "address_bursts"
    keys = [ADDRESS, "first_published"]
    unique = True
    fact_schema = f"{ADDRESS} string, {ID} string, {PUBLISHED} timestamp"
    schema = f"{ADDRESS} string, first_published timestamp, last_published timestamp, incidents bigint"

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return refine_reports(deliveries.filter(~is_blank(ADDRESS))).select(
            ADDRESS, ID, PUBLISHED
        )

    def facts(self, batch: DataFrame) -> DataFrame:
        return (
            batch.dropna().distinct().withColumn("period", time_bucket(PUBLISHED, DAY))
        )

    def revise(self, new_facts: DataFrame, batch_id: int) -> None:
        scan_keys = _explode_padded_periods(
            new_facts, PUBLISHED, PUBLISHED, F.lit(GAP_SECONDS)
        )
        bounds = "first_published", "last_published"
        duration = F.unix_seconds(bounds[1]) - F.unix_seconds(bounds[0])
        while True:
            facts = materialize(_sessionize(materialize(self.log.facts_of(scan_keys))))
            updated = materialize(
                _aggregate_bursts(facts).filter(F.col("batch") == batch_id)
            )
            if (
                _explode_padded_periods(updated, *bounds, F.lit(GAP_SECONDS))
                .subtract(scan_keys)
                .isEmpty()
            ):
                break
            # Pad the range by the burst's duration to find its boundaries in few iterations.
            scan_keys = _explode_padded_periods(
                updated, *bounds, duration + GAP_SECONDS
            )

        # An existing burst starts at the earliest fact its slot contained before this batch.
        prior = join_lookup(
            facts.filter(F.col("batch") < batch_id), updated, self.keys, "semi"
        )
        prior_keys = prior.groupBy(ADDRESS, "slot").agg(
            F.min(PUBLISHED).alias("first_published")
        )
        self.table.merge(
            updated.filter(F.col("incidents") >= MIN_INCIDENTS), clear=prior_keys
        )


def _sessionize(facts: DataFrame) -> DataFrame:
    """Add each fact's time bucket (`slot`) and session start time (`first_published`).

    Slots are as wide as the session gap, so no slot is split across sessions. Only slots need
    sorting, and their number is bounded by the time range, even for a hot address.
    """
    bucketed = facts.withColumn("slot", time_bucket(PUBLISHED, GAP_SECONDS))
    slots = bucketed.groupBy(ADDRESS, "slot").agg(
        F.min(PUBLISHED).alias("first"), F.max(PUBLISHED).alias("last")
    )
    window = Window.partitionBy(ADDRESS).orderBy("slot")
    gap_micros = micros_between(F.lag("last").over(window), "first")
    is_session_start = gap_micros.isNull() | (
        gap_micros > GAP_SECONDS * MICROS_PER_SECOND
    )
    sessions = slots.withColumn(
        "opening", F.when(is_session_start, F.col("first"))
    ).select(ADDRESS, "slot", F.max("opening").over(window).alias("first_published"))
    return join_lookup(bucketed, sessions, [ADDRESS, "slot"])


def _aggregate_bursts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(ADDRESS, "first_published").agg(
        F.max(PUBLISHED).alias("last_published"),
        F.count_distinct(ID).alias("incidents"),
        F.max("batch").alias("batch"),
    )


def _explode_padded_periods(
    df: DataFrame, start: str, end: str, padding: Column
) -> DataFrame:
    """Pad each time range by `padding` seconds and explode it into (address, period) rows."""
    first_period = floor_div(F.unix_seconds(start) - padding, DAY)
    last_period = floor_div(F.unix_seconds(end) + padding, DAY)
    return df.select(
        ADDRESS, F.explode(F.sequence(first_period, last_period)).alias("period")
    )
