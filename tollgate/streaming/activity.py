"""Streaming aggregations over the incident feed: hourly counts and issue surge alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollgate.feeds.incidents import ID, ISSUE, PUBLISHED, refine_reports
from tollgate.functions.parsing import parse_time
from tollgate.functions.periods import DAY, HOUR, MICROS_PER_SECOND, time_bucket
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize
from tollgate.streaming.derived import DerivedTableJob
from tollgate.streaming.job import aggregate_and_flag_new_keys

ALLOWED_LATENESS_SECONDS = DAY
# Minimum number of distinct reports in a surge.
MIN_INCIDENTS = 2
SURGE_FACTOR = 2
SURGE_STEP_SECONDS = 15 * 60
# Fact log partition width. Coarse because replayed reports spread a few counts over many past days.
SURGE_PERIOD_SECONDS = 7 * DAY


class HourlyIssueCounts(DerivedTableJob):
    """Maintains delivery and distinct report counts per publication hour and issue.

    Lateness depends on a delivery's own publication and arrival times, not on a watermark. Late
    deliveries are routed to `late_folder` instead. Streaming state tracks the reports already
    counted, so each batch logs only one row per hour and issue.
    """

    name = "hourly_counts"
    keys = ["hour_start", ISSUE]
    unique = True
    schema = (
        f"hour_start timestamp, {ISSUE} string, deliveries bigint, incidents bigint"
    )
    fact_schema = (
        f"hour_start timestamp, {ISSUE} string, so_far bigint, new_incidents bigint"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.late_folder = f"{root}/late_deliveries"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        late = stream.filter(F.isnotnull(ID) & _is_late()).writeStream.format("parquet")
        return super().writers(stream) | {
            "late_deliveries": late.option("path", self.late_folder)
        }

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        on_time = refine_reports(deliveries.filter(F.isnotnull(ID) & ~_is_late()))
        # Emit an extra row with a null ID per delivery to keep a running total for the group.
        exploded = on_time.withColumn(
            "hour_start", F.date_trunc("hour", PUBLISHED)
        ).select(*self.keys, F.explode(F.array(ID, F.lit(None))).alias(ID))
        return aggregate_and_flag_new_keys(
            exploded, [*self.keys, ID], F.count("*").alias("so_far")
        )

    def facts(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            *self.keys, time_bucket("hour_start", DAY).alias("period")
        ).agg(
            F.max("so_far").alias("so_far"),
            F.count_if(F.col("is_new") & F.isnotnull(ID)).alias("new_incidents"),
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*self.keys).agg(
            F.max("so_far").alias("deliveries"),
            F.sum("new_incidents").alias("incidents"),
        )


class SurgeAlerts(DerivedTableJob):
    """Maintains alerts for one-hour windows where an issue has at least twice its baseline share.

    Windows slide every 15 minutes. An alert is retracted if later deliveries invalidate it.
    Baseline shares are computed from `warehouse` at initialization. Streaming state tracks the
    reports already counted, so each batch logs only one row per window and issue.
    """

    name = "surge_alerts"
    keys = ["window_start"]
    withdraws = True
    fact_schema = f"window_start timestamp, {ISSUE} string, new_incidents bigint"
    schema = (
        f"window_start timestamp, {ISSUE} string, incidents bigint, window_total bigint,"
        " usual_share double"
    )

    def __init__(self, spark: SparkSession, root: str, warehouse: DataFrame) -> None:
        super().__init__(spark, root)
        counts = warehouse.groupBy(ISSUE).agg(F.count("*").alias("usual_rows"))
        self.usual = materialize(counts)
        self.warehouse_rows = self.usual.agg(F.sum("usual_rows")).first()[0] or 1

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        bucket = time_bucket(PUBLISHED, SURGE_STEP_SECONDS)
        start_buckets = F.sequence(bucket - (HOUR // SURGE_STEP_SECONDS - 1), bucket)
        windows = (
            refine_reports(deliveries.dropna(subset=[ID, ISSUE]))
            .select(F.explode(start_buckets).alias("start"), ISSUE, ID)
            .withColumn(
                "window_start", F.timestamp_seconds(F.col("start") * SURGE_STEP_SECONDS)
            )
        )
        return aggregate_and_flag_new_keys(windows, ["window_start", ISSUE, ID]).filter(
            "is_new"
        )

    def facts(self, batch: DataFrame) -> DataFrame:
        period = time_bucket("window_start", SURGE_PERIOD_SECONDS).alias("period")
        return batch.groupBy("window_start", ISSUE, period).agg(
            F.count("*").alias("new_incidents")
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        counts = facts.groupBy("window_start", ISSUE).agg(
            F.sum("new_incidents").alias("incidents")
        )
        # Cross-multiply the integer counts so that equal shares compare exactly.
        actual, baseline = (
            F.col(name).cast("decimal(18)") for name in ("incidents", "usual_rows")
        )
        is_surge = actual * self.warehouse_rows >= baseline * (
            F.col("window_total") * SURGE_FACTOR
        )
        return (
            join_lookup(counts, self.usual, [ISSUE], "left")
            .fillna({"usual_rows": 0})
            .withColumn(
                "window_total",
                F.sum("incidents").over(Window.partitionBy("window_start")),
            )
            .filter((F.col("incidents") >= MIN_INCIDENTS) & is_surge)
            .withColumn("usual_share", F.col("usual_rows") / self.warehouse_rows)
        )


def _is_late() -> Column:
    """Return whether a raw delivery is late, or null if its publication time cannot be parsed."""
    # The arrival time can be any timestamp, so subtracting the publication time could overflow.
    deadline = (
        F.unix_micros(parse_time(PUBLISHED))
        + ALLOWED_LATENESS_SECONDS * MICROS_PER_SECOND
    )
    return F.unix_micros("received_at") > deadline
