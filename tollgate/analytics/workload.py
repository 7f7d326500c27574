"""Incident clearance time, concurrency and backlog metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import (
    ACTIVE,
    ARCHIVED,
    ID,
    ISSUE,
    PUBLISHED,
    STATUS,
    STATUS_TIME,
)
from tollgate.functions.periods import DAY, HOUR, floor_div, seconds_between
from tollgate.operators.ordered import exact_percentile, ranked_histogram

# Fill long gaps between events in chunks to bound the array size.
_HOURS_PER_PIECE = 1_000


def get_cleared_incidents(incidents: DataFrame) -> DataFrame:
    """Return incidents archived at or after publication, with their duration in `seconds`."""
    is_cleared = (F.col(STATUS) == ARCHIVED) & (F.col(STATUS_TIME) >= F.col(PUBLISHED))
    seconds = seconds_between(PUBLISHED, STATUS_TIME)
    return incidents.filter(is_cleared).withColumn("seconds", seconds)


def clearance_time_by_issue(incidents: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of clearance time per year and issue."""
    histogram = ranked_histogram(
        get_cleared_incidents(incidents), ["year", ISSUE], "seconds"
    )
    total_seconds = F.sum(F.col("seconds").cast("double") * F.col("copies"))
    return histogram.groupBy("year", ISSUE).agg(
        F.sum("copies").alias("cleared_count"),
        (total_seconds / F.sum("copies")).alias("mean_seconds"),
        exact_percentile("seconds", 50).alias("median_seconds"),
        exact_percentile("seconds", 90).alias("p90_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def open_incidents_by_hour(incidents: DataFrame) -> DataFrame:
    """Compute the open incident count, peak concurrency and total open time per hour.

    Uses a sweep line: each incident emits +1 when it opens and -1 when it closes, so its cost is
    independent of its duration. Deltas are aggregated per second, then per hour, and a running
    total carries the open count across hours.
    """
    hourly_deltas = _hourly_deltas(
        get_cleared_incidents(incidents).filter(F.col("seconds") > 0)
    )
    hour_window = Window.orderBy("hour")
    open_at_end = F.sum("net").over(hour_window)
    fill_until = F.when(
        open_at_end > 0, F.lead("hour").over(hour_window) - 1
    ).otherwise(F.col("hour"))
    chunk_starts = F.sequence("hour", "until", F.lit(_HOURS_PER_PIECE))
    chunk_hours = F.sequence(
        "piece", F.least("until", F.col("piece") + _HOURS_PER_PIECE - 1)
    )
    filled_hours = (
        hourly_deltas.withColumns({"after": open_at_end, "until": fill_until})
        .withColumn("piece", F.explode(chunk_starts))
        .repartition(incidents.sparkSession.sparkContext.defaultParallelism, "piece")
        .withColumn("each_hour", F.explode(chunk_hours))
    )

    def build_metric(delta_col: str, per_incident: int = 1) -> Column:
        adjusted_value = (F.col("after") - F.col("net")) * per_incident + F.col(
            delta_col
        )
        has_events = F.col("each_hour") == F.col("hour")
        return F.when(has_events, adjusted_value).otherwise(
            F.col("after") * per_incident
        )

    return filled_hours.select(
        F.timestamp_seconds(F.col("each_hour") * HOUR).alias("hour_start"),
        build_metric("more_incidents").alias("open_incidents"),
        build_metric("highest_rise").alias("peak_open"),
        build_metric("more_seconds", HOUR).alias("open_seconds"),
    ).filter(F.col("open_incidents") > 0)


def _hourly_deltas(intervals: DataFrame) -> DataFrame:
    """Aggregate deltas per hour, relative to the open count at the end of the previous hour."""

    def build_event(time_col: str, delta: int) -> Column:
        return F.struct(
            F.unix_seconds(time_col).alias("second"), F.lit(delta).alias("change")
        )

    events = intervals.select(
        F.inline(F.array(build_event(PUBLISHED, 1), build_event(STATUS_TIME, -1)))
    )
    hour = floor_div(F.col("second"), HOUR)
    offset = F.pmod("second", F.lit(HOUR))
    deltas_per_second = events.groupBy(hour.alias("hour"), offset.alias("offset")).agg(
        F.sum("change").alias("net"), F.count_if(F.col("change") > 0).alias("opened")
    )
    # Intervals are half-open: an incident closing exactly on the hour is not open in that hour.
    is_hour_start = F.col("offset") == 0
    incident_delta = F.when(is_hour_start, F.col("net")).otherwise(F.col("opened"))
    return (
        deltas_per_second.withColumn(
            "rise", F.sum("net").over(Window.partitionBy("hour").orderBy("offset"))
        )
        .groupBy("hour")
        .agg(
            F.sum("net").alias("net"),
            F.sum(incident_delta).alias("more_incidents"),
            F.greatest(F.max("rise"), F.when(~F.bool_or(is_hour_start), 0)).alias(
                "highest_rise"
            ),
            F.sum(F.col("net") * (HOUR - F.col("offset"))).alias("more_seconds"),
        )
    )


def active_backlog(incidents: DataFrame) -> DataFrame:
    """Count the reports whose latest version is still active, by issue and age.

    Ties on status time are broken by status descending, then by issue and publication time
    ascending. Age is measured as of the latest publication time in the table.
    """
    status = F.col(STATUS)
    # Only the order relative to "Active" matters; encoding it keeps every sort key ascending.
    status_rank = F.when(status > ACTIVE, -1).when(status == ACTIVE, 0).otherwise(1)
    status_time_desc = (-F.unix_micros(STATUS_TIME)).alias("staleness")
    version_key = F.struct(
        status_time_desc, status_rank.alias("status_rank"), ISSUE, PUBLISHED
    )
    as_of_time = incidents.agg(F.max(PUBLISHED)).scalar()
    active_reports = (
        incidents.groupBy(ID)
        .agg(F.min(version_key).alias("latest"))
        .select("latest.*")
        .filter(F.col("status_rank") == 0)
        .withColumn("now", as_of_time)
    )
    age_days = floor_div(seconds_between(PUBLISHED, "now"), DAY)
    return active_reports.groupBy(ISSUE).agg(
        F.count("*").alias("open_ids"),
        F.count_if(age_days < 1).alias("under_day"),
        F.count_if(age_days.between(1, 6)).alias("under_week"),
        F.count_if(age_days.between(7, 29)).alias("under_month"),
        F.count_if(age_days >= 30).alias("older"),
        F.min(PUBLISHED).alias("oldest_published"),
    )
