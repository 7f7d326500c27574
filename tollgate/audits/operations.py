"""Operational metrics for the feed and the quality gate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS, ID, STATUS_TIME
from tollgate.functions.parsing import parse_time
from tollgate.functions.periods import DAY, HOUR, MICROS_PER_SECOND, micros_between
from tollgate.operators.ordered import exact_percentile, ranked_histogram, running_total
from tollgate.operators.quality import has_passed


def failure_streaks(history: DataFrame) -> DataFrame:
    """List each check's streaks of consecutive failed runs, with their recovery times.

    Uses gaps and islands: the failures in a streak and the passing run that ends it share the same
    count of preceding passes, which serves as the grouping key.
    """
    check_keys = ["suite", "expectation", "column_name"]
    runs = history.groupBy(*check_keys, "run_id").agg(
        F.min("run_time").alias("run_time"), F.bool_and(has_passed()).alias("passed")
    )
    passed = F.col("passed")
    failed_run = F.when(~passed, F.struct("run_time", "run_id"))
    return (
        running_total(runs, check_keys, ["run_time", "run_id"], passed.cast("int"))
        .groupBy(*check_keys, "total_before")
        .agg(
            F.min(failed_run)["run_id"].alias("first_run_id"),
            F.min(failed_run)["run_time"].alias("started_at"),
            F.max(failed_run)["run_time"].alias("last_failed_at"),
            F.count(failed_run).alias("failed_runs"),
            F.min(F.when(passed, F.col("run_time"))).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("total_before")
    )


def validation_attempts(history: DataFrame) -> DataFrame:
    """Number validation runs chronologically per suite and day, and report their null counts.

    `run_date` is derived from `run_time`. Later attempts show whether a failure was resolved.
    """

    def get_null_count(column: str) -> Column:
        return F.max(F.when(F.col("column_name") == column, F.col("unexpected_count")))

    runs = history.groupBy("suite", "run_id").agg(
        F.min("run_time").alias("run_time"),
        F.count("*").alias("stored_checks"),
        F.max("element_count").alias("batch_rows"),
        get_null_count(ID).alias("null_ids"),
        get_null_count(ADDRESS).alias("null_addresses"),
        F.bool_and(has_passed()).alias("success"),
    )
    run_date = F.date_format("run_time", "yyyyMMdd")
    attempt_window = Window.partitionBy("suite", run_date).orderBy("run_time", "run_id")
    return runs.select(
        run_date.alias("run_date"),
        F.row_number().over(attempt_window).alias("attempt_no"),
        "*",
        F.lead("run_id").over(attempt_window).isNull().alias("is_latest"),
    )


def run_totals(history: DataFrame) -> DataFrame:
    """Count stored results, non-passing checks and unexpected rows per validation run."""
    return history.groupBy("run_id", "suite").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(~has_passed()).alias("not_passed"),
        F.coalesce(F.sum("unexpected_count"), F.lit(0)).alias("unexpected_total"),
    )


def arrival_lag(deliveries: DataFrame) -> DataFrame:
    """Summarise daily ingestion lag, in seconds from status time to `received_at`."""
    lags = deliveries.select(
        F.to_date("received_at").alias("received_day"),
        micros_between(parse_time(STATUS_TIME), "received_at").alias("lag"),
    )
    lag = F.col("lag")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return (
        ranked_histogram(lags, ["received_day"], "lag")
        .groupBy("received_day")
        .agg(
            F.sum("copies").alias("deliveries"),
            count_rows_where(lag.isNull()).alias("without_lag"),
            count_rows_where(lag < 0).alias("early"),
            count_rows_where(lag > HOUR * MICROS_PER_SECOND).alias("over_hour"),
            count_rows_where(lag > DAY * MICROS_PER_SECOND).alias("over_day"),
            (exact_percentile("lag", 50) / MICROS_PER_SECOND).alias("median_lag"),
            (exact_percentile("lag", 95) / MICROS_PER_SECOND).alias("p95_lag"),
            (F.max(lag) / MICROS_PER_SECOND).alias("max_lag"),
        )
    )
