"""Incident count trends over time. Periods without incidents count as zero."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ISSUE, PUBLISHED
from tollgate.functions.periods import floor_div
from tollgate.session import materialize

COUNT = "incident_count"


def daily_issue_counts(incidents: DataFrame) -> DataFrame:
    """Materialize incident counts per issue and `incident_day`."""
    day = F.to_date(PUBLISHED).alias("incident_day")
    return materialize(incidents.groupBy(ISSUE, day).agg(F.count("*").alias(COUNT)))


def daily_trend(incidents: DataFrame) -> DataFrame:
    """Compute zero-filled daily incident counts, with moving averages and a running total."""
    day_window = Window.orderBy("incident_day")
    daily_counts = incidents.groupBy(F.to_date(PUBLISHED).alias("day")).count()
    fill_until = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    count = F.when(F.col("incident_day") == F.col("day"), F.col("count")).otherwise(0)
    filled_counts = (
        daily_counts.withColumn("until", fill_until)
        .withColumn("incident_day", F.explode(F.sequence("day", "until")))
        .withColumn(COUNT, count)
    )
    return filled_counts.select(
        "incident_day",
        COUNT,
        F.avg(COUNT).over(day_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.avg(COUNT).over(day_window.rowsBetween(-27, 0)).alias("mean_28d"),
        F.sum(COUNT).over(day_window).alias("running_total"),
    )


def year_over_year(incidents: DataFrame) -> DataFrame:
    """Compute year-over-year growth per issue for every month in the table's date range."""
    month_start = F.trunc(PUBLISHED, "month").alias("start")
    monthly_counts = materialize(
        incidents.groupBy(ISSUE, month_start).agg(F.count("*").alias(COUNT))
    )
    months = monthly_counts.agg(
        F.sequence(F.min("start"), F.max("start"), F.expr("INTERVAL 1 MONTH"))
    )
    zero_counts = (
        monthly_counts.select(ISSUE)
        .distinct()
        .withColumn("months", months.scalar())
        .select(ISSUE, F.explode("months").alias("start"), F.lit(0).alias(COUNT))
    )
    filled_counts = (
        monthly_counts.unionByName(zero_counts)
        .groupBy(ISSUE, "start")
        .agg(F.sum(COUNT).alias(COUNT))
    )
    previous_count = F.lag(COUNT, 12).over(Window.partitionBy(ISSUE).orderBy("start"))
    return filled_counts.select(
        ISSUE,
        F.year("start").alias("year"),
        F.month("start").alias("month_num"),
        COUNT,
        previous_count.alias("previous_count"),
        F.try_divide(F.col(COUNT) - previous_count, previous_count).alias("growth"),
    )


def hour_weekday_profile(incidents: DataFrame) -> DataFrame:
    """Compute total and mean incident counts for all 168 weekday-hour slots (Monday = 1)."""
    hour_of_week = (F.weekday(PUBLISHED) * 24 + F.hour(PUBLISHED)).alias("slot")
    day = F.to_date(PUBLISHED).alias("day")
    all_slots = incidents.sparkSession.range(7 * 24, numPartitions=1).toDF("slot")
    slot_counts = (
        incidents.select(hour_of_week, day)
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.count("day").alias(COUNT),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    global_window = Window.partitionBy()
    first_day = F.min("first").over(global_window)
    last_day = F.max("last").over(global_window)
    weekday = floor_div(F.col("slot"), 24)
    days_until_weekday = F.pmod(weekday - F.weekday(first_day), F.lit(7))
    weekday_occurrences = (
        floor_div(F.datediff(last_day, first_day) - days_until_weekday, 7) + 1
    )
    return slot_counts.select(
        (weekday + 1).cast("int").alias("weekday_no"),
        (F.col("slot") % 24).cast("int").alias("hour_of_day"),
        COUNT,
        F.try_divide(COUNT, weekday_occurrences).alias("mean_per_day"),
    )


def unusual_days(
    incidents: DataFrame, weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Score each issue's daily count against its same-weekday mean over the preceding `weeks`.

    The score is a z-score that assumes Poisson-distributed counts. Days without a full lookback
    window are excluded.
    """
    daily_counts = daily_issue_counts(incidents)
    lookback_window = (
        Window.partitionBy(ISSUE, F.weekday("incident_day"))
        .orderBy(F.unix_date("incident_day"))
        .rangeBetween(-7 * weeks, -7)
    )
    baseline = F.coalesce(F.sum(COUNT).over(lookback_window), F.lit(0)) / weeks
    score = (F.col(COUNT) - F.col("usual_count")) / F.sqrt(
        F.greatest("usual_count", F.lit(1.0))
    )
    first_day = daily_counts.agg(F.min("incident_day")).scalar()
    return (
        daily_counts.withColumn("usual_count", baseline)
        .filter(F.datediff("incident_day", first_day) >= 7 * weeks)
        .withColumns({"score": score, "is_unusual": score >= threshold})
    )
