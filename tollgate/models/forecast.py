"""Forecast daily incident counts per issue.

The expected count is the issue's recent daily mean times its weekday factor. Factors are estimated
from the full history, and those of rare issues are shrunk towards the global weekday pattern.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.analytics.trends import COUNT, daily_issue_counts
from tollgate.feeds.incidents import ISSUE

LEVEL_DAYS = 56
# An issue's own weekday pattern outweighs the global prior once it has this many incidents.
PATTERN_PRIOR = 1_000


def forecast(daily_counts: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Forecast `days` days from `start_date`, using only the daily counts before that date.

    The forecast is the median of a Poisson distribution with the expected count as its mean, which
    minimises absolute error. For rare issues this is 0 on most days.
    """
    history = daily_counts.filter(F.col("incident_day") < start_date)
    age_days = F.datediff(F.lit(start_date), "incident_day")

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(COUNT)).otherwise(0))

    by_weekday = F.array(
        *[sum_counts_if(F.weekday("incident_day") == day) for day in range(7)]
    )
    global_stats = history.agg(
        F.struct(
            by_weekday.alias("by_weekday"),
            F.sum(COUNT).alias("total"),
            F.least(F.max(age_days), F.lit(LEVEL_DAYS)).alias("level_days"),
        )
    )
    issue_stats = history.groupBy(ISSUE).agg(
        by_weekday.alias("by_weekday"),
        F.sum(COUNT).alias("total"),
        sum_counts_if(age_days <= LEVEL_DAYS).alias("recent"),
    )

    weekday = F.weekday("incident_day")
    global_share = F.get("common.by_weekday", weekday) / F.col("common.total")
    smoothed_share = (F.get("by_weekday", weekday) + global_share * PATTERN_PRIOR) / (
        F.col("total") + PATTERN_PRIOR
    )
    expected_count = F.col("recent") / F.col("common.level_days") * smoothed_share * 7
    horizon = F.sequence(F.lit(start_date), F.lit(start_date + timedelta(days - 1)))
    return (
        issue_stats.withColumn("common", global_stats.scalar())
        .withColumn("incident_day", F.explode(horizon))
        .select(
            ISSUE,
            "incident_day",
            _poisson_median(expected_count).alias("forecast_count"),
        )
    )


def backtest(incidents: DataFrame, days: int = 28) -> DataFrame:
    """Hold out the table's last `days` days, forecast them, and add `actual_count`."""
    daily_counts = daily_issue_counts(incidents)
    end_date = daily_counts.agg(F.max("incident_day")).first()[0] or date.today()
    return (
        forecast(daily_counts, end_date - timedelta(days - 1), days)
        .join(daily_counts, [ISSUE, "incident_day"], "left")
        .select(
            ISSUE,
            "incident_day",
            F.zeroifnull(COUNT).alias("actual_count"),
            "forecast_count",
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the median, which lies between mean - ln 2 and mean + 1/3 (Choi, 1994)."""
    return F.floor(mean + 1 / 3).cast("double")
