"""Date and time expressions: month labels, run dates and time buckets."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions import ColumnOrName, column

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR

# The dashboard uses English month names regardless of locale.
MONTH_NAMES = "January February March April May June July August September October November December"


def month_label_of(time: ColumnOrName) -> Column:
    """Return the dashboard's month label, e.g. "9.September".

    Labels sort lexicographically, so order by month number instead.
    """
    labels = [
        f"{month}.{name}" for month, name in enumerate(MONTH_NAMES.split(), start=1)
    ]
    return F.elt(F.month(time), *map(F.lit, labels))


def run_start(run_date: str) -> datetime:
    """Return 00:00 UTC on the run date. Raise ValueError if it is not a valid YYYYMMDD date."""
    if len(run_date) != 8 or not run_date.isdigit():
        raise ValueError(f"a run date is written YYYYMMDD, not {run_date!r}")
    return datetime.strptime(run_date, "%Y%m%d").replace(tzinfo=UTC)


def parse_run_date(run_date: ColumnOrName) -> Column:
    """Parse a YYYYMMDD column as a date."""
    return F.to_date(run_date, "yyyyMMdd")


def is_within_lookback(
    time: ColumnOrName, run_date: ColumnOrName, days: int = 1
) -> Column:
    """Return true if `time` is strictly after 00:00 on the run date minus `days` days."""
    return column(time) > F.date_sub(parse_run_date(run_date), days).cast("timestamp")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from `start` to `end`, rounded down to whole seconds."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def time_bucket(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from the Unix epoch."""
    return floor_div(F.unix_seconds(time), bucket_seconds)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
