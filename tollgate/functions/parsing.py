"""Parse timestamps and numbers from feed text. Invalid input returns null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions import ColumnOrName, column

# Spark's built-in casts are more lenient than these patterns: they would parse "12:30" as a time
# on the current date, and "1.5f" as a number.
ISO_TIME_PATTERN = (
    r"^\s*+\d{4}(?:-\d\d(?:-\d\d"
    r"(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d++)?+)?+)?+(?:Z|[+-]\d\d(?::?\d\d)?+)?+)?+"
    r")?+)?+\s*+$"
)
NUMBER_PATTERN = r"^\s*+[+-]?+(?:[\d.]++(?:[eE][+-]?\d++)?+|(?i:nan|inf|infinity))\s*+$"

# Spark only parses a UTC offset that follows the seconds field.
_OFFSET_AFTER_HOUR = r"([T ]\d\d)(?=[Z+-])"
_OFFSET_AFTER_MINUTES = r"([T ]\d\d:\d\d)(?=[Z+-])"


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 year, month, date or datetime, defaulting to the session time zone."""
    text = column(text)
    with_minutes = F.regexp_replace(text, _OFFSET_AFTER_HOUR, "$1:00")
    with_seconds = F.regexp_replace(with_minutes, _OFFSET_AFTER_MINUTES, "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(text.rlike(ISO_TIME_PATTERN), parsed)


def parse_time_as(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp that exactly matches a Spark datetime pattern after trimming spaces."""
    text = F.trim(text)
    parsed = F.try_to_timestamp(text, F.lit(pattern))
    return F.when(F.date_format(parsed, pattern) == text, parsed)


def parse_float(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation to the nearest float32, keeping NaN and infinities."""
    text = column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("float"))
