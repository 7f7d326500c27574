"""String column expressions and aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions import ColumnOrName, column


def is_blank(text: ColumnOrName) -> Column:
    """Return true for empty or space-only text, null for null. Tabs and newlines are not blank."""
    return F.trim(text) == ""


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )


def concat_sorted(text: ColumnOrName) -> Column:
    """Aggregate non-null values into a sorted, comma-separated string. For small groups only."""
    return F.array_join(F.sort_array(F.collect_list(text)), ",")


def most_frequent(value: ColumnOrName, row_count: ColumnOrName) -> Column:
    """Return the non-null value with the highest `row_count`, breaking ties by smallest value."""
    value = column(value)
    sort_key = F.struct((-column(row_count)).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
