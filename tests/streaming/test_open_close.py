"""Tests for matching incident open events to close events."""

from pyspark.sql import functions as F

from tests.support import at, create_df, collect_rows
from tollgate.feeds.incidents import ACTIVE, ARCHIVED, ID
from tollgate.streaming.reports import OpenCloseMatchJob


def test_each_logged_version_is_read_once(spark, root):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    eight_am, nine_am, ten_am = (at(f"2024-01-01T{hour:02}:00") for hour in (8, 9, 10))
    versions = [
        ("a", eight_am, ARCHIVED),
        ("a", nine_am, ACTIVE),
        ("a", ten_am, ARCHIVED),
    ]
    job = OpenCloseMatchJob(spark, root)
    facts_df = create_df(spark, [*versions, ("b", ten_am, ACTIVE)], job.fact_schema)
    matches_df = job.derive(facts_df.filter(count_row.asNondeterministic()(ID)))

    assert collect_rows(matches_df) == [
        ("a", nine_am, ten_am, False),
        ("b", ten_am, None, True),
    ]
    assert rows_read.value == 4
