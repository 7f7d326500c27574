"""Tests for the local disk usage of state stores on executors."""

from pathlib import Path

from tests.streaming.test_live_results import process_deliveries, make_delivery
from tests.support import collect_rows
from tollgate.feeds.incidents import ID
from tollgate.streaming.reports import LatestReportsJob


def list_state_store_dirs(spark):
    utils = getattr(spark._jvm, "org.apache.spark.util.Utils")
    return set(Path(utils.getLocalDir(spark._jsc.sc().conf())).glob("StateStoreId*"))


def test_job_closes_state_stores_after_catch_up_and_can_resume(spark, root):
    job = LatestReportsJob(spark, root)
    existing_dirs = list_state_store_dirs(spark)
    for delivery_count in (1, 2):
        process_deliveries(job, make_delivery("a", "09:00"))
        assert list_state_store_dirs(spark) <= existing_dirs
        assert collect_rows(job.table.read(), ID, "deliveries") == [
            ("a", delivery_count)
        ]
