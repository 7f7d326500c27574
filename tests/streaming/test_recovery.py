"""Tests that streams match their reference SQL despite out-of-order deliveries and crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward import MALFORMED_JSON
from tests.support import assert_matches_sql, collect_rows
from tollgate.feeds.incidents import REFINED_SCHEMA
from tollgate.sources.datasets import read_table
from tollgate.sources.zones import REFINED, scan_zone
from tollgate.streaming import queries
from tollgate.streaming.inbox import read_delivery_stream, replay_raw_lines
from tollgate.streaming.ingest import DAMAGED_LINES, RefineRawFiles
from tollgate.streaming.job import StreamJob


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail a job after its second batch is written but before Spark commits it, then restart."""
    crashes = []
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_catch_up = StreamJob.catch_up

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not crashes:
                crashes.append(batch_id)
                raise RuntimeError("broken on purpose")

        return original_foreach_batch(writer, process_then_crash)

    def catch_up_with_restart(job, stream):
        try:
            original_catch_up(job, stream)
        except StreamingQueryException as exc:
            assert "broken on purpose" in str(exc)
            original_catch_up(job, stream)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    yield
    assert crashes


def replay_out_of_order(job, deliveries):
    inbox = f"{job.root}/inbox"
    for batch_index in range(3):
        deliveries.filter(F.col("delivery_id") % 3 == batch_index).write.parquet(
            inbox, "append"
        )
        job.catch_up(read_delivery_stream(job.spark, inbox))


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_address_bursts,
        queries.stream_drop_redeliveries,
        queries.stream_gated_publish,
        queries.stream_hourly_issue_counts,
        queries.stream_open_close_match,
        queries.stream_status_changes,
        queries.stream_surge_alerts,
        queries.stream_upsert_current,
    ],
)
def test_out_of_order_stream_recovers_from_crash(
    spark, awkward_dir, crash_in_second_batch, monkeypatch, query
):
    monkeypatch.setattr(queries, "replay_deliveries", replay_out_of_order)
    monkeypatch.setattr("tollgate.sources.versioned.MAX_OPEN_MERGES", 2)
    assert_matches_sql(query(spark, awkward_dir), query.__name__, awkward_dir)


def test_raw_file_stream_recovers_from_crash(
    spark, awkward_dir, crash_in_second_batch, root
):
    replay_raw_lines(
        RefineRawFiles(spark, root), read_table(spark, awkward_dir, "raw_lines")
    )
    refined_df = scan_zone(spark, root, REFINED, REFINED_SCHEMA)
    assert_matches_sql(refined_df, "stream_refine_raw_files", awkward_dir)
    corrupt_df = scan_zone(spark, root, DAMAGED_LINES, "corrupt_text string")
    assert collect_rows(corrupt_df, "corrupt_text") == [
        (line,) for line in sorted(MALFORMED_JSON)
    ]
