"""Replaying a stored log on a cluster whose session has not chosen a number of partitions."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, at, create_df, report
from tollgate.feeds.incidents import DELIVERY_SCHEMA
from tollgate.streaming import queries
from tollgate.streaming.inbox import replay_deliveries
from tollgate.streaming.ingest import LandNewRecords
from tollgate.streaming.job import StreamJob

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
CORES = 2


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session, posing as a small cluster that has no setting for shuffle partitions."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", CORES)
    chosen = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    yield spark
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, chosen)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_drop_redeliveries,
        queries.stream_address_bursts,
        queries.stream_gated_publish,
        queries.stream_hourly_issue_counts,
        queries.stream_open_close_match,
        queries.stream_refine_raw_files,
        queries.stream_status_changes,
        queries.stream_surge_alerts,
        queries.stream_upsert_current,
    ],
)
def test_a_replay_gives_its_stated_result(cluster, awkward_dir, query):
    assert_matches_sql(query(cluster, awkward_dir), query.__name__, awkward_dir)
    assert cluster.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None


@pytest.mark.parametrize(
    ("rows", "chosen", "partitions"), [(1, None, CORES), (41, None, 5), (41, "3", 3)]
)
def test_the_state_is_sized_for_the_log_unless_the_session_has_chosen(
    cluster, root, monkeypatch, rows, chosen, partitions
):
    monkeypatch.setattr("tollgate.streaming.job.ROWS_PER_PARTITION", 10)
    if chosen:
        cluster.conf.set(SHUFFLE_PARTITIONS_KEY, chosen)
    arrival = {"received_at": at("2024-01-01")}
    log = [
        report(f"TR{number}", delivery_id=number) | arrival for number in range(rows)
    ]
    job = LandNewRecords(cluster, root)
    replay_deliveries(job, create_df(cluster, log, DELIVERY_SCHEMA), batches=1)

    assert (
        len(list(Path(root, "progress/new_records/state/0").glob("[0-9]*")))
        == partitions
    )
    assert cluster.conf.get(SHUFFLE_PARTITIONS_KEY, None) == chosen


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_gated_publish,
        queries.stream_hourly_issue_counts,
        queries.stream_open_close_match,
        queries.stream_status_changes,
        queries.stream_surge_alerts,
        queries.stream_upsert_current,
    ],
)
def test_a_replay_goes_on_after_another_has_ended(
    cluster, awkward_dir, root, monkeypatch, query
):
    catch_up = StreamJob.catch_up
    other_replay = ExitStack()

    def catch_up_and_end_the_other(job, stream):
        catch_up(job, stream)
        other_replay.close()

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_and_end_the_other)
    with other_replay:
        other_replay.enter_context(LandNewRecords(cluster, root).sized_for(1))
        assert_matches_sql(query(cluster, awkward_dir), query.__name__, awkward_dir)


def test_a_replay_keeps_its_own_size_beside_a_smaller_one(cluster, root, monkeypatch):
    monkeypatch.setattr("tollgate.streaming.job.ROWS_PER_PARTITION", 10)
    arrival = {"received_at": at("2024-01-01")}
    log = [report(f"TR{number}", delivery_id=number) | arrival for number in range(41)]
    job = LandNewRecords(cluster, root)
    smaller = LandNewRecords(cluster, f"{root}/smaller")
    with smaller.sized_for(1):
        replay_deliveries(job, create_df(cluster, log, DELIVERY_SCHEMA), batches=1)

    assert len(list(Path(root, "progress/new_records/state/0").glob("[0-9]*"))) == 5


def test_a_live_stream_does_not_take_the_size_of_a_starting_replay(
    cluster, root, monkeypatch
):
    replay = LandNewRecords(cluster, root)
    live = LandNewRecords(cluster, f"{root}/live")
    pool, started = ThreadPoolExecutor(), []

    def start_the_live_one_meanwhile(stream):
        started.append(pool.submit(live.start, stream))
        wait(started, timeout=2)
        return {}

    monkeypatch.setattr(live, "writers", lambda _: {})
    monkeypatch.setattr(replay, "writers", start_the_live_one_meanwhile)
    with pool, replay.sized_for(1):
        replay.start(cluster.range(0))
        with pytest.raises(ValueError, match="shuffle.partitions"):
            started[0].result()
