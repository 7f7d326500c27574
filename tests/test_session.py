from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import collect_rows
from tollgate import session
from tollgate.operators.ordered import running_total
from tollgate.sources.zones import land_raw, scan_raw_json


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in session.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)


def test_scratch_space_removes_only_its_own_tables(spark):
    existing_df = session.materialize(spark.range(3))
    with session.scratch_space(spark):
        outer_dir = session.work_folder(spark, "stage")
        spark.range(3).write.parquet(outer_dir)
        with session.scratch_space(spark):
            inner_dir = session.work_folder(spark, "stage")
        assert Path(outer_dir).exists() and not Path(inner_dir).parent.exists()
    assert not Path(outer_dir).parent.exists()
    assert existing_df.count() == 3


def test_task_retries_do_not_drop_or_duplicate_rows(spark, root, many_tasks):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("broken on purpose")

    flaky_df = spark.range(500, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert land_raw(flaky_df, root, "20240101") == 500
    assert collect_rows(
        scan_raw_json(spark, root, "20240101", "id long")
    ) == collect_rows(spark.range(500))
    totals_df = running_total(flaky_df, [], ["id"], "id")
    assert collect_rows(totals_df, "id", "total_before") == [
        (n, sum(range(n))) for n in range(500)
    ]
