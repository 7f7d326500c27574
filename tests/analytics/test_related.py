"""Data skew tests with far too many reports at one intersection to compare pairwise."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_rows
from tollgate.analytics import queries
from tollgate.analytics.related import link_duplicate_reports, nearby_followups
from tollgate.feeds.incidents import ID, PUBLISHED, STATUS_TIME

REPORTS, PER_SECOND = 60_000, 100


@pytest.fixture
def pile_up(spark):
    return spark.range(REPORTS).selectExpr(
        f"lpad(id, 5, '0') AS {ID}",
        f"timestamp_seconds(1700000000 + id div {PER_SECOND}) AS {PUBLISHED}",
        "43.4D + id % 10 * 0.00001 AS latitude",
        "-105.6D + id % 100 * 0.000001 AS longitude",
    )


@pytest.mark.parametrize("moved_ids", ["5000", ""], ids=["a few moved", "all moved"])
def test_followups_are_counted_once_even_with_two_positions(pile_up, moved_ids):
    moved_df = pile_up.filter(F.col(ID).endswith(moved_ids)).withColumn(
        "latitude", F.lit(43.4002)
    )
    assert collect_rows(nearby_followups(pile_up.union(moved_df))) == [
        (f"{index:05}", REPORTS - (index // PER_SECOND + 1) * PER_SECOND, 1, 0.0)
        for index in range(REPORTS - PER_SECOND)
    ]


@pytest.mark.parametrize("max_tiled_points", [512, 3])
def test_followups_with_multiple_positions_match_brute_force(
    spark, root, many_tasks, monkeypatch, max_tiled_points
):
    monkeypatch.setattr("tollgate.analytics.related.MAX_TILED_POINTS", max_tiled_points)
    monkeypatch.setattr("tollgate.operators.proximity.TILE_ROWS", 150)
    spark.range(1_200).selectExpr(
        f"string(pmod(hash(id), 400)) AS {ID}",
        f"timestamp_seconds(1700000000 + pmod(hash(id, 1), 20) * 300) AS {PUBLISHED}",
        f"current_timestamp() AS {STATUS_TIME}",
        "43.4D + pmod(hash(id, 2), 2) + pmod(hash(id, 3), 9) * 0.0011 AS latitude",
        "-105.6D + pmod(hash(id, 4), 9) * 0.0013 AS longitude",
    ).write.parquet(f"{root}/warehouse_incidents.parquet")
    assert_matches_sql(queries.nearby_followups(spark, root), "nearby_followups", root)


def test_all_reports_are_linked_into_one_event(pile_up):
    events_df = (
        link_duplicate_reports(pile_up).groupBy("event_report_id", "event_size").count()
    )
    assert collect_rows(events_df) == [("00000", REPORTS, REPORTS)]
