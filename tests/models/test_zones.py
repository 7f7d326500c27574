from statistics import median_low

import numpy as np
import pytest

from tests.support import at, make_incident, collect_rows, create_warehouse_df
from tollgate.functions.geo import has_position
from tollgate.models.queries import incident_zone_centres
from tollgate.models.zones import zone_centres
from tollgate.sources.datasets import read_table


def test_returns_centroids_of_twelve_compact_zones(spark, any_data_dir):
    incidents_df = read_table(spark, any_data_dir, "warehouse_incidents")
    positions = np.array(
        collect_rows(incidents_df.filter(has_position()), "latitude", "longitude")
    )
    positions = positions[
        (abs(positions - list(map(median_low, positions.T))) <= 1).all(axis=1)
    ]

    zones = np.array(collect_rows(incident_zone_centres(spark, any_data_dir)))
    centroids = zones[:, 1:3]
    squared_distances = ((positions[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)

    assert zones[:, 0].tolist() == list(range(1, 13))
    assert centroids.tolist() == sorted(centroids.tolist())
    assert zones[:, 3].tolist() == np.bincount(labels).tolist()
    for label, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(positions[labels == label].mean(axis=0) - centroid) <= 0.001
        )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((positions - positions.mean(axis=0)) ** 2).sum() / 5
    )


@pytest.mark.parametrize(
    "latitudes",
    [[], [43.25], [43.25, 43.2500001, 43.9]],
    ids=["none", "one", "nearly equal"],
)
def test_small_input_gets_one_zone_per_distinct_position(spark, latitudes):
    rows = [
        make_incident("a", at("2023-01-01"), latitude=lat)
        for lat in [0.0, *latitudes] * 2
    ]
    expected = [
        (zone_id, lat, -105.5, 2) for zone_id, lat in enumerate(latitudes, start=1)
    ]
    assert collect_rows(zone_centres(create_warehouse_df(spark, rows))) == expected
