import math
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.support import reference_components, create_df, collect_rows
from tollgate.functions.geo import EARTH_RADIUS_METRES, cartesian
from tollgate.operators import proximity
from tollgate.operators.kernels import count_neighbour_owners, range_search

METRES, DELAYS = 500, (1, 600)


def haversine(point1, point2):
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)
    return 2 * EARTH_RADIUS_METRES * math.asin(half_chord)


@pytest.fixture(scope="module")
def sightings():
    """Generate points at a dense hotspot, across the antimeridian and around the North Pole."""
    rng = Random(4)

    def sample_position():
        lat_offset = rng.uniform(-0.005, 0.005)
        lon_offset = rng.uniform(-0.005, 0.005)
        near_antimeridian = (
            lat_offset + 10,
            math.copysign(180, lon_offset) - lon_offset,
        )
        near_pole = (90 - abs(lat_offset), rng.uniform(-180, 180))
        return rng.choice(
            [
                (43.4, -105.6),
                (lat_offset + 43.4, lon_offset - 105.6),
                near_antimeridian,
                near_pole,
            ]
        )

    return [
        (
            i,
            rng.choice([None, None, "a"]),
            1 + i % 3,
            *sample_position(),
            100 * rng.randrange(20),
        )
        for i in range(500)
    ]


@pytest.fixture(params=["joins", "tiles"])
def points(request, spark, many_tasks, sightings, monkeypatch):
    if request.param == "tiles":
        monkeypatch.setattr(proximity, "CROWDED_POINTS", 20)
        monkeypatch.setattr(proximity, "TILE_ROWS", 70)
    schema = "probe long, group string, weight long, latitude double, longitude double, t long"
    return create_df(spark, sightings, schema).select("*", *cartesian())


def test_range_aggregates_match_brute_force(sightings, points):
    matches = defaultdict(list)
    for probe, _, _, *position, time in sightings:
        for _, group, weight, *other_position, other_time in sightings:
            metres = haversine(position, other_position)
            delay = other_time - time
            if metres <= METRES and DELAYS[0] <= delay <= DELAYS[1]:
                matches[probe, group].append((weight, delay, metres))

    actual = collect_rows(
        proximity.aggregate_points_in_range(
            points, points, proximity.SearchRange(METRES, *DELAYS)
        )
    )
    assert len(actual) == len(matches)
    for probe, group, *aggregates in actual:
        weights, delays, distances = zip(*matches[probe, group])
        assert aggregates == pytest.approx(
            [sum(weights), min(delays), min(distances)], abs=1e-6
        )


def test_link_nearby_groups_components_match_brute_force(sightings, points):
    nearby_pairs = [
        (left[0], right[0])
        for left, right in combinations(sightings, 2)
        if abs(left[5] - right[5]) <= 200 and haversine(left[3:5], right[3:5]) <= 150
    ]
    edges_df = proximity.link_nearby_groups(
        points.withColumn("group", points["probe"]), 150, 200
    )
    assert reference_components(collect_rows(edges_df)) == reference_components(
        nearby_pairs
    )


@pytest.mark.parametrize("spread", [0, 3, 40])
def test_range_search_matches_distance_matrix(spread):
    rng = np.random.default_rng(spread)
    points = np.column_stack(
        [rng.normal(0, spread, (900, 3)), rng.integers(0, 50, 900)]
    )
    probes = points[:300] + [0.5, 0, 0, 0]
    weights = rng.integers(1, 4, 900)

    distances = np.linalg.norm(probes[:, None, :3] - points[:, :3], axis=2)
    delays = points[:, 3] - probes[:, None, 3]
    match_mask = (distances <= 10) & (delays >= 1) & (delays <= 20)
    total_weight, min_delay, min_distance = range_search(
        probes, points, weights, 10, (1, 20)
    )

    assert (total_weight == match_mask @ weights).all()
    assert (min_delay == delays.min(axis=1, where=match_mask, initial=np.inf)).all()
    assert np.allclose(
        min_distance, distances.min(axis=1, where=match_mask, initial=np.inf)
    )


@pytest.mark.parametrize("spread", [0, 3, 40])
def test_search_by_owner_matches_distance_matrix(spread):
    rng = np.random.default_rng(spread)
    points = np.column_stack(
        [rng.normal(0, spread, (900, 3)), rng.integers(0, 50, 900)]
    )
    owners = np.maximum(rng.integers(-40, 300, 900), 0)

    distances = np.linalg.norm(points[:, None, :3] - points[:, :3], axis=2)
    delays = points[:, 3] - points[:, None, 3]
    match_mask = (
        (distances <= 10) & (delays >= 1) & (delays <= 20) & (owners[:, None] != owners)
    )
    counts = count_neighbour_owners(points, points, (owners, owners), 10, (1, 20))
    _, min_delay, min_distance = range_search(
        points, points, owners, 10, (1, 20), (owners, owners)
    )

    assert all(
        counts[owner] == len(set(owners[match_mask[owners == owner].any(axis=0)]))
        for owner in owners
    )
    assert (min_delay == delays.min(axis=1, where=match_mask, initial=np.inf)).all()
    assert np.allclose(
        min_distance, distances.min(axis=1, where=match_mask, initial=np.inf)
    )
