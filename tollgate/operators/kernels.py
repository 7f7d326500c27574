"""NumPy kernels for bounded batches. The module is pickled by value to ship it to executors."""

import sys
from collections import deque
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LEAF_POINTS = 64


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node 0, 1, ... with the smallest node ID in its connected component."""
    parent = np.arange(num_nodes)
    while True:
        roots = parent[edges]
        if (roots[0] == roots[1]).all():
            return parent
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def range_search(
    probes: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    radius: float,
    delays: tuple[int, int],
    owners: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the total weight, minimum delay and minimum distance of each probe's in-range points.

    Rows are (x, y, z, t). Points are split recursively by position, as in a k-d tree. A bounding
    box fully within the radius is counted with two binary searches on its timestamps, and is only
    split further while it could still contain the nearest point. If `owners` is given as (probe
    owners, point owners), both minima exclude points with the same owner as the probe, and the
    returned weight is not meaningful.
    """
    totals = np.zeros(len(probes), dtype=np.int64)
    min_delay, min_dist = np.full((2, len(probes)), np.inf)
    probes = np.ascontiguousarray(probes.T)
    points = np.ascontiguousarray(points.T)
    queue = deque(
        [(points[3].argsort(), np.arange(len(totals)), np.zeros(len(totals), bool))]
    )
    while queue and len(weights):
        point_idx, probe_idx, counted = queue.popleft()
        *point_xyz, point_times = points.take(point_idx, axis=1)
        *probe_xyz, probe_times = probes.take(probe_idx, axis=1)
        low, high = np.min(point_xyz, axis=1), np.max(point_xyz, axis=1)
        near = _euclidean_norm(
            a - a.clip(lo, hi) for a, lo, hi in zip(probe_xyz, low, high, strict=True)
        )
        far = _euclidean_norm(
            np.maximum(a - lo, hi - a)
            for a, lo, hi in zip(probe_xyz, low, high, strict=True)
        )

        inside = np.flatnonzero(far <= radius)
        start = point_times.searchsorted(probe_times[inside] + delays[0], "left")
        end = point_times.searchsorted(probe_times[inside] + delays[1], "right")
        if owners:
            start = _skip_same_owner(
                owners[1][point_idx], start, owners[0][probe_idx[inside]]
            )
        near[inside[start >= end]] = np.inf
        matched, start, end = inside[start < end], start[start < end], end[start < end]
        cumsum = np.concatenate([[0], weights[point_idx].cumsum()])
        totals[probe_idx[matched]] += np.where(
            counted[matched], 0, cumsum[end] - cumsum[start]
        )
        np.minimum.at(
            min_delay, probe_idx[matched], point_times[start] - probe_times[matched]
        )
        np.minimum.at(min_dist, probe_idx[matched], far[matched])

        active = (near <= radius) & ((far > radius) | (near < min_dist[probe_idx]))
        probe_idx, counted = probe_idx[active], far[active] <= radius
        if not len(probe_idx):
            continue
        if len(point_idx) > MAX_LEAF_POINTS:
            axis = (high - low).argmax()
            is_upper = point_xyz[axis] - low[axis] > high[axis] - point_xyz[axis]
            queue.extend(
                (point_idx[half], probe_idx, counted) for half in (is_upper, ~is_upper)
            )
            continue

        pair_dists = _euclidean_norm(
            b[:, None] - a[active] for b, a in zip(point_xyz, probe_xyz, strict=True)
        )
        pair_delays = point_times[:, None] - probe_times[active]
        hits = (
            (pair_dists <= radius)
            & (delays[0] <= pair_delays)
            & (pair_delays <= delays[1])
        )
        if owners:
            hits &= owners[1][point_idx, None] != owners[0][probe_idx]
        totals[probe_idx] += np.where(counted, 0, weights[point_idx] @ hits)
        np.minimum.at(
            min_delay, probe_idx, np.where(hits, pair_delays, np.inf).min(axis=0)
        )
        np.minimum.at(
            min_dist, probe_idx, np.where(hits, pair_dists, np.inf).min(axis=0)
        )
    return totals, min_delay, min_dist


def _skip_same_owner(
    owners: np.ndarray, start: np.ndarray, excluded: np.ndarray
) -> np.ndarray:
    """Advance each index in `start` past any run of points belonging to its `excluded` owner."""
    changes = np.append(np.flatnonzero(owners[1:] != owners[:-1]) + 1, len(owners))
    next_change = changes.take(changes.searchsorted(start, "right"), mode="clip")
    return np.where(owners.take(start, mode="clip") == excluded, next_change, start)


def count_neighbour_owners(
    probes: np.ndarray,
    points: np.ndarray,
    owners: tuple[np.ndarray, np.ndarray],
    radius: float,
    delays: tuple[int, int],
) -> np.ndarray:
    """For each owner 0, 1, ..., count the other owners with a point in range of any of its probes.

    The tree recursively splits owners rather than points, so each owner is in exactly one branch.
    A branch has three bounding boxes, covering its owners' first, last and interior points. Every
    owner has a point in each box, so if any box is fully in range the whole branch can be counted.
    """
    order = np.lexsort([*points.T, owners[1]])
    points = points[order]
    owner_ids, starts, sizes = np.unique(
        owners[1][order], return_index=True, return_counts=True
    )
    lasts = starts + sizes - 1
    interior = points.copy()
    interior[starts] = interior[lasts] = points[(starts + lasts) // 2]
    low, high = (
        np.stack(
            [points[starts], points[lasts], ufunc.reduceat(interior, starts)], axis=1
        )
        for ufunc in (np.minimum, np.maximum)
    )
    scale = np.array([radius, radius, radius, delays[1] - delays[0] + 1])
    counts = np.zeros(owners[0].max() + 1, dtype=np.int64)

    stack = [(np.arange(len(owner_ids)), owners[0].argsort())]
    while stack:
        owner_idx, probe_idx = stack.pop()
        box_min = low[owner_idx].min(axis=0)
        box_max = high[owner_idx].max(axis=0)
        contained, overlaps = _boxes_in_range(
            probes[probe_idx], box_min, box_max, radius, delays
        )
        resolved = np.unique(owners[0][probe_idx[contained.any(axis=0)]])
        counts[resolved] += len(owner_idx) - np.isin(resolved, owner_ids[owner_idx])
        probe_idx = probe_idx[
            overlaps.any(axis=0) & ~np.isin(owners[0][probe_idx], resolved)
        ]
        if not len(probe_idx):
            continue
        if len(owner_idx) > 1 and sizes[owner_idx].sum() > MAX_LEAF_POINTS:
            box, axis = np.unravel_index(
                ((box_max - box_min) / scale).argmax(), box_min.shape
            )
            halves = np.array_split(owner_idx[low[owner_idx, box, axis].argsort()], 2)
            stack.extend((half, probe_idx) for half in halves)
            continue

        leaf_points = np.concatenate(
            [points[starts[i] : lasts[i] + 1] for i in owner_idx]
        )
        chunks = np.split(
            leaf_points, range(MAX_LEAF_POINTS, len(leaf_points), MAX_LEAF_POINTS)
        )
        hits = np.vstack(
            [
                _points_in_range(probes[probe_idx], chunk, radius, delays)
                for chunk in chunks
            ]
        )
        probe_owners, probe_starts = np.unique(owners[0][probe_idx], return_index=True)
        hits = np.logical_or.reduceat(
            hits, sizes[owner_idx].cumsum() - sizes[owner_idx]
        )
        hits = np.logical_or.reduceat(hits, probe_starts, axis=1)
        counts[probe_owners] += (
            hits & (owner_ids[owner_idx, None] != probe_owners)
        ).sum(axis=0)
    return counts


def _boxes_in_range(
    probes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    radius: float,
    delays: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each box is fully in each probe's range, and if it overlaps it."""
    probe_coords = np.ascontiguousarray(probes.T)[:, None]
    to_low = low.T[:, :, None] - probe_coords
    to_high = high.T[:, :, None] - probe_coords
    near = _euclidean_norm(np.maximum(to_low[:3], -to_high[:3]).clip(min=0))
    far = _euclidean_norm(np.maximum(-to_low[:3], to_high[:3]))
    contained = (far <= radius) & (delays[0] <= to_low[3]) & (to_high[3] <= delays[1])
    return contained, (near <= radius) & (delays[0] <= to_high[3]) & (
        to_low[3] <= delays[1]
    )


def _points_in_range(
    probes: np.ndarray, points: np.ndarray, radius: float, delays: tuple[int, int]
) -> np.ndarray:
    *offsets, delay = points.T[:, :, None] - np.ascontiguousarray(probes.T)[:, None]
    return (
        (_euclidean_norm(offsets) <= radius)
        & (delays[0] <= delay)
        & (delay <= delays[1])
    )


def _euclidean_norm(components: Iterable[np.ndarray]) -> np.ndarray:
    return np.sqrt(sum(component * component for component in components))


def find_spanning_edges(
    points: np.ndarray, groups: np.ndarray, radius: float, seconds: int
) -> np.ndarray:
    """Return the edges of a spanning forest over groups with points in range of each other.

    Each group is expanded once, and is only compared against groups that are still unvisited.
    """
    margin = np.array([radius, radius, radius, seconds]) * 1.000001
    edges, frontier = [], []
    unvisited_points = points
    unvisited_groups = groups
    while len(unvisited_groups):
        if frontier:
            group = frontier.pop()
            group_points = points[groups == group]
            low = group_points.min(axis=0) - margin
            high = group_points.max(axis=0) + margin
            in_box = ((low <= unvisited_points) & (unvisited_points <= high)).all(
                axis=1
            )
            if not in_box.any():
                continue
            ones = np.ones(len(group_points), dtype=np.int64)
            hits, _, _ = range_search(
                unvisited_points[in_box],
                group_points,
                ones,
                radius,
                (-seconds, seconds),
            )
            reached = np.unique(unvisited_groups[in_box][hits > 0])
            edges.extend((group, neighbour) for neighbour in reached)
        else:
            reached = unvisited_groups[:1]
        if len(reached):
            frontier.extend(reached)
            mask = ~np.isin(unvisited_groups, reached)
            unvisited_points = unvisited_points[mask]
            unvisited_groups = unvisited_groups[mask]
    return np.array(edges, dtype=np.int64).reshape(-1, 2).T
