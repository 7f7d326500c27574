"""Spatiotemporal range joins that avoid comparing all pairs.

Space and time are divided into grid cells, and each probe (query point) is replicated to the cells
that its search range overlaps. Sparse cells use a join and a pairwise filter. Hot cells are split
into tiles of bounded size and searched with a tree, which handles whole clusters at once. Both
paths are exact.

A point is the `x`, `y` and `z` of `cartesian`, and `t` in seconds. All inputs are read several
times, so pass materialized DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tollgate.functions.geo import arc_metres, chord_metres
from tollgate.operators.kernels import (
    count_neighbour_owners,
    range_search,
    find_spanning_edges,
)
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize

POINT = ["x", "y", "z", "t"]

# A cell with more points than this is treated as hot.
CROWDED_POINTS = 512
# Target maximum rows per tile, applied separately to probes and to points.
TILE_ROWS = 200_000

# Cell sizes as multiples of the search range. With these, a probe overlaps five cells on average.
_CELL_RADII, _CELL_SPANS = 4, 2


@dataclass(frozen=True)
class SearchRange:
    """A surface distance up to `metres` and a delay of `earliest` to `latest` seconds inclusive."""

    metres: float
    earliest: int
    latest: int

    @property
    def radius(self) -> float:
        """The straight-line (chord) distance equivalent to `metres`."""
        return chord_metres(self.metres)


def aggregate_points_in_range(
    probes: DataFrame, points: DataFrame, bounds: SearchRange
) -> DataFrame:
    """Aggregate the points within each probe's search range, by probe and group.

    Args:
        probes: Points with a `probe` label. Rows with the same label are aggregated together.
        points: Points with a nullable `group` label and a positive `weight`.

    Returns:
        `probe`, `group`, the total `weight`, and the minimum `delay` and `metres`.
    """
    radius = bounds.radius
    delays = (bounds.earliest, bounds.latest)

    def search_tile(tile: pa.Table) -> pa.Table:
        probe_rows = tile.filter(tile["weight"].is_null())
        point_rows = tile.filter(tile["weight"].is_valid())
        probe_coords, point_coords = (
            np.column_stack([side[axis] for axis in POINT])
            for side in (probe_rows, point_rows)
        )
        weight, delay, chord = range_search(
            probe_coords, point_coords, point_rows["weight"].to_numpy(), radius, delays
        )
        hit = weight > 0
        stats = {
            "weight": weight[hit],
            "delay": delay[hit].astype(np.int64),
            "chord": chord[hit],
        }
        return pa.table(
            {name: probe_rows[name].filter(hit) for name in ("probe", "group")} | stats
        )

    probes = probes.select("probe", *POINT)
    points = points.select("group", "weight", *POINT)
    pairs, tiles = _proximity_join(probes, points, bounds, crowd_keys=["cell", "group"])
    matches = pairs.select(
        "probe", "group", F.col("weight").cast("bigint"), "delay", "chord"
    )
    if tiles:
        matches = matches.union(tiles.applyInArrow(search_tile, matches.schema))
    return matches.groupBy("probe", "group").agg(
        F.sum("weight").alias("weight"),
        F.min("delay").alias("delay"),
        arc_metres(F.min("chord")).alias("metres"),
    )


def count_owners_in_range(
    probes: DataFrame, points: DataFrame, bounds: SearchRange
) -> DataFrame:
    """For each probe `owner`, count the other owners with a point in range of any of its probes.

    Assumes a bounded number of points per owner. All of an owner's points go to one hash bucket
    (`bundle`), chosen by their densest cell, and all of an owner's probes that overlap a bucket go
    to the same tile. Each (probe owner, point owner) pair therefore occurs in at most one tile, so
    per-tile counts can be summed without enumerating pairs.

    Returns:
        `owner`, the count of `others`, and the minimum `delay` and `metres` to any of their points.
    """
    radius = bounds.radius
    delays = (bounds.earliest, bounds.latest)

    def search_tile(tile: pa.Table) -> pa.Table:
        encoded = tile["owner"].combine_chunks().dictionary_encode()
        is_probe = tile["asks"].to_numpy()
        codes = encoded.indices.to_numpy()
        coords = np.column_stack([tile[axis] for axis in POINT])
        probe_coords = coords[is_probe]
        point_coords = coords[~is_probe]
        owners = (codes[is_probe], codes[~is_probe])
        counts = count_neighbour_owners(
            probe_coords, point_coords, owners, radius, delays
        )[owners[0]]
        _, delay, chord = range_search(
            probe_coords, point_coords, np.ones_like(owners[1]), radius, delays, owners
        )
        stats = {"others": counts, "delay": delay, "chord": chord}
        matches = pa.table({"owner": tile["owner"].filter(is_probe)} | stats).filter(
            counts > 0
        )
        per_owner = matches.group_by("owner").aggregate(
            [(name, "min") for name in stats]
        )
        return per_owner.rename_columns(["owner", *stats])

    schema = f"owner {dict(probes.dtypes)['owner']}, others bigint, delay double, chord double"
    matches = _tile_by_owner(probes, points, bounds).applyInArrow(search_tile, schema)
    return matches.groupBy("owner").agg(
        F.sum("others").alias("others"),
        F.min("delay").cast("bigint").alias("delay"),
        arc_metres(F.min("chord")).alias("metres"),
    )


def link_nearby_groups(points: DataFrame, metres: float, seconds: int) -> DataFrame:
    """Return edges connecting all `group`s with points within `metres` and `seconds` of each other.

    Transitively connected groups may have no direct edge, and the result may contain duplicates.
    """
    bounds = SearchRange(metres, 0, seconds)
    radius = bounds.radius

    def search_tile(tile: pa.Table) -> pa.Table:
        groups = (
            tile["probe"].fill_null(tile["group"]).combine_chunks().dictionary_encode()
        )
        coords = np.column_stack([tile[axis] for axis in POINT])
        endpoints = find_spanning_edges(
            coords, groups.indices.to_numpy(), radius, seconds
        )
        return pa.table(
            [groups.dictionary.take(codes) for codes in endpoints], ["probe", "group"]
        )

    points = points.select("group", *POINT)
    pairs, tiles = _proximity_join(
        points.withColumnRenamed("group", "probe"), points, bounds, ["cell"]
    )
    edges = pairs.select("probe", "group").filter(F.col("probe") != F.col("group"))
    return (
        edges.union(tiles.applyInArrow(search_tile, edges.schema)) if tiles else edges
    )


def _proximity_join(
    probes: DataFrame, points: DataFrame, bounds: SearchRange, crowd_keys: Sequence[str]
) -> tuple[DataFrame, GroupedData | None]:
    """Return the in-range pairs from sparse cells, and the tiles for hot cells if there are any."""
    probe_cells, points = _assign_grid_cells(probes, points, bounds)
    sizes = points.groupBy(*crowd_keys).agg(F.count("*").alias("size"))
    hot_cells = materialize(sizes.filter(F.col("size") > CROWDED_POINTS))
    if hot_cells.isEmpty():
        return _join_and_filter_pairs(probe_cells, points, bounds), None
    sparse_points = join_lookup(points, hot_cells, crowd_keys, "anti")
    return _join_and_filter_pairs(probe_cells, sparse_points, bounds), _tile_hot_cells(
        probe_cells, points, hot_cells, crowd_keys
    )


def _assign_grid_cells(
    probes: DataFrame, points: DataFrame, bounds: SearchRange
) -> tuple[DataFrame, DataFrame]:
    """Explode each probe to every `cell` its range overlaps, and assign each point to its cell."""
    cell_sizes = dict.fromkeys("xyz", _CELL_RADII * bounds.radius)
    cell_sizes["t"] = _CELL_SPANS * (bounds.latest - bounds.earliest + 1)
    # Pad the radius so that rounding errors cannot drop a cell on the edge of the search range.
    offsets = dict.fromkeys(
        "xyz", (-bounds.radius * 1.000001, bounds.radius * 1.000001)
    )
    offsets["t"] = (bounds.earliest, bounds.latest)

    def cell_index(axis: str, offset: float = 0) -> Column:
        return F.floor((F.col(axis) + offset) / cell_sizes[axis])

    probe_cells = probes
    for axis, (start, end) in offsets.items():
        indices = F.explode(F.sequence(cell_index(axis, start), cell_index(axis, end)))
        probe_cells = probe_cells.withColumn(f"cell_{axis}", indices)
    return (
        probe_cells.select(
            *probes.columns, F.xxhash64(*[f"cell_{a}" for a in POINT]).alias("cell")
        ),
        points.withColumn("cell", F.xxhash64(*map(cell_index, POINT))),
    )


def _join_and_filter_pairs(
    probe_cells: DataFrame, points: DataFrame, bounds: SearchRange
) -> DataFrame:
    candidates = points.withColumnsRenamed({axis: f"other_{axis}" for axis in POINT})
    dx, dy, dz, delay = (F.col(f"other_{axis}") - F.col(axis) for axis in POINT)
    chord = F.sqrt(dx * dx + dy * dy + dz * dz)
    return (
        join_lookup(probe_cells, candidates, ["cell"])
        .filter(
            delay.between(bounds.earliest, bounds.latest) & (chord <= bounds.radius)
        )
        .withColumns({"delay": delay, "chord": chord})
    )


def _tile_hot_cells(
    probe_cells: DataFrame,
    points: DataFrame,
    hot_cells: DataFrame,
    crowd_keys: Sequence[str],
) -> GroupedData:
    """Hash-partition each hot cell's probes and points, with one tile per pair of partitions."""
    probe_counts = (
        join_lookup(probe_cells.select("cell"), hot_cells, ["cell"], "semi")
        .groupBy("cell")
        .count()
    )
    part_counts = materialize(
        hot_cells.join(probe_counts, "cell").select(
            *crowd_keys,
            F.ceil(F.col("count") / TILE_ROWS).alias("probe_parts"),
            F.ceil(F.col("size") / TILE_ROWS).alias("point_parts"),
        )
    )

    def assign_tiles(
        df: DataFrame, keys: Sequence[str], side: str, other_side: str
    ) -> DataFrame:
        other_parts = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1))
        return (
            join_lookup(df, part_counts, keys)
            .withColumn(
                f"{side}_part", F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_parts"))
            )
            .withColumn(f"{other_side}_part", other_parts)
            .drop("probe_parts", "point_parts")
        )

    return (
        assign_tiles(probe_cells, ["cell"], "probe", "point")
        .unionByName(
            assign_tiles(points, crowd_keys, "point", "probe"), allowMissingColumns=True
        )
        .groupBy(*crowd_keys, "probe_part", "point_part")
    )


def _tile_by_owner(
    probes: DataFrame, points: DataFrame, bounds: SearchRange
) -> GroupedData:
    """Bucket points by owner, and build one tile per partition of each bucket's probes."""
    probe_cells, points = _assign_grid_cells(
        probes.select("owner", *POINT), points.select("owner", *POINT), bounds
    )
    sizes = points.groupBy("cell").agg(F.count("*").alias("size"))
    matched_cells = materialize(
        sizes.join(probe_cells.select("cell").distinct(), "cell")
    )
    points = join_lookup(points, matched_cells, ["cell"])

    # Sparse cells share a bucket, while a hot cell is salted across several.
    num_points = matched_cells.agg(F.sum("size")).first()[0] or 0
    num_buckets = (
        2 * num_points // TILE_ROWS
        + probes.sparkSession.sparkContext.defaultParallelism
    )
    densest_cell = F.max(F.struct("size", "cell")).over(Window.partitionBy("owner"))
    salt = F.pmod(F.xxhash64("owner"), F.ceil(F.col("home.size") / TILE_ROWS))
    bucket = F.pmod(F.xxhash64("home.cell", salt), F.lit(num_buckets)).alias("bundle")
    points = materialize(
        points.withColumn("home", densest_cell).select(bucket, "cell", "owner", *POINT)
    )

    cell_buckets = points.select("cell", "bundle").distinct()
    bucket_probes = materialize(
        join_lookup(probe_cells, cell_buckets, ["cell"]).drop("cell").distinct()
    )
    part_counts = bucket_probes.groupBy("bundle").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("parts")
    )
    probe_cols = {"asks": F.lit(True), "part": F.pmod(F.xxhash64("owner"), "parts")}
    point_cols = {
        "asks": F.lit(False),
        "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
    }
    return (
        join_lookup(bucket_probes, part_counts, ["bundle"])
        .withColumns(probe_cols)
        .unionByName(
            join_lookup(points.drop("cell"), part_counts, ["bundle"]).withColumns(
                point_cols
            )
        )
        .groupBy("bundle", "part")
    )
