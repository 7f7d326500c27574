"""Spatiotemporal matching of incidents. Timestamps are truncated to whole seconds."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ID, PUBLISHED
from tollgate.functions.geo import cartesian, chord_metres, has_position
from tollgate.functions.periods import floor_div
from tollgate.operators.components import connected_components
from tollgate.operators.proximity import (
    POINT,
    SearchRange,
    link_nearby_groups,
    count_owners_in_range,
    aggregate_points_in_range,
)
from tollgate.operators.skew import join_lookup, with_group_aggregates
from tollgate.session import materialize

# Ids with more distinct points than this ("long" ids) are not colocated in a single tile.
MAX_TILED_POINTS = 512


def nearby_followups(
    incidents: DataFrame, metres: float = 500, seconds: int = 1_800
) -> DataFrame:
    """For each report, count other reports published within `metres` and up to `seconds` later.

    Each follow-up id counts once, regardless of how many point pairs match. Most ids have a single
    position and timestamp, so they are pre-aggregated into a weight per point. Multi-point
    ("moved") ids are counted in tiles that contain all their points. Only ids exceeding
    `MAX_TILED_POINTS` are tracked individually.
    """
    search_range = SearchRange(metres, 1, seconds)
    points = _spatiotemporal_points(incidents).withColumnRenamed(ID, "probe")
    has_moved = F.struct(*map(F.min, POINT)) != F.struct(*map(F.max, POINT))
    min_coords = [F.min(axis).alias(axis) for axis in POINT]
    ids = materialize(
        points.groupBy("probe").agg(*min_coords, has_moved.alias("has_moved"))
    )
    fixed_points = ids.filter(~F.col("has_moved")).drop("has_moved")
    moved_ids = ids.filter("has_moved")

    weighted_points = materialize(
        fixed_points.groupBy(*POINT).agg(F.count("*").alias("weight"))
    )
    matches = aggregate_points_in_range(
        fixed_points, weighted_points.withColumn("group", F.lit(0)), search_range
    ).drop("group")
    if not moved_ids.isEmpty():
        moved_points = join_lookup(
            points, materialize(moved_ids), ["probe"], "semi"
        ).distinct()
        matches = matches.union(
            _count_moved_matches(materialize(moved_points), fixed_points, search_range)
        )

    return matches.groupBy(F.col("probe").alias(ID)).agg(
        F.sum("weight").alias("followups"),
        F.min("delay").alias("first_gap_seconds"),
        F.min("metres").alias("nearest_metres"),
    )


def link_duplicate_reports(
    incidents: DataFrame, metres: float = 200, seconds: int = 600
) -> DataFrame:
    """Cluster nearby reports into events (connected components), labelled by their minimum id.

    Points are bucketed into grid cells small enough that all points in a cell match. Each id is
    linked to its cell's minimum id, so the proximity search only needs edges between cells.
    """
    cell_size = chord_metres(metres) / math.sqrt(3) * 0.999999
    cell_cols = {f"box_{axis}": F.floor(F.col(axis) / cell_size) for axis in "xyz"}
    cell_cols["box_t"] = floor_div(F.col("t"), seconds + 1)
    points = _spatiotemporal_points(incidents).withColumns(cell_cols)
    cells = points.groupBy(*cell_cols).agg(
        F.min(ID).alias("least"), F.count("*").alias("rows")
    )
    shared_cells = materialize(cells.filter(F.col("rows") > 1))
    group_id = F.coalesce("least", ID).alias("group")
    members = materialize(
        join_lookup(points, shared_cells, cell_cols, "left").select(
            ID, group_id, *POINT
        )
    )

    group_points = materialize(members.drop(ID).distinct())
    edges = members.select(ID, "group").union(
        link_nearby_groups(group_points, metres, seconds)
    )
    events = with_group_aggregates(
        connected_components(edges).withColumnRenamed("node", ID),
        ["component"],
        F.min(ID).alias("event_report_id"),
        F.count("*").alias("event_size"),
    )
    return (
        incidents.select(ID)
        .distinct()
        .join(events, ID, "left")
        .select(
            ID,
            F.coalesce("event_report_id", ID).alias("event_report_id"),
            F.coalesce("event_size", F.lit(1)).alias("event_size"),
        )
    )


def _spatiotemporal_points(incidents: DataFrame) -> DataFrame:
    geolocated = incidents.filter(has_position())
    return geolocated.select(ID, *cartesian(), F.unix_seconds(PUBLISHED).alias("t"))


def _count_moved_matches(
    moved_points: DataFrame, fixed_points: DataFrame, search_range: SearchRange
) -> DataFrame:
    """Count follow-up matches where at least one of the two ids has multiple points."""
    long_ids = materialize(
        moved_points.groupBy("probe").count().filter(F.col("count") > MAX_TILED_POINTS)
    )
    has_long_ids = not long_ids.isEmpty()
    short_id_points = (
        materialize(join_lookup(moved_points, long_ids, ["probe"], "anti"))
        if has_long_ids
        else moved_points
    )
    tiled_points = fixed_points.unionByName(short_id_points)

    def count_followups(probes: DataFrame, points: DataFrame) -> DataFrame:
        join_sides = (df.withColumnRenamed("probe", "owner") for df in (probes, points))
        return count_owners_in_range(*join_sides, search_range)

    matches = count_followups(tiled_points, short_id_points).union(
        count_followups(short_id_points, fixed_points)
    )
    if not has_long_ids:
        return matches
    long_id_points = materialize(join_lookup(moved_points, long_ids, ["probe"], "semi"))
    return matches.union(
        _find_long_id_matches(long_id_points, tiled_points, search_range)
    )


def _find_long_id_matches(
    long_id_points: DataFrame, other_points: DataFrame, search_range: SearchRange
) -> DataFrame:
    """Return one row per follow-up pair where at least one id exceeds `MAX_TILED_POINTS`."""
    group_points = long_id_points.withColumnRenamed("probe", "group").withColumn(
        "weight", F.lit(1)
    )
    forward_matches = aggregate_points_in_range(
        other_points.unionByName(long_id_points), group_points, search_range
    )
    # Negate timestamps to match the remaining ids with the long ids that precede them.
    reversed_time = {"t": -F.col("t")}
    reverse_matches = aggregate_points_in_range(
        other_points.withColumns(reversed_time),
        group_points.withColumns(reversed_time),
        search_range,
    )
    return (
        forward_matches.filter(F.col("probe") != F.col("group"))
        .select("probe", F.lit(1), "delay", "metres")
        .union(reverse_matches.select("group", F.lit(1), "delay", "metres"))
    )
