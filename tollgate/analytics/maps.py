"""Geospatial incident analytics. Missing or invalid coordinates are excluded or imputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS, ID, ISSUE, PUBLISHED
from tollgate.functions.geo import grid_cell, has_position
from tollgate.functions.text import is_blank, most_frequent
from tollgate.operators.components import connected_components
from tollgate.operators.ordered import lower_medians
from tollgate.operators.skew import (
    find_hot_key_hashes,
    join_lookup,
    with_group_aggregates,
)
from tollgate.session import materialize

COORDINATES = ["latitude", "longitude"]

# A cell's node ID is cell_y * _ROW_STRIDE + cell_x.
_ROW_STRIDE = 2**32


def grid_counts(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute the incident count, mean coordinates and most frequent issue per grid cell."""
    per_issue_df = (
        incidents.filter(has_position())
        .groupBy(*grid_cell(cells_per_degree), ISSUE)
        .agg(
            F.count("*").alias("rows"),
            *[F.sum(name).alias(name) for name in COORDINATES],
        )
    )
    return per_issue_df.groupBy("cell_y", "cell_x").agg(
        F.sum("rows").alias("incident_count"),
        *[(F.sum(name) / F.sum("rows")).alias(f"mean_{name}") for name in COORDINATES],
        most_frequent(ISSUE, "rows").alias("top_issue"),
    )


def hotspot_regions(incidents: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Cluster adjacent dense cells into regions, each identified by its minimum (cell_y, cell_x).

    A cell is dense if its incident count is at least the mean across non-empty cells.
    """
    grouped_by_cell = incidents.filter(has_position()).groupBy(
        *grid_cell(cells_per_degree)
    )
    cells_df = materialize(grouped_by_cell.agg(F.count("*").alias("incident_count")))
    is_dense = F.col("incident_count") >= cells_df.agg(F.avg("incident_count")).scalar()
    dense_df = cells_df.filter(is_dense).withColumn(
        "node", F.col("cell_y") * _ROW_STRIDE + F.col("cell_x")
    )

    # Checking east, north-west, north and north-east finds each adjacent pair exactly once.
    neighbour_ids = F.array(
        *[
            F.col("node") + offset
            for offset in (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
        ]
    )
    edges_df = dense_df.select(
        "node", F.explode(neighbour_ids).alias("neighbour")
    ).join(dense_df.select(F.col("node").alias("neighbour")), "neighbour", "semi")
    labelled_df = dense_df.join(
        connected_components(edges_df), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    min_cell = F.min(F.struct("cell_y", "cell_x"))
    return with_group_aggregates(
        materialize(labelled_df),
        ["component"],
        min_cell["cell_y"].alias("region_y"),
        min_cell["cell_x"].alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    ).drop("node", "component")


def fill_missing_coordinates(incidents: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates from the median of valid ones at the exact address.

    `position_source` is "reported" for original coordinates, "address" for imputed ones, or "none"
    if no match was available. Rows with valid coordinates pass through without a shuffle.
    """
    df = incidents.select(ID, PUBLISHED, ADDRESS, *COORDINATES)
    valid_df = df.filter(has_position())
    missing_df = df.filter(~has_position()).drop(*COORDINATES)

    hot_key_hashes = find_hot_key_hashes(df, [ADDRESS])
    lookup_keys_df = missing_df.filter(~is_blank(ADDRESS)).select(ADDRESS).distinct()
    matched_df = join_lookup(
        valid_df.select(ADDRESS, *COORDINATES),
        lookup_keys_df,
        [ADDRESS],
        "semi",
        hot_key_hashes,
    )
    medians_df = lower_medians(matched_df, [ADDRESS], COORDINATES)
    imputed_df = join_lookup(
        missing_df, medians_df, [ADDRESS], "left", hot_key_hashes
    ).withColumn(
        "position_source", F.when(F.isnull("latitude"), "none").otherwise("address")
    )
    return valid_df.withColumn("position_source", F.lit("reported")).unionByName(
        imputed_df
    )
