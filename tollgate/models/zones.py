"""Cluster incident locations into zones with k-means. Distances are in degrees."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tollgate.analytics.maps import COORDINATES
from tollgate.feeds.spec import to_ddl
from tollgate.functions.geo import has_position
from tollgate.operators.ordered import lower_medians
from tollgate.session import materialize, create_small_dataframe

COLUMNS = {
    "zone_no": "int",
    "centre_latitude": "double",
    "centre_longitude": "double",
    "incident_count": "bigint",
}

# Positions further than this from the median are data entry errors and would each form a cluster.
CITY_RADIUS = 1.0
# Convergence threshold: the maximum distance between a centre and the mean of its incidents.
TOLERANCE = 0.0005
# Cells per axis in the grid used to fit the initial centres.
GRID_CELLS = 256

type Centre = tuple[float, float]


def zone_centres(incidents: DataFrame, zones: int = 12, seed: int = 0) -> DataFrame:
    """Return each zone's centre and incident count.

    Fewer than `zones` rows are returned only if there are fewer distinct positions. Most k-means
    iterations run on a bounded grid aggregate; one or two over all positions then usually converge.
    """
    positions = _weighted_city_positions(incidents)
    centres = _fit_initial_centres(positions, zones, seed)
    zone_stats: list[Row] = []
    while centres:
        zone_stats = _assign_to_zones(positions, centres)
        means = {(zone.latitude, zone.longitude) for zone in zone_stats}
        # Reseed empty zones with the positions farthest from their assigned centres.
        outliers = sorted(
            (zone.farthest for zone in zone_stats if zone.farthest[0] > 0), reverse=True
        )
        reseeded = [
            tuple(outlier[1:]) for outlier in outliers[: zones - len(zone_stats)]
        ]
        if not reseeded and all(zone.shift <= TOLERANCE for zone in zone_stats):
            break
        centres = sorted({*means, *reseeded})
    rows = [
        dict(zip(COLUMNS, (zone_no, *centres[zone.centre], zone.weight), strict=True))
        for zone_no, zone in enumerate(zone_stats, start=1)
    ]
    return create_small_dataframe(incidents.sparkSession, rows, to_ddl(COLUMNS))


def _weighted_city_positions(incidents: DataFrame) -> DataFrame:
    positions = incidents.filter(has_position()).select(*COORDINATES)
    median = lower_medians(positions, [], COORDINATES).first()
    for name in COORDINATES:
        positions = positions.filter(
            F.abs(F.col(name) - F.lit(median[name])) <= CITY_RADIUS
        )
    return materialize(
        positions.groupBy(*COORDINATES).agg(F.count("*").alias("weight"))
    )


def _fit_initial_centres(positions: DataFrame, zones: int, seed: int) -> list[Centre]:
    spans = [F.max(name) - F.min(name) for name in COORDINATES]
    extent = positions.agg(F.greatest(*spans)).first()[0]
    if not extent or zones == 1:
        return [tuple(row) for row in positions.select(*COORDINATES).take(1)]
    cell_key = [F.floor(F.col(name) / extent * GRID_CELLS) for name in COORDINATES]
    features = array_to_vector(F.array(*map(_weighted_mean, COORDINATES))).alias(
        "features"
    )
    cells = materialize(
        positions.groupBy(*cell_key).agg(features, F.sum("weight").alias("weight"))
    )
    kmeans = KMeans(
        k=zones, weightCol="weight", seed=seed, maxIter=100, tol=extent * TOLERANCE / 4
    )
    return sorted(
        tuple(centre.tolist()) for centre in kmeans.fit(cells).clusterCenters()
    )


def _assign_to_zones(positions: DataFrame, centres: Sequence[Centre]) -> list[Row]:
    """Assign positions to the nearest centre (the first on ties) and collect per-zone stats."""
    distances_sql = ", ".join(
        f"pow(latitude - ({y!r}D), 2) + pow(longitude - ({x!r}D), 2)"
        for y, x in centres
    )
    nearest_idx = F.array_position("squared", F.array_min("squared")) - 1
    zone_stats = (
        positions.withColumn("squared", F.expr(f"array({distances_sql})"))
        .groupBy(nearest_idx.cast("int").alias("centre"))
        .agg(
            F.sum("weight").alias("weight"),
            *[_weighted_mean(name).alias(name) for name in COORDINATES],
            F.max(F.struct(F.array_min("squared"), *COORDINATES)).alias("farthest"),
        )
        .withColumn("shift", F.sqrt(F.get(F.expr(f"array({distances_sql})"), "centre")))
    )
    return sorted(zone_stats.collect())


def _weighted_mean(name: str) -> Column:
    """Return the weighted mean, clamped to [min, max] so it is exact for a single position."""
    mean = F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
    return F.least(F.greatest(mean, F.min(name)), F.max(name))
