"""Raw extract audits: column profiling, refinement losses and coordinate recovery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ID
from tollgate.functions.geo import has_position
from tollgate.functions.parsing import parse_float, parse_time
from tollgate.functions.text import is_blank, most_frequent
from tollgate.operators.cleanse import RefinementSpec

# The feed's `location` field is a WKT point: longitude first, then latitude.
_POINT_PATTERN = r"POINT *\( *([^ ]+) +([^ )]+) *\)"


def profile_columns(raw: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Profile nulls, blanks, lengths and values of string columns (default: all) in one scan."""
    cols = list(cols or raw.columns)
    value_counts = (
        raw.unpivot([], cols, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so every column appears even when the input is empty.
    placeholder_rows = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(cols)), F.lit(None), F.lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(F.isnull("value")).alias("null_count"),
            count_rows_where(is_blank("value")).alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(F.isnotnull("value"), F.col("count"))).alias("top_count"),
        )
    )


def refinement_losses(raw: DataFrame, spec: RefinementSpec) -> DataFrame:
    """Count the values that refinement nulls, defaults or recases, per affected string column."""
    transforms = {
        **dict.fromkeys(spec.timestamps, parse_time),
        **dict.fromkeys(spec.floats, parse_float),
        **dict.fromkeys(spec.titles, F.initcap),
    }
    transformed = raw.withColumns(
        {f"{name}_read": transform(name) for name, transform in transforms.items()}
    )

    def build_metrics(name: str) -> Column:
        before, after = F.col(name), F.col(f"{name}_read")
        nulls_before = F.count_if(before.isNull())
        nulls_after = F.count_if(after.isNull())
        zero = F.lit(0).cast("bigint")
        return F.struct(
            F.lit(name).alias("column_name"),
            nulls_before.alias("missing"),
            (nulls_after - nulls_before).alias("unreadable"),
            (nulls_after if name in spec.defaults else zero).alias("defaulted"),
            (zero if name in spec.defaults else nulls_after).alias("left_null"),
            (F.count_if(before != after) if name in spec.titles else zero).alias(
                "recased"
            ),
        )

    return transformed.agg(
        F.array(*map(build_metrics, transforms)).alias("columns")
    ).select(F.inline("columns"))


def recover_positions(raw: DataFrame) -> DataFrame:
    """List records with missing or invalid coordinates, recovering the position where possible.

    `recovered_from` is "location" if that field, which refinement drops, has a valid position.
    Otherwise it is "swap" if swapping latitude and longitude makes them valid, or null.
    """

    def build_candidate(source: str, lat: Column, lon: Column) -> Column:
        position = F.struct(
            lat.alias("latitude"),
            lon.alias("longitude"),
            F.lit(source).alias("recovered_from"),
        )
        return F.when(has_position(lat, lon), position)

    latitude = parse_float("latitude")
    longitude = parse_float("longitude")
    wkt_lon, wkt_lat = (
        parse_float(F.regexp_extract("location", _POINT_PATTERN, group))
        for group in (1, 2)
    )
    recovered = F.coalesce(
        build_candidate("location", wkt_lat, wkt_lon),
        build_candidate("swap", longitude, latitude),
    )
    raw_coords = [
        F.col(name).alias(f"raw_{name}") for name in ("latitude", "longitude")
    ]
    invalid_rows = raw.filter(~has_position(latitude, longitude).eqNullSafe(True))
    return invalid_rows.select(ID, *raw_coords, F.inline(F.array(recovered)))
