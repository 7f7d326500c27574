"""Duplicate report id detection and deduplication, which the quality gate does not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS, ID, ISSUE, PUBLISHED, STATUS, STATUS_TIME
from tollgate.functions.text import concat_matching_names
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize

# Tie-breakers for versions with the same status time, sorted ascending with nulls last.
TIE_BREAKERS = [PUBLISHED, ISSUE, "latitude", "longitude", ADDRESS, STATUS]


def duplicate_ids(raw: DataFrame, key: str = ID) -> DataFrame:
    """List duplicate ids with their row count, distinct version count and conflicting fields.

    Ids are counted first, so only rows with duplicate ids are compared field by field.
    """
    keyed_rows = raw.filter(F.isnotnull(key))
    duplicate_keys = materialize(
        keyed_rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    versions = (
        join_lookup(keyed_rows, duplicate_keys, [key], "semi")
        .groupBy(*keyed_rows.columns)
        .count()
    )

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    return versions.groupBy(key).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        concat_matching_names(
            {name: has_conflict(name) for name in keyed_rows.columns if name != key}
        ).alias("differing_fields"),
    )


def get_latest_versions(refined: DataFrame) -> DataFrame:
    """Return the latest row per id by status time (nulls last), with its row count as `copies`."""
    sort_keys = [F.isnull(STATUS_TIME), -F.unix_micros(STATUS_TIME)]
    for name in TIE_BREAKERS:
        sort_keys += [F.isnull(name), F.col(name)]
    other_cols = [name for name in refined.columns if name not in (ID, *TIE_BREAKERS)]
    return (
        refined.filter(F.isnotnull(ID))
        .groupBy(ID)
        .agg(
            F.min(F.struct(*sort_keys, *other_cols)).alias("latest"),
            F.count("*").alias("copies"),
        )
        .select(
            ID, *[f"latest.{name}" for name in refined.columns if name != ID], "copies"
        )
    )
