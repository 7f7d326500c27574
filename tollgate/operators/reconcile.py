"""Reconciliation of two tables that should contain the same rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_mismatched_keys(
    stored_df: DataFrame, expected_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys whose rows differ between the inputs. Duplicates matter; row order does not.

    Compares the columns of `expected_df`, which must have the same types in `stored_df`. `verdict`
    is "missing", "extra" or "different". Rows are aggregated map-side into sums of 64-bit hashes,
    so only one small shuffle is needed, regardless of row width or key skew.
    """
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    row_hash = F.xxhash64(
        *expected_df.columns, *map(F.isnull, expected_df.columns)
    ).cast("decimal(20)")
    combined_df = stored_df.select(
        key, row_hash.alias("digest"), F.lit(True).alias("is_stored")
    ).union(expected_df.select(key, -row_hash, F.lit(False)))
    stored_count = F.count_if("is_stored")
    expected_count = F.count_if(~F.col("is_stored"))
    mismatch_type = (
        F.when(stored_count == 0, "missing")
        .when(expected_count == 0, "extra")
        .when(F.sum("digest") != 0, "different")
    )
    return (
        combined_df.groupBy(key)
        .agg(
            stored_count.alias("stored_rows"),
            expected_count.alias("expected_rows"),
            mismatch_type.alias("verdict"),
        )
        .filter(F.isnotnull("verdict"))
    )
