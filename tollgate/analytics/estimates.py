"""Approximate aggregates from bounded-size sketches, and stratified sampling for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.analytics.workload import get_cleared_incidents
from tollgate.feeds.incidents import ADDRESS, ID, ISSUE
from tollgate.operators.ordered import top_per_group

# 2^15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
SKETCH_BITS = 15
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

_SKETCH_COLUMNS = {"distinct_addresses": ADDRESS, "distinct_ids": ID}


def monthly_sketches(incidents: DataFrame) -> DataFrame:
    """Compute each month's row count and HyperLogLog sketches of its addresses and IDs."""
    # Hash the values first because the sketch ignores empty strings.
    sketch_exprs = [
        F.hll_sketch_agg(F.xxhash64(source_col), SKETCH_BITS).alias(name)
        for name, source_col in _SKETCH_COLUMNS.items()
    ]
    return incidents.groupBy("year", "month").agg(
        F.count("*").alias("row_count"), *sketch_exprs
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct addresses and IDs per month, per year and overall; null means all values.

    Filter the sketches first to get estimates for any other range of months.
    """
    estimate_exprs = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    return sketches_df.rollup("year", "month").agg(
        F.sum("row_count").alias("row_count"), *estimate_exprs
    )


def clearance_quantiles(
    incidents: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate clearance-time percentiles per issue and overall (a null issue), in one pass."""
    fractions = [percent / 100 for percent in percents]
    quantiles_df = (
        get_cleared_incidents(incidents)
        .rollup(ISSUE)
        .agg(
            F.count("*").alias("cleared_count"),
            F.percentile_approx("seconds", fractions, RANK_ACCURACY).alias("estimates"),
        )
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "estimates")
    )
    return quantiles_df.select(
        "*", exploded_quantiles.alias("percent_level", "clearance_seconds")
    ).select(ISSUE, "percent_level", "cleared_count", "clearance_seconds")


def frequent_addresses(incidents: DataFrame, share: float = 0.002) -> DataFrame:
    """Find addresses whose relative frequency exceeds `share`, without counting every address.

    A Misra-Gries summary yields at most 2 / `share` candidates, including all heavy hitters.
    A second pass counts only those candidates.
    """
    addresses_df = incidents.select(ADDRESS).dropna()
    summary_df = addresses_df.stat.freqItems([ADDRESS], share / 2).toDF("candidates")
    candidates_df = summary_df.select(F.explode("candidates").alias("candidate"))
    counts_df = (
        addresses_df.join(
            F.broadcast(candidates_df), F.col(ADDRESS) == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias(ADDRESS))
        .agg(F.count("*").alias("estimated_count"))
        .selectExpr("*", "sum(estimated_count) OVER () AS total_rows")
    )
    return counts_df.dropna().filter(
        F.col("estimated_count") > F.col("total_rows") * share
    )


def sample_for_review(
    incidents: DataFrame, per_issue: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_issue` report IDs per issue, each with its sampling `weight`.

    Selection uses a seeded hash, so row order and duplicates do not affect the sample.
    """
    population_df = (
        incidents.dropna(subset=[ID])
        .select(F.struct(ISSUE).alias("stratum"), ID)
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), "stratum", ID)
    sample_df = top_per_group(population_df, ["stratum"], [sample_hash, ID], per_issue)
    stratum_sizes_df = population_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_ids")
    )
    weight = (F.col("stratum_ids") / F.least("stratum_ids", F.lit(per_issue))).alias(
        "weight"
    )
    return sample_df.join(stratum_sizes_df, "stratum").select(
        "stratum.*", ID, "stratum_ids", weight
    )
