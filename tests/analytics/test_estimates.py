"""Tests that compare approximate aggregates and samples with exact results."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tollgate.analytics import estimates, queries
from tollgate.analytics.workload import get_cleared_incidents
from tollgate.feeds.incidents import ADDRESS, ID, ISSUE, refine_reports
from tollgate.sources.datasets import read_table


def read_refined_extract(spark, data_dir):
    return refine_reports(read_table(spark, data_dir, "incident_reports"))


def test_distinct_counts_are_within_five_percent(spark, any_data_dir):
    incidents_df = read_table(spark, any_data_dir, "warehouse_incidents")
    rows_by_period = defaultdict(list)
    for year, month, *values in collect_rows(
        incidents_df, "year", "month", ADDRESS, ID
    ):
        for period in ((year, month), (year, None), (None, None)):
            rows_by_period[period].append(values)

    actual = collect_rows(queries.approx_distinct_addresses(spark, any_data_dir))
    assert len(actual) == len(rows_by_period)
    for year, month, row_count, *estimated in actual:
        assert row_count == len(rows_by_period[year, month])
        exact = [len(set(values)) for values in zip(*rows_by_period[year, month])]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    id_expr = "CAST(id AS string)"
    df = spark.range(600_000).selectExpr(
        "1 year", "1 month", f"{id_expr} {ID}", f"'' {ADDRESS}"
    )
    sketches_df = estimates.monthly_sketches(df)
    assert len(sketches_df.first().distinct_ids) < 40_000
    total = estimates.estimate_distinct_counts(sketches_df).first()
    assert total.distinct_ids == pytest.approx(600_000, rel=0.03)
    assert total.distinct_addresses == 1


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, any_data_dir
):
    incidents_df = read_table(spark, any_data_dir, "warehouse_incidents")
    durations_by_issue = defaultdict(list)
    for issue, seconds in collect_rows(
        get_cleared_incidents(incidents_df), ISSUE, "seconds"
    ):
        durations_by_issue[issue].append(seconds)
        durations_by_issue[None].append(seconds)

    actual = collect_rows(queries.approx_clearance_quantiles(spark, any_data_dir))
    assert len(actual) == 3 * len(durations_by_issue)
    for issue, percentile, count, estimate in actual:
        durations = durations_by_issue[issue]
        assert count == len(durations) and estimate in durations
        assert (
            100 * sum(duration < estimate for duration in durations)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(duration <= estimate for duration in durations)
            >= (percentile - 0.5) * count
        )


def test_all_frequent_addresses_are_found_with_exact_counts(spark, any_data_dir):
    counts = Counter(
        collect_rows(read_refined_extract(spark, any_data_dir).select(ADDRESS).dropna())
    )
    total = counts.total()
    expected = [
        (*address, count, total)
        for address, count in counts.items()
        if count > 0.002 * total
    ]
    assert (
        collect_rows(queries.approx_frequent_addresses(spark, any_data_dir)) == expected
    )


def test_stratified_sample_is_uniform_and_weights_sum_to_stratum_size(
    spark, any_data_dir
):
    strata = defaultdict(list)
    sampled_ranks = defaultdict(list)
    population_df = (
        read_refined_extract(spark, any_data_dir)
        .dropna(subset=[ID])
        .select(ISSUE, ID)
        .distinct()
    )
    for issue, report_id in collect_rows(population_df):
        strata[issue].append(report_id)
    for issue, report_id, size, weight in collect_rows(
        queries.sample_for_review(spark, any_data_dir)
    ):
        assert (size, weight) == (len(strata[issue]), size / min(size, 20))
        sampled_ranks[issue].append((strata[issue].index(report_id) + 1) / size)

    assert all(
        len(set(sampled_ranks[issue])) == min(20, len(ids))
        for issue, ids in strata.items()
    )
    ranks = [
        rank
        for issue in strata
        if len(strata[issue]) > 20
        for rank in sampled_ranks[issue]
    ]
    assert abs(mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, awkward_dir):
    extract_df = read_refined_extract(spark, awkward_dir)
    sample = collect_rows(estimates.sample_for_review(extract_df))
    reordered_df = extract_df.union(extract_df).orderBy(F.desc(ADDRESS))
    assert collect_rows(estimates.sample_for_review(reordered_df)) == sample
    assert collect_rows(estimates.sample_for_review(extract_df, seed=1)) != sample
