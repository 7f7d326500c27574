"""Incident counts by period and category for the main dashboard panels."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ADDRESS, ID, ISSUE, PUBLISHED, STATUS
from tollgate.functions.periods import month_label_of
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize

CUBE_COLUMNS = ["year", "month", ISSUE, STATUS]
CUBE_LEVELS = [
    [*period, *issue, *status]
    for period, issue, status in itertools.product(
        (["year", "month"], ["year"], []), ([ISSUE], []), ([STATUS], [])
    )
]


def counts_by_period(df: DataFrame, col: str = PUBLISHED) -> DataFrame:
    """Count rows per calendar month, with a year-to-date total and a `period_no` sort key."""
    monthly_df = df.groupBy(F.trunc(col, "month").alias("start")).count()
    ytd_window = Window.partitionBy(F.year("start")).orderBy("start")
    return monthly_df.select(
        F.year("start").alias("year"),
        F.month("start").alias("month_num"),
        month_label_of("start").alias("month"),
        F.row_number().over(Window.orderBy("start")).alias("period_no"),
        F.col("count").alias("incident_count"),
        F.sum("count").over(ytd_window).alias("year_to_date"),
    )


def counts_by_category(
    df: DataFrame, cols: Sequence[str], top_n: int | None = None
) -> DataFrame:
    """Count rows grouped by `cols`, optionally keeping only the `top_n` largest groups."""
    counts_df = df.groupBy(*cols).agg(F.count("*").alias("incident_count"))
    return (
        counts_df
        if top_n is None
        else counts_df.orderBy(F.desc("incident_count"), *cols).limit(top_n)
    )


def issue_status_shares(incidents: DataFrame) -> DataFrame:
    """Count incidents per issue and status, with their shares of the issue and overall totals."""
    counts_df = counts_by_category(incidents, [ISSUE, STATUS])
    count = F.col("incident_count")
    return counts_df.withColumns(
        {
            "share_of_issue": count / F.sum(count).over(Window.partitionBy(ISSUE)),
            "share_of_all": count / counts_df.agg(F.sum(count)).scalar(),
        }
    )


def dashboard_cube(incidents: DataFrame) -> DataFrame:
    """Aggregate every combination of the period, issue and status filters; null means all values.

    Two distinct counts over twelve grouping sets would expand each row 36 times before the shuffle.
    An ID confined to one cube cell counts once per grouping set, so those counts can be summed.
    Only the few multi-cell IDs and each cell's distinct addresses need to be expanded.
    """
    cell = F.struct(*CUBE_COLUMNS)
    per_id_df = incidents.groupBy(ID).agg(
        F.min(cell).alias("cell"), F.max(cell).alias("last_cell")
    )
    multi_cell_id = F.when(F.col("cell") != F.col("last_cell"), F.col(ID)).alias(ID)
    id_counts_df = materialize(
        per_id_df.select("cell.*", multi_cell_id).groupBy(*CUBE_COLUMNS, ID).count()
    )
    multi_cell_df = join_lookup(
        incidents.select(*CUBE_COLUMNS, ID),
        id_counts_df.select(ID).dropna(),
        [ID],
        "semi",
    ).distinct()
    address_counts_df = materialize(
        counts_by_category(incidents, [*CUBE_COLUMNS, ADDRESS])
    )

    partial_dfs = [
        _sum_by_level(address_counts_df, "incident_count", "incident_count"),
        _sum_by_level(id_counts_df.filter(F.isnull(ID)), "count", "distinct_ids"),
        _count_distinct_by_level(multi_cell_df, ID, "distinct_ids"),
        _count_distinct_by_level(address_counts_df, ADDRESS, "distinct_addresses"),
    ]
    combined_df = partial_dfs[0]
    for partial_df in partial_dfs[1:]:
        combined_df = combined_df.unionByName(partial_df, allowMissingColumns=True)
    metric_cols = ["incident_count", "distinct_ids", "distinct_addresses"]
    return combined_df.groupBy(*CUBE_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def _sum_by_level(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    per_cell_df = df.groupBy(*CUBE_COLUMNS).agg(F.sum(value_col).alias(output_col))
    return per_cell_df.groupingSets(CUBE_LEVELS, *CUBE_COLUMNS).agg(
        F.sum(output_col).alias(output_col)
    )


def _count_distinct_by_level(
    df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Count distinct values per grouping set, given one row per cube cell and value.

    Repartitioning by value before expanding to the grouping sets avoids shuffling the expanded
    rows. Skew is bounded because even a hot value has at most one input row per cube cell.
    """

    def build_grouping_key(level: Sequence[str]) -> Column:
        key_cols = [
            (F.col(col) if col in level else F.lit(None)).alias(col)
            for col in CUBE_COLUMNS
        ]
        return F.struct(*key_cols)

    expanded_df = df.repartition(value_col).select(
        value_col, F.inline(F.array(*map(build_grouping_key, CUBE_LEVELS)))
    )
    return (
        expanded_df.distinct()
        .groupBy(*CUBE_COLUMNS)
        .agg(F.count("*").alias(output_col))
    )
