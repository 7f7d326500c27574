"""Address rankings by incident count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.analytics.counts import counts_by_category
from tollgate.feeds.incidents import ADDRESS, ID, ISSUE
from tollgate.functions.text import is_blank
from tollgate.operators.ordered import top_per_group
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize


def top_addresses(incidents: DataFrame, top: int = 100) -> DataFrame:
    """Rank the `top` addresses by report count, then by name, excluding nulls and blanks.

    Counts are aggregated first, so only the ids for the top addresses are shuffled.
    """
    counts = materialize(counts_by_category(incidents, [ADDRESS])).filter(
        ~is_blank(ADDRESS)
    )
    sort_keys = [F.desc("incident_count"), ADDRESS]
    # The limit bounds the broadcast size.
    top_counts = F.broadcast(counts.orderBy(*sort_keys).limit(top))
    total_count = counts.agg(F.sum("incident_count")).scalar()
    return (
        incidents.join(top_counts, ADDRESS)
        .groupBy(ADDRESS, "incident_count")
        .agg(F.count_distinct(ID).alias("distinct_ids"))
        .select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("rank_no"),
            "*",
            (F.col("incident_count") / total_count).alias("share_of_all"),
        )
    )


def top_addresses_per_issue(incidents: DataFrame, top: int = 5) -> DataFrame:
    """Rank the `top` addresses per year and issue, with their previous-year rank.

    The previous rank can fall anywhere in a long tail. To avoid a full sort, it is computed by
    counting the addresses that ranked at or above the given address in that year.
    """
    group_cols = ["year", ISSUE]
    counts = materialize(
        counts_by_category(incidents.filter(~is_blank(ADDRESS)), [*group_cols, ADDRESS])
    )
    sort_key = F.struct((-F.col("incident_count")).alias("behind"), ADDRESS).alias("at")
    top_counts = top_per_group(
        counts, group_cols, [F.desc("incident_count"), ADDRESS], top
    )

    previous_year = counts.select(
        (F.col("year") + 1).alias("year"), ISSUE, ADDRESS, sort_key
    )
    previous_keys = previous_year.join(
        top_counts, [*group_cols, ADDRESS], "semi"
    ).withColumnRenamed("at", "own")
    previous_ranks = (
        join_lookup(previous_year.drop(ADDRESS), previous_keys, group_cols)
        .filter(F.col("at") <= F.col("own"))
        .groupBy(*group_cols, ADDRESS)
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_counts.join(previous_ranks, [*group_cols, ADDRESS], "left").select(
        *group_cols, "rank_no", ADDRESS, "incident_count", "previous_rank"
    )
