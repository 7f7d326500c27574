"""Audit the warehouse table for bad values that passed validation and for data loss on reload."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import (
    ACTIVE,
    ADDRESS,
    ARCHIVED,
    ID,
    ISSUE,
    PUBLISHED,
    STATUS,
    STATUS_TIME,
)
from tollgate.functions.text import is_blank


def row_rules() -> dict[str, Column]:
    """Return the predicates that flag implausible rows, keyed by rule name."""

    def is_out_of_range(col_name: str, limit: int) -> Column:
        return ~F.isnan(col_name) & (F.abs(col_name) > limit)

    return {
        "zero_coordinate": (F.col("latitude") == 0) | (F.col("longitude") == 0),
        "nan_coordinate": F.isnan("latitude") | F.isnan("longitude"),
        "coordinate_range": is_out_of_range("latitude", 90)
        | is_out_of_range("longitude", 180),
        "status_before_published": F.col(STATUS_TIME) < F.col(PUBLISHED),
        "unknown_status": ~F.col(STATUS).isin(ACTIVE, ARCHIVED),
        "blank_address": is_blank(ADDRESS),
        "blank_issue": is_blank(ISSUE),
    }


def plausibility_checks(incidents: DataFrame) -> DataFrame:
    """Count violations of each rule in `row_rules`, and rows with duplicate IDs, per year."""
    rules = row_rules()
    violations_df = incidents.groupBy("year").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(rules[name]).alias(name) for name in rules]
    )
    # Pre-aggregation leaves at most one row per ID and year, even for heavily duplicated IDs.
    is_duplicate = F.sum("count").over(Window.partitionBy(ID)) > 1
    duplicate_counts_df = (
        incidents.groupBy(ID, "year")
        .count()
        .withColumn("repeated", F.when(is_duplicate, F.col("count")).otherwise(0))
        .groupBy("year")
        .agg(F.sum("repeated").alias("repeated_id"))
    )
    violation_pct = F.col("violations") * 100.0 / F.col("row_count")
    return (
        violations_df.join(duplicate_counts_df, "year")
        .unpivot(
            ["year", "row_count"], [*rules, "repeated_id"], "rule_name", "violations"
        )
        .select(
            "year",
            "rule_name",
            "row_count",
            "violations",
            violation_pct.alias("violation_percent"),
        )
    )


def reload_impact(warehouse_df: DataFrame, refined_df: DataFrame) -> DataFrame:
    """Compare monthly row counts of the table and the refined extract that would replace it."""
    month_start = F.trunc(PUBLISHED, "month").alias("start")
    combined_df = warehouse_df.select(
        month_start, F.lit(True).alias("is_stored")
    ).union(refined_df.select(month_start, F.lit(False)))
    table_rows = F.count_if("is_stored")
    extract_rows = F.count_if(~F.col("is_stored"))
    change_type = (
        F.when(extract_rows == 0, "lost")
        .when(table_rows == 0, "new")
        .when(extract_rows < table_rows, "shrinks")
        .when(extract_rows > table_rows, "grows")
        .otherwise("same")
    )
    return combined_df.groupBy(
        F.year("start").alias("year"), F.month("start").alias("month_num")
    ).agg(
        table_rows.alias("table_rows"),
        extract_rows.alias("extract_rows"),
        (extract_rows - table_rows).alias("row_change"),
        change_type.alias("verdict"),
    )
