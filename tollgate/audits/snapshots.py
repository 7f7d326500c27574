"""Compare full snapshots across consecutive run dates.

The input is raw records with a `run_date` column. There is at most one run date per day, so the
list of dates is small enough to sort in a single task and to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ID, ISSUE, PUBLISHED, RAW_FIELDS
from tollgate.functions.parsing import parse_time
from tollgate.functions.periods import is_within_lookback, parse_run_date
from tollgate.functions.text import concat_sorted
from tollgate.operators.skew import join_lookup
from tollgate.session import materialize

_DATE_PAIR_COLUMNS = ["run_date", "previous_date"]


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return the reports added, removed or changed between consecutive snapshots.

    A field has changed if its set of values for the ID differs. The first pass shuffles only IDs
    and row hashes. Field values are then compared only for IDs whose hashes differ.
    """
    fields = [name for name in snapshots.columns if name not in ("run_date", ID)]
    paired_df = _assign_to_date_pairs(
        snapshots.filter(F.isnotnull(ID)), _date_pairs(snapshots)
    )
    # xxhash64 skips nulls, so include null flags to distinguish which fields are null.
    row_hash = F.xxhash64(*fields, *map(F.isnull, fields))
    is_in_both = F.col("is_new") & F.col("is_old")
    candidates_df = materialize(
        paired_df.groupBy(*_DATE_PAIR_COLUMNS, ID)
        .agg(
            *_presence_flags(),
            (F.min(row_hash) != F.max(row_hash)).alias("hashes_differ"),
        )
        .filter(~is_in_both | F.col("hashes_differ"))
    )

    added_or_removed_df = candidates_df.filter(~is_in_both).withColumns(
        {
            "change_type": F.when(F.col("is_new"), "added").otherwise("removed"),
            "changed_fields": F.lit(None).cast("string"),
        }
    )
    changed_df = (
        join_lookup(
            paired_df, candidates_df.filter(is_in_both), ["run_date", ID], "semi"
        )
        .unpivot([*_DATE_PAIR_COLUMNS, ID, "is_new"], fields, "field", "value")
        .groupBy(*_DATE_PAIR_COLUMNS, ID, "field", "value")
        .agg(*_presence_flags())
        .filter(~is_in_both)
        .select(*_DATE_PAIR_COLUMNS, ID, "field")
        .distinct()
        .groupBy(*_DATE_PAIR_COLUMNS, ID)
        .agg(
            F.lit("changed").alias("change_type"),
            concat_sorted("field").alias("changed_fields"),
        )
    )
    columns = ["run_date", ID, "previous_date", "change_type", "changed_fields"]
    return added_or_removed_df.select(*columns).union(changed_df.select(*columns))


def snapshot_drift(
    snapshots: DataFrame, fields: Sequence[str] = tuple(RAW_FIELDS)
) -> DataFrame:
    """Compare consecutive snapshots by row count, issue distribution and null rate.

    `issue_shift` is the total variation distance between the two issue distributions, from 0 to 1.
    `worst_field` is the field whose null rate increased most, and `null_rise` is that increase.
    """
    counts_df = materialize(
        snapshots.groupBy("run_date", F.lower(ISSUE).alias("issue")).agg(
            F.count("*").alias("rows"),
            *[F.count_if(F.isnull(name)).alias(name) for name in fields],
        )
    )
    totals_df = counts_df.groupBy("run_date").agg(
        F.struct(
            "run_date", *[F.sum(name).alias(name) for name in ("rows", *fields)]
        ).alias("new")
    )
    pairs_df = totals_df.withColumn(
        "old", F.lag("new").over(Window.orderBy("run_date"))
    ).dropna()
    pairs_df = pairs_df.withColumn("previous_date", F.col("old.run_date"))
    new, old = F.col("new"), F.col("old")

    signed_share = F.col("rows") / F.when(F.col("is_new"), new["rows"]).otherwise(
        -old["rows"]
    )
    shifts_df = (
        _assign_to_date_pairs(counts_df.select("run_date", "issue", "rows"), pairs_df)
        .groupBy(*pairs_df.columns, "issue")
        .agg(F.abs(F.sum(signed_share)).alias("difference"))
        .groupBy(*pairs_df.columns)
        .agg(F.least(F.sum("difference") / 2, F.lit(1.0)).alias("issue_shift"))
    )

    def build_null_rate_sort_key(name: str) -> Column:
        """Return (null rate decrease * both row counts, field). Integers keep ties exact."""
        return F.expr(
            f"struct(CAST(old.`{name}` AS DECIMAL(18)) * CAST(new.rows AS DECIMAL(18))"
            f" - CAST(new.`{name}` AS DECIMAL(18)) * CAST(old.rows AS DECIMAL(18)) AS fall,"
            f" '{name}' AS field)"
        )

    worst_field = F.array_min(F.array(*map(build_null_rate_sort_key, fields)))
    return shifts_df.withColumn("worst", worst_field).select(
        *_DATE_PAIR_COLUMNS,
        new["rows"].alias("row_count"),
        (new["rows"] / old["rows"]).alias("row_ratio"),
        "issue_shift",
        F.col("worst.field").alias("worst_field"),
        ((-F.col("worst.fall")).cast("double") / new["rows"] / old["rows"]).alias(
            "null_rise"
        ),
    )


def missed_by_incremental(snapshots: DataFrame) -> DataFrame:
    """Return late-arriving reports that incremental extracts with a one-day lookback would miss."""
    is_fetched = is_within_lookback(PUBLISHED, "run_date").eqNullSafe(True)
    reports_df = (
        snapshots.filter(F.isnotnull(ID))
        .withColumn(PUBLISHED, parse_time(PUBLISHED))
        .groupBy(ID)
        .agg(
            F.min(parse_run_date("run_date")).alias("first_day"),
            F.min(PUBLISHED).alias(PUBLISHED),
            F.bool_or(is_fetched).alias("is_fetched"),
        )
    )
    full_load_date_df = (
        snapshots.select("run_date").distinct().agg(F.min(parse_run_date("run_date")))
    )
    is_missed = ~F.col("is_fetched") & (F.col("first_day") > full_load_date_df.scalar())
    return reports_df.filter(is_missed).select(
        ID,
        F.date_format("first_day", "yyyyMMdd").alias("first_run_date"),
        PUBLISHED,
        F.datediff("first_day", PUBLISHED).alias("days_late"),
    )


def _date_pairs(snapshots: DataFrame) -> DataFrame:
    previous_date = F.lag("run_date").over(Window.orderBy("run_date"))
    dates_df = snapshots.select("run_date").distinct()
    return materialize(dates_df.withColumn("previous_date", previous_date).dropna())


def _assign_to_date_pairs(df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Assign each row to the date pairs for its own run date (`is_new`) and the next run date."""
    pair_lookup_df = pairs_df.withColumn(
        "own_date", F.explode(F.array(*_DATE_PAIR_COLUMNS))
    ).withColumn("is_new", F.col("own_date") == F.col("run_date"))
    keyed_df = df.withColumnRenamed("run_date", "own_date")
    return keyed_df.join(F.broadcast(pair_lookup_df), "own_date").drop("own_date")


def _presence_flags() -> list[Column]:
    return [
        F.bool_or("is_new").alias("is_new"),
        F.bool_or(~F.col("is_new")).alias("is_old"),
    ]
