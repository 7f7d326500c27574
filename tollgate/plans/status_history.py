"""Type 2 slowly changing dimension (SCD2) for the report statuses that full reloads overwrite.

A validity period runs from `valid_from` (inclusive) to the run date in `valid_to` (exclusive). It
is closed when the report's status changes or the report is missing from an extract.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ID, STATUS, STATUS_TIME
from tollgate.sources.versioned import VersionedTable

SCHEMA = (
    f"{ID} string, version_no int, {STATUS} string, valid_from string, valid_to string,"
    " is_current boolean"
)


class StatusHistory:
    """SCD2 status table. Build it once from past extracts, then extend it one date at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        keys = [ID, "version_no"]
        self.table = VersionedTable(
            spark, f"{root}/status_history", SCHEMA, keys, unique=True
        )

    def rebuild(self, refined: DataFrame, run_dates: Sequence[str]) -> None:
        """Rebuild all periods from the refined extracts for `run_dates` in a single job."""
        run_dates = sorted(run_dates)
        extracts = refined.filter(F.col("run_date").isin(run_dates))
        self.table.replace(
            build_validity_periods(extracts, run_dates), tag=max(run_dates, default="")
        )

    def extend(self, refined: DataFrame, run_date: str) -> None:
        """Merge the next run date's extract, writing only the periods that close or open.

        Reapplying the latest date is a no-op; an earlier date requires a rebuild.
        """
        latest = self.table.last_tag()
        if run_date < latest:
            raise ValueError(
                f"the history already reaches {latest}; rebuild it to add {run_date}"
            )
        if run_date > latest:
            self.table.merge(
                _changed_periods(self.table.read(), refined, run_date), tag=run_date
            )


def build_validity_periods(refined: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Build validity periods from refined extracts that have a `run_date` column.

    `run_dates` must list all dates in order. Rows are first deduplicated by report and date, so
    the number of dates bounds the size of every window partition.
    """
    calendar = F.lit(list(run_dates)).cast("array<string>")
    daily_statuses = _latest_statuses(refined, [ID, "run_date"]).withColumn(
        "date_no", F.array_position(calendar, F.col("run_date"))
    )
    # Gaps and islands: the date index minus the row number is constant across consecutive dates.
    status_window = Window.partitionBy(ID, STATUS).orderBy("date_no")
    periods = (
        daily_statuses.repartition(ID)
        .withColumn("period", F.col("date_no") - F.row_number().over(status_window))
        .groupBy(ID, STATUS, "period")
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max("date_no").alias("last_date_no"),
        )
    )
    valid_to = F.get(calendar, F.col("last_date_no").cast("int"))
    return periods.select(
        ID,
        F.row_number()
        .over(Window.partitionBy(ID).orderBy("valid_from"))
        .alias("version_no"),
        STATUS,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _latest_statuses(refined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest status per key by status time, breaking ties by the greatest status."""
    latest_status = F.max(F.struct(STATUS_TIME, STATUS))[STATUS]
    return (
        refined.filter(F.isnotnull(ID)).groupBy(*keys).agg(latest_status.alias(STATUS))
    )


def _changed_periods(
    history: DataFrame, refined: DataFrame, run_date: str
) -> DataFrame:
    fields = [name for name in history.columns if name != ID]
    last_periods = history.groupBy(ID).agg(
        F.max_by(F.struct(*fields), "version_no").alias("last")
    )
    joined = last_periods.join(_latest_statuses(refined, [ID]), ID, "full")

    last = F.col("last")
    is_open = last["is_current"].eqNullSafe(True)
    closed = last.withField("valid_to", F.lit(run_date)).withField(
        "is_current", F.lit(False)
    )
    opened = F.struct(
        F.coalesce(last["version_no"] + 1, F.lit(1)).alias("version_no"),
        STATUS,
        F.lit(run_date).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    periods = F.array_compact(
        F.array(F.when(is_open, closed), F.when(F.isnotnull(STATUS), opened))
    )
    is_unchanged = is_open & last[STATUS].eqNullSafe(F.col(STATUS))
    return joined.filter(~is_unchanged).select(ID, F.inline(periods))
