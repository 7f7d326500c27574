"""A lossless archive of historical raw extracts.

Each daily extract largely duplicates the previous one. The archive stores a record once per span
of consecutive archived dates with the same duplicate count (`copies`), so it grows only as the feed
changes. Raw folders are never deleted here: those verified as restorable from the archive are
listed for a retention policy to expire.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.feeds.spec import FeedSpec
from tollgate.sources import zones
from tollgate.sources.versioned import VersionedTable

FIRST, LAST = "first_run_date", "last_run_date"


class ArchiveOutcome(NamedTuple):
    """The raw folders that are safe to delete, and the dates that cannot be restored exactly."""

    expendable_folders: list[str]
    differing_dates: list[str]


class ExtractArchive:
    """The archive of a feed's raw zone, stored under the same `root`."""

    def __init__(self, spark: SparkSession, feed: FeedSpec, root: str) -> None:
        self.spark = spark
        self.fields = feed.raw_fields
        self.root = root
        schema = f"{feed.raw_schema}, {FIRST} string, {LAST} string, copies bigint"
        self.table = VersionedTable(spark, f"{root}/archive", schema)

    def archive_old(self) -> ArchiveOutcome:
        """Archive all raw zone dates except the latest, and verify each against its raw folder."""
        old_dates = zones.list_run_dates(self.spark, self.root, zones.RAW)[:-1]
        self.add(old_dates)
        differing_dates = self.differing_dates(old_dates)
        verified_dates = (
            run_date for run_date in old_dates if run_date not in differing_dates
        )
        folders = [
            zones.dated_folder(self.root, zones.RAW, run_date)
            for run_date in verified_dates
        ]
        return ArchiveOutcome(folders, differing_dates)

    def dates(self) -> list[str]:
        """List the archived dates in order, including those with an empty extract."""
        return sorted(run_date for tag in self.table.tags() for run_date in tag.split())

    def add(self, run_dates: Iterable[str]) -> None:
        """Atomically archive the given raw zone dates, skipping any that are already archived.

        Dates may be added in any order. Spans are recomputed only from the archived date that
        precedes the earliest new date.
        """
        archived_dates = self.dates()
        new_dates = sorted(set(run_dates).difference(archived_dates))
        if not new_dates:
            return
        if missing_dates := set(new_dates).difference(
            zones.list_run_dates(self.spark, self.root, zones.RAW)
        ):
            raise FileNotFoundError(
                f"the raw zone has no folder for {sorted(missing_dates)}"
            )
        previous_date = max(
            (run_date for run_date in archived_dates if run_date < new_dates[0]),
            default="",
        )
        affected_dates = [
            run_date for run_date in archived_dates if run_date >= previous_date
        ]
        archive_df = self.table.read()
        span_start = F.when(F.col("run_date") == previous_date, F.col(FIRST)).otherwise(
            F.col("run_date")
        )
        affected_df = (
            _explode_spans(archive_df, affected_dates)
            .withColumn(FIRST, span_start)
            .drop(LAST)
        )
        new_counts_df = (
            zones.parse_raw_lines(self._lines(new_dates), self.fields)
            .groupBy(*self.fields, "run_date")
            .agg(F.count("*").alias("copies"))
        )
        daily_df = affected_df.unionByName(
            new_counts_df.withColumn(FIRST, F.col("run_date"))
        )
        spans_df = _merge_consecutive_dates(
            daily_df, list(self.fields), sorted(affected_dates + new_dates)
        )
        self.table.replace(
            archive_df.filter(F.col(LAST) < previous_date).unionByName(spans_df),
            " ".join(new_dates),
        )

    def restore(self, run_dates: Sequence[str]) -> DataFrame:
        """Return the given dates' archived extracts, including duplicates, with `run_date` first."""
        if missing_dates := set(run_dates).difference(self.dates()):
            raise ValueError(f"the archive does not hold {sorted(missing_dates)}")
        daily_df = _explode_spans(self.table.read(), run_dates)
        restored_df = daily_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return restored_df.select("run_date", *self.fields)

    def differing_dates(self, run_dates: Sequence[str]) -> list[str]:
        """List the given archived dates whose raw data does not match the output of `restore`.

        This includes dates with corrupt lines or undeclared fields, which are not archived.
        """
        extra_fields = F.array_except(_json_keys("value"), F.lit(list(self.fields)))
        lines_df = self._lines(run_dates).withColumn(
            "is_wider", F.size(extra_fields) > 0
        )
        # Restored rows contain only declared fields, so they never cancel out a flagged raw row.
        has_extra_data = F.col("is_wider").eqNullSafe(True) | F.isnotnull(
            "corrupt_text"
        )
        raw_df = zones.parse_raw_lines(lines_df, self.fields, keep=["is_wider"]).select(
            "run_date",
            *self.fields,
            has_extra_data.alias("holds_more"),
            F.lit(1).alias("sign"),
        )
        restored_df = self.restore(run_dates).withColumns(
            {"holds_more": F.lit(False), "sign": F.lit(-1)}
        )
        mismatched_df = (
            raw_df.unionByName(restored_df)
            .groupBy("run_date", *self.fields, "holds_more")
            .agg(F.sum("sign").alias("surplus"))
            .filter(F.col("surplus") != 0)
        )
        return zones.run_dates_of(mismatched_df)

    def _lines(self, run_dates: Sequence[str]) -> DataFrame:
        lines_df = zones.scan_raw_lines(self.spark, self.root)
        return lines_df.filter(F.col("run_date").isin(list(run_dates)))


def _explode_spans(spans_df: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Explode each span into one row per `run_date` that it covers among `run_dates`."""
    covered_dates = F.filter(
        _run_dates_array(run_dates), lambda day: day.between(F.col(FIRST), F.col(LAST))
    )
    return spans_df.withColumn("run_date", F.explode(covered_dates))


def _merge_consecutive_dates(
    daily_df: DataFrame, fields: Sequence[str], run_dates: Sequence[str]
) -> DataFrame:
    """Merge each record's consecutive dates into spans (gaps and islands).

    A record has one row per date, which bounds the window partition size.
    """
    record_window = Window.partitionBy(*fields, "copies").orderBy("run_date")
    # The date index minus the row number is constant within a span.
    span_id = F.array_position(
        _run_dates_array(run_dates), F.col("run_date")
    ) - F.row_number().over(record_window)
    by_span = daily_df.withColumn("span", span_id).groupBy(*fields, "copies", "span")
    return by_span.agg(F.min(FIRST).alias(FIRST), F.max("run_date").alias(LAST)).drop(
        "span"
    )


def _run_dates_array(run_dates: Sequence[str]) -> Column:
    return F.lit(list(run_dates)).cast("array<string>")


def _json_keys(json_col: str) -> Column:
    """Return the keys of a JSON object, or of all objects in a JSON array."""
    records = F.from_json(json_col, "array<map<string, string>>")
    return F.coalesce(
        F.json_object_keys(json_col), F.flatten(F.transform(records, F.map_keys))
    )
