"""Upsert live deliveries into the warehouse table and incrementally maintain a summary table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.feeds.incidents import ID, INCIDENTS, ISSUE, STATUS_TIME
from tollgate.feeds.spec import to_ddl
from tollgate.operators.skew import join_lookup
from tollgate.plans.quarantine import is_valid_row, refine_and_flag_nulls
from tollgate.session import materialize
from tollgate.sources.versioned import VersionedTable
from tollgate.sources.warehouse import WarehouseTable

SUMMARY_GROUP_KEYS = ["year", "month", ISSUE]

_COLUMNS = list(INCIDENTS.table.columns)


@dataclass(frozen=True)
class MergePlan:
    """The changes that merging deliveries makes to the `stored` rows.

    Attributes:
        accepted: One row per id to upsert; its `action` is "inserted" or "updated".
        rejected: The invalid deliveries, with rejection reasons and raw values.
    """

    stored: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    def removed(self) -> DataFrame:
        """Return the stored rows that the merge replaces."""
        return join_lookup(self.stored, self._updated_ids(), [ID], "semi")

    def merged(self) -> DataFrame:
        """Return the table's rows after the merge."""
        unchanged = join_lookup(self.stored, self._updated_ids(), [ID], "anti")
        return unchanged.unionByName(self.accepted.drop("action"))

    def with_actions(self, merged: DataFrame) -> DataFrame:
        """Mark each row of the merged table as "inserted", "updated" or "kept"."""
        actions = self.accepted.select(ID, "action")
        return join_lookup(merged, actions, [ID], "left").fillna({"action": "kept"})

    def _updated_ids(self) -> DataFrame:
        return self.accepted.filter(F.col("action") == "updated").select(ID)


def plan_merge(stored: DataFrame, deliveries: DataFrame) -> MergePlan:
    """Determine which deliveries to upsert, without modifying the table.

    Deliveries are deduplicated to the latest per id by status time, arrival time, then delivery id.
    Each is accepted unless a stored row is newer, so late or duplicate deliveries never overwrite
    newer data.
    """
    flagged = refine_and_flag_nulls(deliveries, INCIDENTS)
    order_key = F.struct(STATUS_TIME, "received_at", "delivery_id")
    candidates = materialize(
        flagged.filter(is_valid_row())
        .groupBy(ID)
        .agg(F.max_by(F.struct(*_COLUMNS), order_key).alias("new"))
    )
    is_new = F.isnull("stored_time")
    accepted = (
        candidates.join(get_latest_stored_times(stored, candidates), ID, "left")
        .filter(is_new | (F.col("new")[STATUS_TIME] >= F.col("stored_time")))
        .select(
            "new.*", F.when(is_new, "inserted").otherwise("updated").alias("action")
        )
    )
    return MergePlan(
        stored, materialize(accepted), rejected=flagged.filter(~is_valid_row())
    )


def get_latest_stored_times(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the latest `stored_time` per candidate id, without aggregating any other ids."""
    matched = join_lookup(
        stored.select(ID, STATUS_TIME), candidates.select(ID), [ID], "semi"
    )
    return matched.groupBy(ID).agg(F.max(STATUS_TIME).alias("stored_time"))


def merge_deliveries(table: WarehouseTable, deliveries: DataFrame) -> MergePlan:
    """Upsert deliveries into the table and write the rejected ones to `rejected_deliveries`."""
    plan = plan_merge(table.read(), deliveries)
    rejected_deliveries(table.spark, table.root).merge(plan.rejected)
    if not plan.accepted.isEmpty():
        table.replace(plan.merged())
    return plan


def rejected_deliveries(spark: SparkSession, root: str) -> VersionedTable:
    """Return the dead-letter table: one row per rejected delivery, with reasons and raw values."""
    schema = (
        f"delivery_id bigint, received_at timestamp, {to_ddl(INCIDENTS.table.columns)},"
        f" null_columns string, raw struct<{INCIDENTS.raw_schema}>"
    )
    folder = f"{root}/rejected_deliveries"
    return VersionedTable(spark, folder, schema, ["delivery_id"], unique=True)


class MonthlySummary:
    """Materialized incident counts per month and issue for the dashboard.

    `count_after` is the current count; the other metrics describe the most recent update.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = (
            f"year bigint, month string, {ISSUE} string, count_before bigint,"
            " rows_removed bigint, rows_added bigint, count_after bigint"
        )
        self.table = VersionedTable(spark, f"{root}/monthly_summary", schema)

    def rebuild(self, incidents: DataFrame) -> None:
        """Recompute all counts from the full table."""
        self.table.replace(_net_counts(_entries(incidents, before="1")))

    def apply(self, plan: MergePlan, tag: str) -> None:
        """Apply a merge plan's changes to the counts, unless `tag` has already been applied."""
        if tag in self.table.tags():
            return
        current_counts = self.table.read().filter(F.col("count_after") > 0)
        entries = (
            _entries(current_counts, before="count_after")
            .union(_entries(plan.removed(), removed="1"))
            .union(_entries(plan.accepted, added="1"))
        )
        self.table.replace(_net_counts(entries), tag=tag)


def _entries(
    df: DataFrame, before: str = "0", removed: str = "0", added: str = "0"
) -> DataFrame:
    count_exprs = [f"{before} AS before", f"{removed} AS removed", f"{added} AS added"]
    return df.selectExpr(*SUMMARY_GROUP_KEYS, *count_exprs)


def _net_counts(entries: DataFrame) -> DataFrame:
    before = F.sum("before")
    removed = F.sum("removed")
    added = F.sum("added")
    return entries.groupBy(*SUMMARY_GROUP_KEYS).agg(
        before.alias("count_before"),
        removed.alias("rows_removed"),
        added.alias("rows_added"),
        (before - removed + added).alias("count_after"),
    )
