"""Report tables that the daily job refreshes under stable names."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tollgate.analytics.counts import dashboard_cube
from tollgate.operators.quality import quality_report
from tollgate.sources.results import read_history
from tollgate.sources.warehouse import (
    WarehouseTable,
    refresh_table,
    get_versioned_table,
)


@dataclass(frozen=True)
class PublishedReports:
    """Two catalog tables for downstream consumers, each identified as "database.name".

    Each table is refreshed atomically, so a failed refresh leaves its previous version intact.

    Attributes:
        quality: Name of the table with the outcome of every validation run in the history.
        totals: Name of the table with the result of applying `summarise` to the warehouse table.
    """

    quality: str
    totals: str
    summarise: Callable[[DataFrame], DataFrame] = dashboard_cube

    def refresh(self, spark: SparkSession, table: WarehouseTable) -> None:
        """Refresh both reports, skipping the totals if they exist and `table` has not changed."""
        root = table.root
        refresh_table(quality_report(read_history(spark, root)), self.quality, root)
        source_version = " ".join(
            [table.name, *(write.folder for write in table.files.writes())]
        )
        is_current = (
            get_versioned_table(spark, self.totals, root).last_tag() == source_version
        )
        if not (is_current and spark.catalog.tableExists(self.totals)):
            refresh_table(
                self.summarise(table.read()), self.totals, root, tag=source_version
            )
