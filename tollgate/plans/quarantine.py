"""Load valid rows into the warehouse and quarantine the rest, instead of rejecting the batch."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.feeds.spec import FeedSpec, to_ddl
from tollgate.functions.text import concat_matching_names
from tollgate.operators.cleanse import conform_to_table, refine
from tollgate.session import materialize
from tollgate.sources.versioned import VersionedTable
from tollgate.sources.warehouse import ORIGIN, WarehouseTable
from tollgate.sources.zones import dated_folder

REPLAYED = "replayed"


def is_valid_row() -> Column:
    """Return a predicate matching rows in which `refine_and_flag_nulls` found no nulls."""
    return F.col("null_columns") == ""


def refine_and_flag_nulls(raw_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Refine raw records to the table's schema and list each row's null fields in `null_columns`.

    Rows with nulls retain their original values in `raw`. Columns other than the feed's raw fields
    are passed through. The result is materialized, as both valid and invalid rows are read from it.
    """
    extra_cols = [name for name in raw_df.columns if name not in feed.raw_fields]
    passthrough_cols = [*extra_cols, "raw"]
    refined_df = refine(
        raw_df.withColumn("raw", F.struct(*feed.raw_fields)),
        feed.refinement,
        passthrough_cols,
    )
    null_col_names = concat_matching_names(
        {name: F.isnull(name) for name in feed.table.columns}
    )
    return materialize(
        conform_to_table(
            refined_df, feed.table.columns, on_null="keep", keep=passthrough_cols
        )
        .withColumn("null_columns", null_col_names)
        .withColumn("raw", F.when(~is_valid_row(), F.col("raw")))
    )


def load_with_quarantine(
    raw_df: DataFrame, feed: FeedSpec, table: WarehouseTable, run_date: str
) -> DataFrame:
    """Overwrite the table with the valid rows, and quarantine and return the invalid rows.

    The date's quarantine is written first, so no row is ever missing from both tables.
    """
    flagged_df = refine_and_flag_nulls(raw_df, feed)
    quarantine = get_quarantine_table(feed, table, run_date)
    quarantine.replace(flagged_df.filter(~is_valid_row()))
    table.replace(flagged_df.filter(is_valid_row()))
    return quarantine.read()


def replay_quarantine(
    feed: FeedSpec, table: WarehouseTable, run_date: str
) -> DataFrame:
    """Reprocess a date's quarantined rows with the current feed rules; return those still invalid.

    Rows that are now valid are added to the table with `REPLAYED` as their origin. The remaining
    rows are staged first, and their path is stored in the table's commit tag. That write is the
    replay's commit point: if the replay is interrupted after it, the next one completes it without
    inserting duplicates.
    """
    quarantine = get_quarantine_table(feed, table, run_date)
    _complete_replay(quarantine, table)
    flagged_df = refine_and_flag_nulls(quarantine.read().select("raw.*"), feed)
    valid_df = flagged_df.filter(is_valid_row()).select(*feed.table.columns)
    if valid_df.isEmpty():
        quarantine.replace(flagged_df)
    else:
        remainder_path = f"{quarantine.path}/data/remainder_{uuid.uuid4().hex}"
        flagged_df.filter(~is_valid_row()).write.parquet(remainder_path)
        replayed_df = valid_df.withColumn(ORIGIN, F.lit(REPLAYED))
        combined_df = table.read(with_origin=True).unionByName(replayed_df)
        table.replace(combined_df, tag=_replay_tag_prefix(quarantine) + remainder_path)
        _complete_replay(quarantine, table)
    return quarantine.read()


def get_quarantine_table(
    feed: FeedSpec, table: WarehouseTable, run_date: str
) -> VersionedTable:
    """Return the table of a date's quarantined rows, with raw values and null column names."""
    schema = f"raw struct<{feed.raw_schema}>, {to_ddl(feed.table.columns)}, null_columns string"
    folder = dated_folder(table.root, f"quarantine/{table.name}", run_date)
    return VersionedTable(table.spark, folder, schema)


def _replay_tag_prefix(quarantine: VersionedTable) -> str:
    return f"replay of {[write.folder for write in quarantine.writes()]} leaves "


def _complete_replay(quarantine: VersionedTable, table: WarehouseTable) -> None:
    prefix = _replay_tag_prefix(quarantine)
    if tag := next((tag for tag in table.files.tags() if tag.startswith(prefix)), None):
        quarantine.adopt(tag.removeprefix(prefix))
