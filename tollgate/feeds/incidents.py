"""Configuration and shared constants for the road incident feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tollgate.feeds.spec import to_ddl, load_feed
from tollgate.operators.cleanse import refine

INCIDENTS = load_feed("incidents")

RAW_FIELDS = list(INCIDENTS.raw_fields)
REFINED_COLUMNS = list(INCIDENTS.refinement.columns)
REFINED_SCHEMA = to_ddl(
    {
        **INCIDENTS.table.columns,
        "latitude": "float",
        "longitude": "float",
        "year": "int",
    }
)
# Each live feed delivery is a complete version of a report plus its arrival metadata.
DELIVERY_SCHEMA = f"delivery_id bigint, received_at timestamp, {INCIDENTS.raw_schema}"

ID = "traffic_report_id"
PUBLISHED = "published_date"
ISSUE = "issue_reported"
ADDRESS = "address"
STATUS = "traffic_report_status"
STATUS_TIME = "traffic_report_status_date_time"

# Refined status values for open and cleared reports, respectively.
ACTIVE = "Active"
ARCHIVED = "Archived"


def refine_reports(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Refine raw incident records, passing through `keep` as the leading columns."""
    return refine(raw_df, INCIDENTS.refinement, keep)
