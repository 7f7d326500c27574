"""Ingest a paginated JSON feed.

Executors fetch the pages and log every attempt. All downstream steps read the response log,
which has one row per attempt: `response_id`, `run_date`, `page_no`, `fetched_at`, `http_status`
and `body`. Only the latest response for each page is ingested.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.errors import ExtractFailed
from tollgate.functions.json_text import count_array_records, compact_json
from tollgate.functions.periods import run_start
from tollgate.operators.layout import REQUEST_CAP
from tollgate.session import work_folder
from tollgate.sources.endpoint import Endpoint, Fetch, http_get
from tollgate.sources.zones import RAW, overwrite_date_partitions, scan_raw_json

PAGES_PER_TASK = 64
# Broadcasting the dates and ids of this many responses takes a few tens of megabytes.
MAX_BROADCAST_RETRIES = 1_000_000

# Replaced in a feed's URL with the day before the run date, for server-side filtering.
SINCE_PLACEHOLDER = "{since}"

_PLACEHOLDER_RUN_DATE = "19700101"
_FETCHED_SCHEMA = (
    "response_id long, page_no long, fetched_at timestamp, http_status int, body string,"
    " requested int, received int"
)

# Maps each run date to its landed record count, or to the error that prevented landing.
type Landings = dict[str, int | ExtractFailed]


def fetch_responses(
    spark: SparkSession, endpoint: Endpoint, run_date: str, connections: int = 8
) -> DataFrame:
    """Fetch the entire feed over parallel connections and return the response log.

    The feed's length is unknown, so it is fetched in batches until a page is empty or out of
    retries. Each batch runs one task per connection, with at most PAGES_PER_TASK pages per task.
    Batches are written to storage, so losing an executor reruns only one such task and downstream
    steps never refetch the feed.
    """
    since_date = run_start(run_date).date() - timedelta(days=1)
    endpoint = replace(
        endpoint, url=endpoint.url.replace(SINCE_PLACEHOLDER, since_date.isoformat())
    )
    batch_size = connections * PAGES_PER_TASK

    def fetch_pages(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for page in pdf["id"].tolist():
                for response in endpoint.responses(
                    range(page, page + batch_size, connections)
                ):
                    yield pd.DataFrame([response])

    folder = work_folder(spark, "responses")
    reader = spark.read.schema(_FETCHED_SCHEMA)
    for start in itertools.count(0, batch_size):
        start_pages = spark.range(start, start + connections, numPartitions=connections)
        start_pages.mapInPandas(fetch_pages, _FETCHED_SCHEMA).write.parquet(
            f"{folder}/{start}"
        )
        batch = reader.parquet(f"{folder}/{start}")
        if (
            batch.where(F.col("received").between(1, F.col("requested"))).count()
            < batch_size
        ):
            break
    responses = reader.parquet(folder, recursiveFileLookup=True)
    _validate_page_sizes(responses)
    return responses.withColumn("run_date", F.lit(run_date))


def read_feed(
    spark: SparkSession,
    url: str,
    schema: str | StructType | None = None,
    page_size: int = Endpoint.page_size,
    max_rows: int | None = None,
    connections: int = 8,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Read a feed's records ad hoc, outside the daily job. See `Endpoint` for the arguments."""
    root = work_folder(spark, "feed")
    endpoint = Endpoint(url, page_size, max_rows, fetch=fetch)
    responses = fetch_responses(spark, endpoint, _PLACEHOLDER_RUN_DATE, connections)
    get_landed_row_count(
        land_responses(responses, root, [_PLACEHOLDER_RUN_DATE]), _PLACEHOLDER_RUN_DATE
    )
    return scan_raw_json(spark, root, _PLACEHOLDER_RUN_DATE, schema)


def page_outcomes(responses: DataFrame) -> DataFrame:
    """Return each page's response counts and its latest response's record count (null if invalid).

    A response is valid if its status is 200 and its body is a complete JSON array of objects.
    Bodies are validated map-side, so only a few numbers per page are shuffled. If the log already
    has a `received` column, the bodies are not read.
    """
    parsed_count = F.when(F.col("http_status") == 200, count_array_records("body"))
    record_count = (
        F.col("received") if "received" in responses.columns else parsed_count
    )
    return (
        responses.withColumn("records", record_count)
        .groupBy("run_date", "page_no")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.isnull("records")).alias("bad_responses"),
            F.max_by("records", _response_order_key()).alias("records"),
        )
    )


def audit_fetches(responses: DataFrame, cap: int = REQUEST_CAP) -> DataFrame:
    """Report whether the feed was fetched completely for each run date.

    `at_cap` flags dates where a single request limited to `cap` records could silently truncate.
    """
    bad_pages = F.count_if(F.isnull("records"))
    record_count = F.coalesce(F.sum("records"), F.lit(0))
    return (
        page_outcomes(responses)
        .groupBy("run_date")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("bad_responses").alias("bad_responses"),
            F.count("*").alias("page_count"),
            F.count_if(F.col("responses") > 1).alias("retried_pages"),
            bad_pages.alias("bad_pages"),
            record_count.alias("record_count"),
            (bad_pages == 0).alias("is_complete"),
            (record_count >= cap).alias("at_cap"),
        )
    )


def land_responses(
    responses: DataFrame, root: str, run_dates: Sequence[str] | None = None
) -> Landings:
    """Land the responses for `run_dates` (default: all) in the raw zone, in two passes.

    A date with an invalid page is skipped, leaving any earlier output intact. Each page is written
    as one line, preserving all keys and the original number formatting.
    """
    if run_dates is not None:
        responses = responses.where(F.col("run_date").isin(*run_dates))
    audit_rows = audit_fetches(responses).collect()
    if complete_rows := [row for row in audit_rows if row.is_complete]:
        _land_last_responses(responses, root, complete_rows)

    results: Landings = dict.fromkeys(
        run_dates or (), ExtractFailed("the feed gave no response")
    )
    for row in audit_rows:
        error = ExtractFailed(f"{row.bad_pages} of {row.page_count} pages are bad")
        results[row.run_date] = row.record_count if row.is_complete else error
    return results


def get_landed_row_count(results: Landings, run_date: str) -> int:
    """Return the number of records landed for `run_date`, or raise its ExtractFailed."""
    result = results[run_date]
    if isinstance(result, ExtractFailed):
        raise result
    return result


def _land_last_responses(
    responses: DataFrame, root: str, audit_rows: Sequence[Row]
) -> None:
    """Write each page's latest response to the raw zone.

    Retries are rare, so a broadcast anti-join can drop superseded responses without shuffling the
    response bodies.
    """
    pages = responses.where(
        F.col("run_date").isin([row.run_date for row in audit_rows])
    )
    if retry_count := sum(row.responses - row.page_count for row in audit_rows):
        join_keys = ["run_date", "response_id"]
        latest_id = F.max_by("response_id", _response_order_key()).alias("response_id")
        latest_responses = pages.groupBy("run_date", "page_no").agg(latest_id)
        superseded = pages.select(*join_keys).join(latest_responses, join_keys, "anti")
        if retry_count <= MAX_BROADCAST_RETRIES:
            superseded = F.broadcast(superseded)
        pages = pages.join(superseded, join_keys, "anti")
    overwrite_date_partitions(
        pages.select("run_date", compact_json("body").alias("value")), root, RAW, "text"
    )


def _validate_page_sizes(responses: DataFrame) -> None:
    """Reject oversized pages, which would overlap, and short non-final pages, which leave gaps."""
    received = F.col("received")
    requested = F.col("requested")
    page_no = F.col("page_no")
    first_oversized, first_short, last_nonempty = responses.agg(
        F.min(F.when(received > requested, page_no)),
        F.min(F.when(received < requested, page_no)),
        F.max(F.when(received > 0, page_no)),
    ).first()
    if first_oversized is not None:
        raise ExtractFailed(
            f"page {first_oversized} is longer than requested; check the URL's limit"
        )
    if None not in (first_short, last_nonempty) and first_short < last_nonempty:
        raise ExtractFailed(
            f"page {first_short} is short but not the last; lower the page size"
        )


def _response_order_key() -> Column:
    return F.struct("fetched_at", "response_id")
