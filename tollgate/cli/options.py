"""Shared CLI options and helpers that resolve them to tables, extracts and sources."""

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tollgate.feeds.spec import load_feed
from tollgate.functions.periods import run_start
from tollgate.plans.extracts import (
    Extract,
    LiveFeed,
    DataFrameSource,
    ResponseLogSource,
)
from tollgate.sources.endpoint import Endpoint
from tollgate.sources.warehouse import DEFAULT_DATABASE, WarehouseTable
from tollgate.sources.zones import scan_raw_json

# Exit code for a rejected batch. Unlike a crash, this failure is not retryable.
EXIT_BATCH_FAILED = 3

type Command = Callable[[SparkSession, Namespace], int | None]
type Options = Callable[[ArgumentParser], None]


def add_command(
    subparsers: Action, command: Command, *options: Options
) -> ArgumentParser:
    """Register a function as a subcommand of the same name, using its docstring as help text."""
    summary = command.__doc__
    parser = subparsers.add_parser(command.__name__, help=summary, description=summary)
    parser.set_defaults(command=command)
    for add_options in options:
        add_options(parser)
    return parser


def run_date(text: str) -> str:
    """Validate a date in YYYYMMDD format and return it unchanged."""
    run_start(text)
    return text


def run_time(text: str) -> datetime:
    """Parse "now" or an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC, microsecond=0)


def storage(parser: ArgumentParser) -> None:
    """Add options for the storage root, feed and catalog database."""
    parser.add_argument(
        "--root", required=True, help="the folder or URI of zones and tables"
    )
    parser.add_argument(
        "--feed", type=load_feed, default="incidents", help="a name or TOML file"
    )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="the catalog database"
    )


def dated(parser: ArgumentParser) -> None:
    """Add the required --run-date option."""
    parser.add_argument("--run-date", required=True, type=run_date, metavar="YYYYMMDD")


def timed(parser: ArgumentParser) -> None:
    """Add --run-time, which identifies an attempt so its check results are stored separately."""
    parser.add_argument("--run-time", type=run_time, help='an ISO 8601 time or "now"')


def source(parser: ArgumentParser) -> None:
    """Add options that select and configure the extract source."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="the feed's URL, with {offset} and {limit} in it"
    )
    source_group.add_argument(
        "--responses", help="a Parquet log of the feed's responses"
    )
    source_group.add_argument("--records", help="a Parquet table of raw records")
    parser.add_argument("--page-size", type=int, default=Endpoint.page_size)
    parser.add_argument(
        "--max-rows", type=int, help="fail if the feed has more records than this"
    )
    parser.add_argument("--connections", type=int, default=LiveFeed.connections)


def output(parser: ArgumentParser) -> None:
    """Add the --output option for the result path."""
    parser.add_argument(
        "--output", help="a new Parquet folder; otherwise a preview is printed"
    )


def resolve_table(spark: SparkSession, args: Namespace) -> WarehouseTable:
    """Return the warehouse table specified by the `storage` options."""
    return WarehouseTable(spark, args.root, args.feed.table, args.database)


def resolve_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the raw extract specified by the `storage` and `dated` options."""
    raw_df = scan_raw_json(spark, args.root, args.run_date, args.feed.raw_schema)
    return raw_df.select(*args.feed.raw_fields)


def resolve_source(spark: SparkSession, args: Namespace) -> Extract:
    """Return the extract source specified by the `source` options."""
    if args.url:
        return LiveFeed(
            Endpoint(args.url, args.page_size, args.max_rows), args.connections
        )
    if args.responses:
        return ResponseLogSource(spark.read.parquet(args.responses))
    return DataFrameSource(spark.read.parquet(args.records))


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write the result to Parquet if --output is set; otherwise print a preview."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
