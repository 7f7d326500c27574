"""CLI command for running streaming jobs."""

from argparse import Action, Namespace

from pyspark.sql import SparkSession

from tollgate.cli.options import add_command, resolve_table, storage
from tollgate.streaming import activity, bursts, gate, ingest, reports
from tollgate.streaming.inbox import read_delivery_stream, read_raw_line_stream

JOBS = {
    "address_bursts": bursts.AddressBursts,
    "drop_redeliveries": ingest.LandNewRecords,
    "gated_publish": gate.GatedPublish,
    "hourly_issue_counts": activity.HourlyIssueCounts,
    "open_close_match": reports.OpenCloseMatchJob,
    "refine_raw_files": ingest.RefineRawFiles,
    "status_changes": reports.StatusChangesJob,
    "surge_alerts": activity.SurgeAlerts,
    "upsert_current": reports.LatestReportsJob,
}


def register(subparsers: Action) -> None:
    """Register the streaming subcommand."""
    parser = add_command(subparsers, stream, storage)
    parser.add_argument("name", choices=JOBS)
    parser.add_argument(
        "--inbox", help="where Parquet files of deliveries appear: ROOT/inbox"
    )
    parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in "1 minute"'
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new data since its last run, either once or on a trigger interval."""
    job_cls = JOBS[args.name]
    if job_cls is ingest.RefineRawFiles:
        job = job_cls(spark, args.root, args.feed)
        stream_df = read_raw_line_stream(spark, args.root)
    else:
        baseline_args = (
            [resolve_table(spark, args).read()]
            if job_cls is activity.SurgeAlerts
            else []
        )
        job = job_cls(spark, args.root, *baseline_args)
        stream_df = read_delivery_stream(spark, args.inbox or f"{args.root}/inbox")
    if args.every:
        job.start(stream_df, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream_df)
