"""Run the feed's batch jobs, reports and streaming jobs. Configure Spark through spark-submit."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tollgate.cli import batch, reports, streams
from tollgate.cli.options import EXIT_BATCH_FAILED
from tollgate.errors import BatchFailed
from tollgate.session import build_session, scratch_space

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = ArgumentParser(prog="tollgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (batch, reports, streams):
        module.register(subparsers)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    args = parser.parse_args(argv)
    if args.command is None:
        reports.list_queries()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tollgate").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_space(spark):
            return args.command(spark, args) or 0
    except BatchFailed as exc:
        log.error("%s: %s", exc.outcome, exc)
        return EXIT_BATCH_FAILED
