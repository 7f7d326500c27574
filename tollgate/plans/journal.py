"""A persistent journal of the finished steps for each run date."""

from typing import Any

from pyspark.sql import SparkSession

from tollgate.sources.files import RecordLog
from tollgate.sources.zones import dated_folder

type Facts = dict[str, Any]


class StepJournal:
    """Writes one small checkpoint file per step, only after the step's output is complete.

    Output without a journal entry is treated as incomplete, so partial files are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, run_date: str) -> None:
        self.run_date = run_date
        self._entries = RecordLog(spark, dated_folder(root, "journal", run_date))

    def finished(self) -> dict[str, Facts]:
        """Return the results recorded since the last restart, keyed by step name."""
        return next(self._entries.newest_first(), {})

    def record(self, step: str, results: Facts) -> None:
        """Mark a step as finished and store its results."""
        self._entries.add({**self.finished(), step: results})

    def restart(self) -> None:
        """Reset progress so that the date reruns from its first step."""
        if self.finished():
            self._entries.add({})
