"""Exceptions raised when a batch is rejected.

These indicate problems with the data, so retrying the step will not help. Any other exception
is a runtime failure, and the run can be resumed.
"""


class BatchFailed(Exception):
    """A step rejected the batch, blocking all downstream steps."""

    outcome = "failed"


class ExtractFailed(BatchFailed):
    """The feed could not be fully extracted, for example because a page was missing or corrupt."""

    outcome = "extract_failed"


class BatchRejected(BatchFailed):
    """The extract is empty, or a required field has no value in any record."""

    outcome = "rejected"


class GateFailed(BatchFailed):
    """At least one check in the data quality suite did not pass."""

    outcome = "gate_failed"

    def __init__(self, failed_checks: list[str]) -> None:
        super().__init__(f"failed checks: {', '.join(failed_checks)}")
        self.failed_checks = failed_checks


class LoadRefused(BatchFailed):
    """The batch has not passed validation, or holds nulls that the table does not take."""

    outcome = "load_failed"
