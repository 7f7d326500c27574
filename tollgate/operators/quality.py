"""Data quality checks, and the quality gate that decides whether a batch may be loaded.

A suite of any size runs in a single scan. Schema checks read no data, and row-level checks are
computed as counters in one aggregation.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any, ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.text import concat_sorted

CHECK_COLUMNS = {
    "expectation": "string",
    "column_name": "string",
    "success": "boolean",
    "expected": "string",
    "observed": "string",
    "element_count": "bigint",
    "unexpected_count": "bigint",
    "unexpected_percent": "double",
}
RESULT_COLUMNS = {
    "run_id": "string",
    "run_time": "timestamp",
    "suite": "string",
    **CHECK_COLUMNS,
}


class SchemaCheckResult(NamedTuple):
    """The result of a check evaluated from the schema alone."""

    success: bool
    observed: str


MISSING_COLUMN = SchemaCheckResult(False, "missing")


class Check(Protocol):
    """A single data quality expectation for a batch."""

    expectation: ClassVar[str]
    column: str | None
    expected: str

    def inspect(self, dtypes: Mapping[str, str]) -> SchemaCheckResult | Column:
        """Return a result based on the column types, or a predicate that matches invalid rows."""


@dataclass(frozen=True)
class ColumnSet:
    """Check that the batch has these columns in any order, and if `exact`, no others."""

    columns: Sequence[str]
    exact: bool = True
    expectation: ClassVar[str] = "column_set"
    column: ClassVar[None] = None

    @property
    def expected(self) -> str:
        return ",".join(sorted(self.columns))

    def inspect(self, dtypes: Mapping[str, str]) -> SchemaCheckResult:
        expected, actual = set(self.columns), set(dtypes)
        return SchemaCheckResult(
            expected == actual if self.exact else expected <= actual,
            ",".join(sorted(actual)),
        )


@dataclass(frozen=True)
class ColumnType:
    """Check that a column has exactly the expected type, in `DataFrame.dtypes` format."""

    column: str
    expected: str
    expectation: ClassVar[str] = "column_type"

    def inspect(self, dtypes: Mapping[str, str]) -> SchemaCheckResult:
        if self.column not in dtypes:
            return MISSING_COLUMN
        return SchemaCheckResult(
            dtypes[self.column] == self.expected, dtypes[self.column]
        )


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls. Empty strings and NaN do not count as null."""

    column: str
    expectation: ClassVar[str] = "not_null"
    expected: ClassVar[str] = "0"

    def inspect(self, dtypes: Mapping[str, str]) -> SchemaCheckResult | Column:
        return F.isnull(self.column) if self.column in dtypes else MISSING_COLUMN


CHECK_KINDS = {cls.expectation: cls for cls in (ColumnSet, ColumnType, NotNull)}


def expect_column_set(cols: Iterable[str], exact: bool = True) -> Check:
    """Expect these columns in any order, and if `exact`, no others."""
    return ColumnSet(list(cols), exact)


def expect_column_type(col: str, dtype: str) -> Check:
    """Expect a column to have exactly this type."""
    return ColumnType(col, dtype)


def expect_not_null(col: str) -> Check:
    """Expect a column to contain no nulls."""
    return NotNull(col)


@dataclass(frozen=True)
class Suite:
    """A named list of checks."""

    name: str
    checks: Sequence[Check]

    def to_dict(self) -> dict[str, Any]:
        """Convert the suite to a JSON-serializable dict."""
        checks = [
            {"expectation": check.expectation, **asdict(check)} for check in self.checks
        ]
        return {"name": self.name, "checks": checks}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "Suite":
        """Build a suite from the output of `to_dict`."""
        entries = [dict(entry) for entry in data["checks"]]
        checks = [CHECK_KINDS[entry.pop("expectation")](**entry) for entry in entries]
        return cls(data["name"], checks)


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check, passed or failed. A check on a missing column fails.

    With `by`, each group is validated as a separate batch that excludes the grouping columns.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in by}
    rows, counters = [], []
    for check in checks:
        row = dict(
            expectation=check.expectation,
            column_name=check.column,
            expected=check.expected,
        )
        result = check.inspect(dtypes)
        if isinstance(result, SchemaCheckResult):
            rows.append(row | result._asdict())
        else:
            rows.append(row | {"counter": len(counters)})
            counters.append(F.count_if(result))

    check_structs = F.from_json(
        F.lit(json.dumps(rows)),
        "array<struct<expectation string, column_name string, expected string,"
        " success boolean, observed string, counter int>>",
    )
    counts = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.array(*counters).cast("array<bigint>").alias("counters"),
    )
    unexpected_count = F.get("counters", "counter")
    return counts.select("*", F.inline(check_structs)).select(
        *by,
        "expectation",
        "column_name",
        F.coalesce("success", unexpected_count == 0).alias("success"),
        "expected",
        F.coalesce("observed", unexpected_count.cast("string")).alias("observed"),
        F.when(F.isnotnull("counter"), F.col("rows")).alias("element_count"),
        unexpected_count.alias("unexpected_count"),
        F.try_divide(unexpected_count * 100.0, "rows").alias("unexpected_percent"),
    )


def run_suite(
    df: DataFrame, suite: Suite, run_id: str, run_time: datetime
) -> DataFrame:
    """Validate a batch and return the results with run metadata, in the history table's schema.

    The result is lazy. Materialize it before running several actions, or each rescans the batch.
    """
    metadata = {
        "run_id": F.lit(run_id),
        "run_time": F.lit(run_time),
        "suite": F.lit(suite.name),
    }
    return (
        evaluate_checks(df, suite.checks).withColumns(metadata).select(*RESULT_COLUMNS)
    )


def has_passed() -> Column:
    """Return true for passed checks. A null `success` means an error and counts as a failure."""
    return F.col("success").eqNullSafe(True)


def check_label() -> Column:
    """Name a result's check, as in "not_null:address" or "column_set"."""
    return F.concat_ws(":", "expectation", "column_name")


def failed_expectations(results: DataFrame) -> DataFrame:
    """Return the distinct unsuccessful results, with a `verdict` of "failed" or "errored"."""
    verdict = (
        F.when(F.isnull("success"), "errored").otherwise("failed").alias("verdict")
    )
    columns = [verdict if name == "success" else name for name in results.columns]
    return results.filter(~has_passed()).select(*columns).distinct()


def quality_gate(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `batch_success` for each batch, which is true if no check failed."""
    return results.groupBy(*by).agg(
        (F.count_if(~has_passed()) == 0).alias("batch_success")
    )


def quality_report(history: DataFrame) -> DataFrame:
    """Summarise every stored run, passed or failed, for a report page or a notification.

    Duplicate results for a check count once, and the check passes only if all of them passed.
    """
    checks = history.groupBy("run_id", "suite", "expectation", "column_name").agg(
        F.min("run_time").alias("run_time"), F.bool_and(has_passed()).alias("ok")
    )
    has_failed = ~F.col("ok")
    return checks.groupBy("run_id", "suite").agg(
        F.min("run_time").alias("run_time"),
        F.count("*").alias("evaluated"),
        F.count_if("ok").alias("passed"),
        F.count_if(has_failed).alias("failed"),
        (F.count_if("ok") * 100.0 / F.count("*")).alias("success_percent"),
        F.bool_and("ok").alias("success"),
        concat_sorted(F.when(has_failed, check_label())).alias("failed_checks"),
    )


def find_all_null_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Return the columns in `cols` that are null in every row, or all of them if `df` is empty."""
    has_value = df.select(*[F.isnotnull(name).alias(name) for name in cols])
    candidates = list(cols)
    # Each scan stops at the first row with a non-null value in any candidate column, so a healthy
    # batch is barely read and only the last iteration can be a full scan with no match.
    while candidates and (
        row := has_value.filter(reduce(or_, map(F.col, candidates))).first()
    ):
        candidates = [name for name in candidates if not row[name]]
    return candidates


def count_nulls(df: DataFrame) -> dict[str, int]:
    """Return null counts by column, omitting columns with no nulls.

    Filter pushdown lets a Parquet scan skip row groups whose statistics show no nulls.
    """
    is_null = [F.isnull(name) for name in df.columns]
    counts = df.filter(reduce(or_, is_null)).agg(*map(F.count_if, is_null)).first()
    return {
        name: count for name, count in zip(df.columns, counts, strict=True) if count
    }
