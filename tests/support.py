"""Helpers for building test data and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollgate.sources.datasets import SCHEMAS
from tollgate.sql_text import load_all_statements


def at(text: str) -> datetime:
    """Parse an ISO 8601 string and set its time zone to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def report(report_id: str | None = "TR1", **changes: Any) -> dict[str, Any]:
    """Build a raw record with valid defaults, overridden by `changes`."""
    return {
        "traffic_report_id": report_id,
        "published_date": "2023-09-29T14:05:09.250Z",
        "issue_reported": "MINOR CRASH",
        "location": "POINT (-105.5 43.25)",
        "latitude": "43.25",
        "longitude": "-105.5",
        "address": "ELM ST / OAK AVE",
        "traffic_report_status": "ARCHIVED",
        "traffic_report_status_date_time": "2023-09-29T15:00:00.750Z",
    } | changes


def make_incident(
    report_id: str, published: datetime, **changes: Any
) -> dict[str, Any]:
    """Build a warehouse table row with defaults overridden by `changes`."""
    return {
        "traffic_report_id": report_id,
        "published_date": published,
        "issue_reported": "Minor Crash",
        "latitude": 43.25,
        "longitude": -105.5,
        "address": "Elm St / Oak Ave",
        "traffic_report_status": "Archived",
        "traffic_report_status_date_time": published + timedelta(hours=1),
        "year": published.year,
        "month": f"{published.month}.{published:%B}",
    } | changes


def create_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, records, SCHEMAS["incident_reports"])


def create_warehouse_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, SCHEMAS["warehouse_incidents"])


def inject_task_failure(df: DataFrame, condition: str = "true") -> DataFrame:
    """Pass rows through unchanged, but fail any task that reads a row matching `condition`."""
    return df.where(
        f"assert_true(NOT ({condition}) OR rand() < 0, 'broken on purpose') IS NULL"
    )


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Iterable,
    dtype: str = "string",
) -> dict:
    """Apply a column function to `values` and return a mapping from input to output."""
    input_df = create_df(
        spark, [(value,) for value in values], f"value {dtype}"
    ).repartition(1)
    return dict(collect_rows(input_df.select("value", column_fn("value"))))


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = collect_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    return sizes[-1][0] / sum(size for (size,) in sizes)


def reference_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Compute a graph's connected components by merging sets one edge at a time."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert all(map(_is_close, got, want)), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `result_df` matches the output of the query's reference SQL on `data_dir`."""
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_query(load_all_statements()[query_name], data_dir),
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def as_utc(value: Any) -> Any:
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    def sort_key(value: Any) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    rows = zip(*[map(as_utc, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(got: Any, want: Any) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-8)
    return got == want
