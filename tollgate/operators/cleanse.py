"""Row-wise cleaning and casting. Chained calls plan as projections over the scan: no shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.parsing import parse_float, parse_time, parse_time_as
from tollgate.functions.periods import is_within_lookback, month_label_of


@dataclass(frozen=True)
class RefinementSpec:
    """Column transformations applied by `refine`.

    Attributes:
        columns: The output columns, in order. They may include the derived `year`, `month`
            and `month_num`.
        period_from: The source timestamp column for the derived columns.
        floats: Columns to cast to 32-bit floats.
        titles: Columns to convert to title case.
        timestamps: Columns to parse as timestamps.
        time_formats: Spark datetime patterns accepted in addition to ISO 8601.
        drop: Columns to drop.
        defaults: The string or numeric fill value for nulls, per column.
    """

    columns: Sequence[str]
    period_from: str
    floats: Sequence[str] = ()
    titles: Sequence[str] = ()
    timestamps: Sequence[str] = ()
    time_formats: Sequence[str] = ()
    drop: Sequence[str] = ()
    defaults: Mapping[str, str | float] = field(default_factory=dict)


def refine(df: DataFrame, spec: RefinementSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and cast raw records, producing one output row per input row.

    Columns in `keep`, such as the run date, pass through as leading columns. Supports streaming.
    """
    refined = (
        df.transform(drop_columns, spec.drop)
        .transform(parse_timestamps, spec.timestamps, also=spec.time_formats)
        .transform(derive_year, spec.period_from)
        .transform(month_label, spec.period_from)
        .transform(month_number, spec.period_from)
        .transform(cast_float, spec.floats)
        .transform(title_case, spec.titles)
    )
    for name, value in spec.defaults.items():
        fill_nulls = default_text if isinstance(value, str) else default_number
        refined = fill_nulls(refined, [name], value)
    return select_columns(refined, [*keep, *spec.columns])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select the given columns, in order."""
    return df.select(*cols)


def cast_float(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns to 32-bit floats without range checks. Unparseable strings become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_float(name)
                if dtypes[name] == "string"
                else F.col(name).try_cast("float")
            )
            for name in cols
        }
    )


def title_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Convert strings to title case without trimming. Only spaces delimit words."""
    return df.withColumns({name: F.initcap(name) for name in cols})


def parse_timestamps(
    df: DataFrame, cols: Iterable[str], fmt: str | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Parse columns as timestamps using `fmt` (default ISO 8601). Unparseable strings become null.

    Patterns in `also` are tried as fallbacks and must match exactly.
    """

    def parse_column(name: str) -> Column:
        primary = (
            F.try_to_timestamp(name, F.lit(fmt)) if fmt else _as_timestamp(df, name)
        )
        return F.coalesce(primary, *(parse_time_as(name, pattern) for pattern in also))

    return df.withColumns({name: parse_column(name) for name in cols})


def derive_year(df: DataFrame, col: str, out: str = "year") -> DataFrame:
    """Add the calendar year of a timestamp."""
    return df.withColumn(out, F.year(col))


def month_label(df: DataFrame, col: str, out: str = "month") -> DataFrame:
    """Add the month of a timestamp as a label such as "9.September"."""
    return df.withColumn(out, month_label_of(col))


def month_number(df: DataFrame, col: str, out: str = "month_num") -> DataFrame:
    """Add the month of a timestamp as a number from 1 to 12."""
    return df.withColumn(out, F.month(col))


def default_text(df: DataFrame, cols: Iterable[str], value: str) -> DataFrame:
    """Fill nulls with `value`. Empty strings are left unchanged."""
    return df.withColumns({name: F.coalesce(name, F.lit(value)) for name in cols})


def default_number(df: DataFrame, cols: Iterable[str], value: float = 0) -> DataFrame:
    """Fill nulls with `value`, preserving column types. Unlike `fillna`, leaves NaN unchanged."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value).cast(dtypes[name])) for name in cols}
    )


def filter_since(
    df: DataFrame, col: str, run_date: str | Column, days: int = 1
) -> DataFrame:
    """Keep rows timestamped strictly after the start of the day `days` days before `run_date`.

    `run_date` is a YYYYMMDD string or column. `col` may be an unparsed string column; it is
    returned unchanged, and rows where it is null or unparseable are dropped.
    """
    return df.filter(is_within_lookback(_as_timestamp(df, col), F.lit(run_date), days))


def conform_to_table(
    df: DataFrame,
    schema: Mapping[str, str],
    on_null: Literal["error", "keep"] = "error",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and cast columns by name to match a table schema, truncating timestamps to seconds.

    Parquet tables do not enforce NOT NULL, so by default a null fails the job at execution time.
    Columns in `keep` pass through as leading columns.
    """
    if on_null not in ("error", "keep"):
        raise ValueError(f"on_null must be 'error' or 'keep', not {on_null!r}")

    def conform_column(name: str, dtype: str) -> Column:
        value = F.col(name).cast(dtype)
        if dtype == "timestamp":
            value = F.date_trunc("second", value)
        if on_null == "error":
            value = F.coalesce(
                value, F.raise_error(f"the table takes no null in {name}")
            )
        return value.alias(name)

    return df.select(
        *keep, *[conform_column(name, dtype) for name, dtype in schema.items()]
    )


def _as_timestamp(df: DataFrame, name: str) -> Column:
    is_string = dict(df.dtypes)[name] == "string"
    return parse_time(name) if is_string else F.col(name).try_cast("timestamp")
