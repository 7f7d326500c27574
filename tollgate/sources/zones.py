"""The raw and refined zones, partitioned by run date. Rerunning a date overwrites its partition.

    <root>/raw/run_date=20240131/        JSON, as received from the feed
    <root>/refined/run_date=20240131/    typed and cleaned Parquet

Streaming jobs add a subfolder per micro-batch, so partitions are always read recursively.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tollgate.functions.json_text import (
    is_json_blank,
    parse_records,
    quote_numbers,
    unquote_numbers,
)
from tollgate.functions.periods import run_start
from tollgate.session import materialize
from tollgate.sources.files import list_child_names, qualify_path

RAW, REFINED = "raw", "refined"

# By default the JSON writer truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def dated_folder(root: str, zone: str, run_date: str) -> str:
    """Return the partition path for a run date. Raises if the date is invalid."""
    run_start(run_date)
    return f"{root}/{zone}/run_date={run_date}"


def list_run_dates(spark: SparkSession, root: str, zone: str) -> list[str]:
    """List the run dates that have a partition in a zone."""
    names = list_child_names(spark, f"{root}/{zone}")
    return [
        name.removeprefix("run_date=") for name in names if name.startswith("run_date=")
    ]


def run_date_of_file() -> Column:
    """Extract the run date from a row's source file path. Filtering on it prunes whole files."""
    path_suffix = F.substring_index("_metadata.file_path", "/run_date=", -1)
    return F.substring_index(path_suffix, "/", 1).alias("run_date")


def run_dates_of(df: DataFrame) -> list[str]:
    """Return the sorted distinct run dates. Safe to collect, as there is at most one per day."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def materialize_by_date(df: DataFrame) -> DataFrame:
    """Materialize `df` partitioned by `run_date`, so that single-date jobs avoid a full scan."""
    return materialize(df, "dated", partition_by=["run_date"])


def land_raw(df: DataFrame, root: str, run_date: str) -> int:
    """Overwrite a date's raw partition with `df` as JSON Lines and return the row count."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.options(**JSON_OPTIONS).json(
        dated_folder(root, RAW, run_date), "overwrite"
    )
    return observation.get["rows"]


def write_refined(df: DataFrame, root: str, run_date: str) -> None:
    """Overwrite a date's refined partition with `df`."""
    df.write.parquet(dated_folder(root, REFINED, run_date), "overwrite")


def overwrite_date_partitions(
    df: DataFrame, root: str, zone: str, file_format: str, run_dates: Iterable[str] = ()
) -> None:
    """Overwrite every `run_date` partition present in `df`, in one job with no shuffle.

    Dynamic partition overwrite only touches dates that have rows. Any of `run_dates` without
    rows are emptied afterwards so that they do not keep stale data from an earlier run.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.collect_set("run_date").alias("dates"))
    writer = observed_df.write.options(partitionOverwriteMode="dynamic", **JSON_OPTIONS)
    writer.save(f"{root}/{zone}", file_format, "overwrite", partitionBy="run_date")
    for run_date in set(run_dates) - set(observation.get["dates"]):
        empty_df = df.drop("run_date").limit(0)
        empty_df.write.save(
            dated_folder(root, zone, run_date), file_format, "overwrite"
        )


def restore_raw_files(archive_df: DataFrame, root: str) -> None:
    """Restore archived lines to the raw zone from the `run_date` and `line_text` columns."""
    overwrite_date_partitions(
        archive_df.select("run_date", "line_text"), root, RAW, "text"
    )


def scan_raw_json(
    spark: SparkSession,
    root: str,
    run_date: str,
    schema: str | StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read one date's raw files with Spark's built-in JSON reader, the fastest option.

    A line may hold a record or an array of records; use `multi_line` for pretty-printed files.
    A truncated line yields a row of nulls. Without `schema`, inference takes an extra pass.
    """
    folder = dated_folder(root, RAW, run_date)
    return spark.read.json(
        folder, schema=schema, multiLine=multi_line, recursiveFileLookup=True
    )


def scan_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole raw zone as text, one row per line, with `run_date` and `value` columns."""
    return scan_zone(spark, root, RAW, "value string", "text")


def parse_raw_lines(
    lines_df: DataFrame, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse possibly malformed JSON lines into records with the names and types in `fields`.

    An object yields one row, an array of objects one per element, and a blank line none. Any other
    line yields a row of nulls with the full line in `corrupt_text`. Supports streaming DataFrames.
    The columns in `keep` are passed through to every row produced from a line.
    """
    record_schema = StructType([StructField(name, StringType()) for name in fields])
    parsed_df = lines_df.filter(~is_json_blank("value")).withColumn(
        "records", parse_records(quote_numbers("value"), record_schema)
    )
    corrupt_text = F.when(F.isnull("records"), F.col("value")).alias("corrupt_text")
    exploded_df = parsed_df.select(
        "run_date", *keep, "records", corrupt_text
    ).withColumn(
        "record",
        F.explode(F.coalesce("records", F.array(F.lit(None).cast(record_schema)))),
    )
    typed_columns = [
        unquote_numbers(F.col("record")[name]).try_cast(dtype).alias(name)
        for name, dtype in fields.items()
    ]
    return exploded_df.select("run_date", *keep, *typed_columns, "corrupt_text")


def scan_refined(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Read one date's refined batch using the schema it was written with."""
    return spark.read.parquet(
        dated_folder(root, REFINED, run_date), recursiveFileLookup=True
    )


def scan_zone(
    spark: SparkSession,
    root: str,
    zone: str,
    schema: str,
    file_format: str | None = None,
) -> DataFrame:
    """Read all partitions of a zone, with `run_date` as the first column."""
    if not list_run_dates(spark, root, zone):
        return spark.createDataFrame([], f"run_date string, {schema}")
    file_format = file_format or ("json" if zone == RAW else "parquet")
    df = spark.read.load(
        f"{root}/{zone}", file_format, schema, recursiveFileLookup=True
    )
    return df.select(run_date_of_file(), "*")


def discover_batch(
    spark: SparkSession,
    prefix: str,
    pattern: str,
    schema: str | StructType | None = None,
) -> DataFrame:
    """Recursively read Parquet files whose path relative to `prefix` contains a `pattern` match.

    Unlike a file name glob, the regex also matches folder names. Only matching files are opened.
    """
    return read_files(spark, prefix, find_files(spark, prefix, pattern), schema)


def find_files(spark: SparkSession, prefix: str, pattern: str) -> list[str]:
    """List the files that `discover_batch` reads, as paths relative to `prefix`."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    prefix_depth = len(re.split("/+", qualify_path(spark, prefix).rstrip("/")))
    paths = map(unquote, reader.format("binaryFile").load(prefix).inputFiles())
    relative_paths = (re.split("/+", path, maxsplit=prefix_depth)[-1] for path in paths)
    matches = sorted(path for path in relative_paths if re.search(pattern, path))
    if not matches:
        raise FileNotFoundError(f"no Parquet file below {prefix} matches {pattern!r}")
    return matches


def read_files(
    spark: SparkSession,
    prefix: str,
    names: Iterable[str],
    schema: str | StructType | None = None,
) -> DataFrame:
    """Read the named Parquet files under `prefix`, escaping any glob characters in their paths."""
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{prefix}/{name}") for name in names
    ]
    return spark.read.load(escaped_paths, "parquet", schema)
