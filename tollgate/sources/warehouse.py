"""Warehouse tables: catalog tables backed by sorted Parquet files and loaded by full refresh."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.errors import LoadRefused
from tollgate.feeds.spec import TableSpec, to_ddl
from tollgate.operators.cleanse import conform_to_table
from tollgate.operators.layout import cluster_by_key
from tollgate.operators.quality import count_nulls
from tollgate.sources.files import qualify_path
from tollgate.sources.versioned import VersionedTable, TableCommit

DEFAULT_DATABASE = "tollgate"

# Optional row-level lineage column. It is stored in the data files but is not part of the table
# schema, so readers must request it explicitly.
ORIGIN = "_origin"


def refresh_table(df: DataFrame, table: str, root: str, tag: str = "") -> None:
    """Overwrite the catalog table "database.name", creating the database and table if needed.

    `df` is written to a new folder under `root` before the table location is updated. The table
    stays readable throughout, and a failed write leaves it unchanged. `tag` labels the commit.
    """
    spark = df.sparkSession
    versioned_table = VersionedTable(spark, _table_folder(root, table), df.schema)
    if (
        spark.catalog.tableExists(table)
        and spark.table(table).dtypes != df.drop(ORIGIN).dtypes
    ):
        raise TypeError(
            f"{table} has other columns; drop its catalog entry to change them"
        )
    versioned_table.replace(df, tag)
    _update_catalog_location(versioned_table, table, root)


def get_versioned_table(spark: SparkSession, table: str, root: str) -> VersionedTable:
    """Return a schema-agnostic handle for inspecting a table's commits and tags."""
    return VersionedTable(spark, _table_folder(root, table), StructType())


def read_stored_table(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Read the latest `refresh_table` output, even if the table is not in the session catalog."""
    commits = get_versioned_table(spark, table, root).writes()
    if not commits:
        raise FileNotFoundError(f"{table} has not been stored below {root}")
    return spark.read.parquet(commits[-1].folder).drop(ORIGIN)


def table_row_count(spark: SparkSession, table: str) -> DataFrame:
    """Return a catalog table's row count in a `row_count` column."""
    return spark.table(table).agg(F.count("*").alias("row_count"))


class WarehouseTable:
    """The target table for a feed, stored under `root`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        database: str = DEFAULT_DATABASE,
    ) -> None:
        self.spark = spark
        self.root = root
        self.spec = spec
        self.database = database
        self.name = f"{database}.{spec.name}"
        self.files = VersionedTable(
            spark, _table_folder(root, self.name), to_ddl(spec.columns)
        )
        self._last_load: tuple[list[TableCommit], int] | None = None

    def read(self, with_origin: bool = False) -> DataFrame:
        """Read the current rows without using the catalog. Empty before the first load.

        `with_origin` adds the `ORIGIN` column from the latest write, or nulls if it had none.
        """
        if with_origin:
            schema = to_ddl({**self.spec.columns, ORIGIN: "string"})
            return VersionedTable(self.spark, self.files.path, schema).read()
        return self.files.read()

    def row_count(self) -> int:
        """Return the row count, reusing the count cached by `load` if the table is unchanged."""
        if self._last_load:
            commits, cached_count = self._last_load
            if commits == self.files.writes():
                return cached_count
        return self.read().count()

    def load(self, batch_df: DataFrame) -> int:
        """Overwrite the table with a refined batch and return its new row count.

        Raises LoadRefused before writing if the batch has nulls and the table is not nullable.
        """
        null_counts = (
            {}
            if self.spec.nullable
            else count_nulls(batch_df.select(*self.spec.columns))
        )
        if null_counts:
            raise LoadRefused(
                f"{self.name} takes no nulls, but the batch has {null_counts}"
            )
        self.replace(batch_df)
        row_count = table_row_count(self.spark, self.name).first().row_count
        self._last_load = (self.files.writes(), row_count)
        return row_count

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `df`, using its schema and sort key and keeping any `ORIGIN`."""
        columns = self.spec.columns
        sort_key = self.spec.sort_key
        lineage_columns = [ORIGIN] if ORIGIN in df.columns else []
        sorted_df = cluster_by_key(
            df.select(*columns, *lineage_columns), sort_key, split_keys=True
        )
        on_null = "keep" if self.spec.nullable else "error"
        conformed_df = conform_to_table(sorted_df, columns, on_null, lineage_columns)
        refresh_table(
            conformed_df.select(*columns, *lineage_columns), self.name, self.root, tag
        )

    def adopt(self, path: str) -> None:
        """Register another loader's Parquet data as this table, without copying or modifying it."""
        self.files.adopt(path)
        self.register()

    def roll_back(self, steps: int = 1) -> None:
        """Roll back the last `steps` loads, for example after a bad batch passed validation."""
        self.files.restore(steps)
        self.register()

    def register(self) -> None:
        """Register the table in this session's catalog. Needed for non-persistent catalogs."""
        if not self.files.writes():
            self.files.replace(self.read())
        _update_catalog_location(self.files, self.name, self.root)


def _table_folder(root: str, table: str) -> str:
    if not re.fullmatch(r"\w+\.\w+", table, re.ASCII):
        raise ValueError(f"name a table as database.name, not {table!r}")
    return f"{root}/warehouse/{table.replace('.', '/')}"


def _update_catalog_location(
    versioned_table: VersionedTable, table: str, root: str
) -> None:
    spark = versioned_table.spark

    def build_location_clause(path: str) -> str:
        return (
            "LOCATION '" + re.sub(r"(['\\])", r"\\\1", qualify_path(spark, path)) + "'"
        )

    table_location = build_location_clause(versioned_table.writes()[-1].folder)
    fields = (field for field in versioned_table.schema if field.name != ORIGIN)
    columns_ddl = to_ddl(
        {field.name: field.dataType.simpleString() for field in fields}
    )
    database = table.split(".")[0]
    database_location = build_location_clause(f"{root}/warehouse/{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {database_location}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet {table_location}"
    )
    spark.sql(f"ALTER TABLE {table} SET {table_location}")
