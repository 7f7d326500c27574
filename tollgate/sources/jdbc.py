"""Export tables to an external SQL database over JDBC and read them back."""

import logging
import math
import uuid
from collections.abc import Mapping
from contextlib import closing
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.session import is_local_mode, work_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tollgate.jdbc."

# Maximum number of concurrent connections, and rows per insert batch.
DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000"}
# Extra connections to an embedded database only add contention.
EMBEDDED_OPTIONS = {"numPartitions": "4"}

STAGING_SUFFIX = "_tollgate_staging"
# Dialects, as named in JDBC URLs: those that reject NaN and infinity, and their rename syntax.
FINITE_ONLY_DIALECTS = {
    "db2",
    "derby",
    "mariadb",
    "mysql",
    "oracle",
    "sqlserver",
    "teradata",
}
RENAME_STATEMENTS = {
    **dict.fromkeys(["db2", "derby"], "RENAME TABLE {old} TO {unqualified}"),
    **dict.fromkeys(
        ["clickhouse", "mariadb", "mysql", "teradata"], "RENAME TABLE {old} TO {new}"
    ),
    "sqlserver": "EXEC sp_rename '{old}', '{unqualified}'",
}
# Java time zone IDs that are equivalent to UTC.
UTC_NAMES = {"GMT", "UCT", "UTC", "Universal", "Z", "Zulu"}


def get_jdbc_config(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Return the JDBC URL and options from the session's `spark.tollgate.jdbc.*` settings."""
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" not in options:
        raise ValueError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    return options.pop("url"), options


def get_jdbc_config_or_embedded(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Like `get_jdbc_config`, but the URL is optional in local mode.

    Falls back to a new embedded Derby database, which needs no server. Other processes cannot
    access it, so the fallback is never used on a cluster.
    """
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None) or not is_local_mode(spark):
        return get_jdbc_config(spark)
    folder = urlparse(work_folder(spark, "database")).path
    return f"jdbc:derby:{folder};create=true", EMBEDDED_OPTIONS


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    attempts: int = 3,
) -> int:
    """Recreate a database table from `df` and return its new row count.

    `options` are Spark JDBC options, including credentials. Executors load a staging table in
    parallel, one transaction per task, and it is swapped in only if its row count matches. A failed
    export therefore preserves the old rows, and duplicates from a task retry trigger a re-export.
    """
    spark = df.sparkSession
    staging = table + STAGING_SUFFIX
    options = {**DEFAULT_OPTIONS, **(options or {})}
    if any(dtype.startswith("timestamp") for _, dtype in df.dtypes):
        _require_utc_executors(spark)
    export_df = nullify_unsupported_floats(df, url)
    expected_count = df.count()
    for _ in range(attempts):
        export_df.write.jdbc(url, staging, "overwrite", options)
        count_query = f"(SELECT COUNT(*) AS row_count FROM {staging}) counted"
        staged_count = int(
            spark.read.jdbc(url, count_query, properties=options).first()[0]
        )
        if staged_count == expected_count:
            empty_table_writer = export_df.limit(0).write.format("jdbc").mode("ignore")
            empty_table_writer.save(url=url, dbtable=table, **options)
            _execute_in_transaction(
                spark, url, options, swap_statements(url, staging, table)
            )
            return staged_count
        log.warning(
            "%s holds %d rows instead of %d", staging, staged_count, expected_count
        )
    raise RuntimeError(f"{staging} does not hold the {expected_count} exported rows")


def nullify_unsupported_floats(df: DataFrame, url: str) -> DataFrame:
    """Replace NaN and infinite values with null if the database dialect does not support them."""
    if _get_dialect(url) not in FINITE_ONLY_DIALECTS:
        return df
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {c: F.when(F.abs(c) < math.inf, F.col(c)) for c in float_columns}
    )


def swap_statements(url: str, staging: str, table: str) -> list[str]:
    """Return the SQL that replaces `table` with `staging`. The old table is dropped last."""
    template = RENAME_STATEMENTS.get(
        _get_dialect(url), "ALTER TABLE {old} RENAME TO {unqualified}"
    )
    backup_table = f"{table}_{uuid.uuid4().hex[:8]}"
    renames = [
        template.format(old=old, new=new, unqualified=new.rpartition(".")[2])
        for old, new in ((table, backup_table), (staging, table))
    ]
    return [*renames, f"DROP TABLE {backup_table}"]


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table in parallel, range-partitioned on the numeric or date/time column `split_by`."""
    options = {**DEFAULT_OPTIONS, **(options or {})}
    query = f'(SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}) extent'
    bounds = spark.read.jdbc(url, query, properties=options)
    lower, upper = bounds.select(
        [F.col(name).cast("string") for name in bounds.columns]
    ).first()
    if lower is not None:
        options |= {
            "partitionColumn": split_by,
            "lowerBound": lower,
            "upperBound": upper,
        }
    return spark.read.jdbc(url, table, properties=options)


def _get_dialect(url: str) -> str:
    return url.split(":")[1].lower()


def _require_utc_executors(spark: SparkSession) -> None:
    """Require UTC executors, as JDBC writes timestamps in the JVM time zone, not the session's."""
    probe_df = spark.range(spark.sparkContext.defaultParallelism)
    jvm_zone = F.reflect(F.lit("java.time.ZoneId"), F.lit("systemDefault"))
    zone_ids = {name for (name,) in probe_df.select(jvm_zone).distinct().collect()}
    if non_utc := sorted(
        name for name in zone_ids if name.removeprefix("Etc/") not in UTC_NAMES
    ):
        raise ValueError(
            f"times would shift in {non_utc}; run the JVMs with -Duser.timezone=UTC"
        )


def _execute_in_transaction(
    spark: SparkSession, url: str, options: Mapping[str, str], statements: list[str]
) -> None:
    """Execute statements on one connection, in a single transaction if the database supports it."""
    properties = spark._jvm.java.util.Properties()
    properties.update(
        {name: options[name] for name in options.keys() - DEFAULT_OPTIONS.keys()}
    )
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    ) as connection:
        supports_transactions = connection.getMetaData().supportsTransactions()
        connection.setAutoCommit(not supports_transactions)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            if supports_transactions:
                connection.commit()
        except Exception:
            if supports_transactions:
                connection.rollback()
            raise
