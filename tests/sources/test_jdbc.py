"""JDBC tests against an embedded Derby database running in the Spark driver JVM."""

import math

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import at, create_df, collect_rows
from tollgate.session import default_settings
from tollgate.sources import jdbc

SCHEMA = "id bigint, text string, time timestamp, number double"
ROWS = [
    (1, "ñ \U0001f6a7 " * 20_000, at("2023-03-12T02:30:00"), 0.1),
    (2, " ", at("1970-01-01"), None),
    (2, " ", at("1970-01-01"), None),
    (None, None, None, -1.0),
]


@pytest.fixture(scope="module")
def url(spark):
    return jdbc.get_jdbc_config_or_embedded(spark)[0]


def test_export_is_idempotent_and_preserves_rows(spark, url):
    df = create_df(spark, ROWS, SCHEMA)
    assert [jdbc.export_jdbc(df, url, "twice") for _ in range(2)] == [4, 4]
    assert collect_rows(jdbc.scan_jdbc(spark, url, "twice", "id")) == collect_rows(df)


def test_unsupported_floats_are_exported_as_null(spark, url):
    df = create_df(
        spark, enumerate([math.nan, math.inf, -math.inf]), "id int, number double"
    )
    jdbc.export_jdbc(df, url, "numbers")
    assert (
        collect_rows(jdbc.scan_jdbc(spark, url, "numbers", "id"), "number")
        == [(None,)] * 3
    )


def test_infinities_are_preserved_when_database_supports_them(spark):
    df = create_df(spark, [(-math.inf,), (math.inf,)], "number double")
    assert collect_rows(
        jdbc.nullify_unsupported_floats(df, "jdbc:postgresql:example")
    ) == [(-math.inf,), (math.inf,)]


def test_failed_insert_or_swap_preserves_existing_rows(spark, url, monkeypatch):
    jdbc.export_jdbc(spark.range(2), url, "app.kept")
    with pytest.raises(Exception, match="truncation"):
        narrow_column_options = {"createTableColumnTypes": "text VARCHAR(1)"}
        jdbc.export_jdbc(
            create_df(spark, [("long",)], "text string"),
            url,
            "app.kept",
            narrow_column_options,
        )
    original_swap = jdbc.swap_statements
    monkeypatch.setattr(
        jdbc, "swap_statements", lambda *args: [original_swap(*args)[0], "BROKEN"]
    )
    with pytest.raises(Exception, match="BROKEN"):
        jdbc.export_jdbc(spark.range(9), url, "app.kept")
    assert collect_rows(jdbc.scan_jdbc(spark, url, "app.kept", "id")) == [(0,), (1,)]


def test_timestamp_export_rejects_mismatched_jvm_time_zone(spark, url):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_time_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("America/Denver"))
    try:
        with pytest.raises(ValueError, match="America/Denver"):
            jdbc.export_jdbc(create_df(spark, ROWS, SCHEMA), url, "shifted")
    finally:
        time_zone_cls.setDefault(original_time_zone)


def test_export_is_retried_when_task_retry_duplicates_rows(spark, url, monkeypatch):
    original_write = DataFrameWriter.jdbc
    modes_per_attempt = iter([["overwrite", "append"], ["overwrite"]])

    def duplicate_first_write(writer, url, table, _, options):
        for mode in next(modes_per_attempt):
            original_write(writer, url, table, mode, options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert jdbc.export_jdbc(spark.range(5), url, "retried") == 5


def test_jdbc_config_is_read_from_spark_session(spark):
    # The username is a dummy value.
    settings = {
        "spark.tollgate.jdbc.url": "jdbc:example:db",
        "spark.tollgate.jdbc.user": "nobody",
    }
    with default_settings(spark, settings):
        assert jdbc.get_jdbc_config(spark) == ("jdbc:example:db", {"user": "nobody"})
    with pytest.raises(ValueError, match="url"):
        jdbc.get_jdbc_config(spark)
