import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import (
    at,
    create_df,
    get_physical_plan,
    create_raw_df,
    report,
    collect_rows,
)
from tollgate.feeds.incidents import (
    ID,
    INCIDENTS,
    PUBLISHED,
    REFINED_SCHEMA,
    refine_reports,
)
from tollgate.operators import cleanse
from tollgate.sources.datasets import read_table


def test_refine_casts_and_cleans_columns(spark):
    refined_df = refine_reports(create_raw_df(spark, report()))
    assert (
        refined_df.schema.simpleString()
        == StructType.fromDDL(REFINED_SCHEMA).simpleString()
    )
    assert collect_rows(refined_df) == [
        (
            "TR1",
            at("2023-09-29T14:05:09.250"),
            "Minor Crash",
            43.25,
            -105.5,
            "Elm St / Oak Ave",
            "Archived",
            at("2023-09-29T15:00:00.750"),
            2023,
            "9.September",
        )
    ]


def test_only_status_and_coordinates_get_defaults(spark):
    default_row = (None, None, None, 0.0, 0.0, None, "Undefine", None, None, None)
    assert (
        collect_rows(refine_reports(create_raw_df(spark, {}, {}))) == [default_row] * 2
    )


def test_title_case_splits_words_on_spaces_only(spark):
    expected = {
        "N IH-35 SVRD/E 5TH ST": "N Ih-35 Svrd/e 5th St",
        "O'NEIL\tRD\xa0WEST": "O'neil\trd\xa0west",
        " ÉCOLE  ñu ": " École  Ñu ",
    }
    df = create_df(
        spark, [(text, text) for text in expected], "raw string, text string"
    )
    assert dict(collect_rows(cleanse.title_case(df, ["text"]))) == expected


def test_parses_timestamps_with_custom_format(spark):
    df = create_df(spark, [("09/29/2023 02:05 PM",), ("soon",)], "time string")
    parsed_df = cleanse.parse_timestamps(df, ["time"], "MM/dd/yyyy hh:mm a")
    assert collect_rows(parsed_df) == [(None,), (at("2023-09-29T14:05"),)]


def test_filter_since_keeps_rows_strictly_after_start_of_previous_day(spark):
    times = [
        "2024-02-29",
        "2024-02-29T00:00:00.001Z",
        "2024-02-28T20:00:00-06:00",
        "2030",
        None,
    ]
    raw_df = create_raw_df(
        spark, *[report(str(i), published_date=time) for i, time in enumerate(times)]
    )
    assert collect_rows(cleanse.filter_since(raw_df, PUBLISHED, "20240301"), ID) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_conform_to_table_matches_columns_by_name(spark):
    refined_df = refine_reports(create_raw_df(spark, report(latitude="30.274567")))
    reordered_df = refined_df.select(*reversed(refined_df.columns))
    conformed_df = cleanse.conform_to_table(reordered_df, INCIDENTS.table.columns)
    assert conformed_df.dtypes == list(INCIDENTS.table.columns.items())
    expected = [(at("2023-09-29T14:05:09"), 30.274566650390625)]
    assert collect_rows(conformed_df, PUBLISHED, "latitude") == expected


def test_conform_to_table_raises_on_null(spark):
    refined_df = refine_reports(create_raw_df(spark, report(address=None)))
    with pytest.raises(PySparkException, match="takes no null in address"):
        cleanse.conform_to_table(refined_df, INCIDENTS.table.columns).collect()


def test_refine_plan_has_no_shuffle_python_udf_or_unused_column(spark, awkward_dir):
    plan = get_physical_plan(
        refine_reports(read_table(spark, awkward_dir, "incident_reports"))
    )
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "location#"))
