from tests.support import create_raw_df, report, collect_rows
from tollgate.audits.extract import profile_columns, recover_positions
from tollgate.feeds.incidents import ID


def test_recovers_positions_from_location_or_swapped_coordinates(spark):
    raw_df = create_raw_df(
        spark,
        report("sound"),
        report("comma", latitude="43,25"),
        report(
            "swapped",
            latitude="-105.5",
            longitude="43.25",
            location="POINT (43.25 -105.5)",
        ),
        report("unknown", latitude="0", location=None),
    )
    assert collect_rows(
        recover_positions(raw_df), ID, "latitude", "longitude", "recovered_from"
    ) == [
        ("comma", 43.25, -105.5, "location"),
        ("swapped", 43.25, -105.5, "swap"),
        ("unknown", None, None, None),
    ]


def test_profiles_empty_extract(spark):
    profile_df = profile_columns(create_raw_df(spark), ["address"])
    assert collect_rows(profile_df) == [("address", 0, 0, 0, 0, None, None, None, None)]
