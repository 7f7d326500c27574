from collections import Counter

import pytest

from tests.support import create_raw_df, report, collect_rows
from tollgate.audits.addresses import match_aliases
from tollgate.audits.queries import match_address_aliases

HERE, FAR, NOWHERE = "43.25", "43.45", "n/a"
INTERSECTION = "ELMWOOD ST / OAK AVE"

# Synthetic cases: (address, row count, latitude, expected place, expected match rule).
CASES = [
    (INTERSECTION, 40, HERE, INTERSECTION, "exact"),
    ("oak avenue  &\telmwood street", 2, HERE, INTERSECTION, "rule"),
    (
        f"{INTERSECTION} - " + "CALLER SAYS\nBY THE SILO / RAMP; " * 200,
        1,
        FAR,
        INTERSECTION,
        "rule",
    ),
    ("ELMWOD ST / OAK AVE", 1, HERE, INTERSECTION, "typo"),
    ("EMLWOOD ST / OAK AVE", 1, HERE, INTERSECTION, "typo"),
    ("ELMWOODST / OAK AVE", 1, NOWHERE, INTERSECTION, "typo"),
    ("ELKWOOD ST / OAK AVE", 3, FAR, "ELKWOOD ST / OAK AVE", "exact"),
    ("100 BLK MAIN ST", 30, HERE, "100 BLK MAIN ST", "exact"),
    ("200 BLK MAIN ST", 1, HERE, "200 BLK MAIN ST", "exact"),
]


@pytest.fixture(scope="module")
def matches(spark):
    records = [
        report(address=address, latitude=latitude)
        for address, row_count, latitude, *_ in CASES
        for _ in range(row_count)
    ]
    records_without_street = [report(address=address) for address in (None, "", " / ")]
    matched_df = match_aliases(create_raw_df(spark, *records, *records_without_street))
    return {
        address: rest
        for address, *rest in collect_rows(matched_df, "address", "place", "matched_by")
    }


@pytest.mark.parametrize("case", CASES, ids=[case[0][:30] for case in CASES])
def test_matches_aliases_but_not_similar_distinct_addresses(matches, case):
    address, _, _, *expected = case
    assert matches[address] == expected


def test_addresses_without_street_are_excluded(matches):
    assert len(matches) == len(CASES)


def test_place_rows_is_sum_of_address_row_counts(spark, awkward_dir, many_tasks):
    rows = match_address_aliases(spark, awkward_dir).collect()
    totals = Counter()
    for row in rows:
        totals[row.place] += row.row_count
    assert len({row.address for row in rows}) == len(rows)
    assert all(row.place_rows == totals[row.place] for row in rows)
