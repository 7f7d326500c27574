from tests.support import evaluate
from tollgate.functions.addresses import address_key, road_type, standard_streets


def test_address_key_normalizes_only_case_whitespace_and_street_order(spark):
    expected = {
        "oak ave & Elm\t\xa0St": "ELM ST / OAK AVE",
        " ELM ST/ /OAK AVE\n": "ELM ST / OAK AVE",
        "elm street": "ELM STREET",
        "école rd": "ÉCOLE RD",
        " / & ": "",
        None: None,
    }
    assert evaluate(spark, address_key, expected) == expected


def test_standard_streets_strips_notes_and_abbreviates(spark):
    expected = {
        "North Elm Street / Oak Ave. - BY THE SILO / RAMP": ["N ELM ST", "OAK AVE"],
        "XR-41 SOUTHBOUND": ["XR-41 SB"],
        "": [],
    }
    assert evaluate(spark, standard_streets, expected) == expected


def test_road_type_uses_first_street(spark):
    expected = {
        "Elm Street & Oak Ave": "ST",
        "Xr-41\tSb - Note": "SB",
        "Somewhere": None,
    }
    assert evaluate(spark, road_type, expected) == expected
