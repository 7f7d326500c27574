"""Parse free-text addresses, which are either blocks or intersections ("A / B" or "B & A")."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions import ColumnOrName, column

INTERSECTION_SEPARATOR = " / "

# Standard abbreviations for street suffixes: the road type or direction of travel.
ROAD_TYPES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "EXPRESSWAY": "EXPY",
    "FREEWAY": "FWY",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "STREET": "ST",
    "TRAIL": "TRL",
    "NORTHBOUND": "NB",
    "EASTBOUND": "EB",
    "SOUTHBOUND": "SB",
    "WESTBOUND": "WB",
}
ABBREVIATIONS = {
    **ROAD_TYPES,
    "BLOCK": "BLK",
    "NORTH": "N",
    "EAST": "E",
    "SOUTH": "S",
    "WEST": "W",
}

# Dispatchers append notes after a dash surrounded by spaces.
_NOTE_SEPARATOR = " - "
_OTHER_SPACES = "\t\n\r\N{NO-BREAK SPACE}"


def normalise_case_and_whitespace(address: ColumnOrName) -> Column:
    """Uppercase the address and collapse consecutive whitespace into a single space."""
    return F.regexp_replace(F.upper(address), f"[ {_OTHER_SPACES}]+", " ")


def streets(normalised_address: Column) -> Column:
    """Split a normalised address on "/" and "&", dropping empty parts and preserving order."""
    return F.array_remove(F.split(F.trim(normalised_address), " ?[/&] ?"), "")


def address_key(address: ColumnOrName) -> Column:
    """Build a match key that ignores case, whitespace and the order of intersecting streets."""
    return F.array_join(
        F.sort_array(streets(normalise_case_and_whitespace(address))),
        INTERSECTION_SEPARATOR,
    )


def standard_streets(address: ColumnOrName) -> Column:
    """Return an address's abbreviated street names, with notes, full stops and commas removed."""
    abbreviations = _to_map_column(ABBREVIATIONS)

    def abbreviate(street: Column) -> Column:
        words = F.transform(
            F.split(street, " "), lambda word: F.coalesce(abbreviations[word], word)
        )
        return F.array_join(words, " ")

    cleaned = F.regexp_replace(
        F.substring_index(normalise_case_and_whitespace(address), _NOTE_SEPARATOR, 1),
        "[., ]+",
        " ",
    )
    return F.transform(streets(cleaned), abbreviate)


def road_type(address: ColumnOrName) -> Column:
    """Return the first road's abbreviated suffix, such as "AVE" or "SB", or null if it has none."""
    road = column(address)
    for space in _OTHER_SPACES:
        road = F.replace(road, F.lit(space), F.lit(" "))
    for delimiter in (_NOTE_SEPARATOR, "/", "&"):
        road = F.substring_index(road, delimiter, 1)
    last_word = F.upper(F.substring_index(F.rtrim(road), " ", -1))
    return _to_map_column(
        {**{abbr: abbr for abbr in ROAD_TYPES.values()}, **ROAD_TYPES}
    )[last_word]


def _to_map_column(mapping: dict[str, str]) -> Column:
    return F.str_to_map(
        F.lit(",".join(f"{word}:{abbr}" for word, abbr in mapping.items()))
    )
