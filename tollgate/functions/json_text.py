"""Strict parsing of JSON text that contains one record or an array of records.

Spark's JSON parser is lenient in two ways that would hide corruption or alter raw data. It ignores
trailing content after the first value, and `from_json` reformats numbers, so 43.50 becomes 43.5.
These expressions prevent both without leaving the JVM.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tollgate.functions import ColumnOrName, column, evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Delimits a quoted number on both sides. Randomised to avoid collisions with real values.
NUMBER_MARKER = f"#{secrets.randbits(64)}#"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
# Integers and short decimals without zero padding round-trip through the parser unchanged.
_CANONICAL_NUMBER = r"(?:0|-?[1-9]\d{0,17}+|-?[1-9]\d{0,5}+\.\d{1,9}+(?<!0))[\s,\]}]"
_NON_CANONICAL_NUMBER = (
    rf"[:,\[]\s*+(?=[-\d][\d.eE+-]*+\s*+[,\]}}])(?!{_CANONICAL_NUMBER})"
)

_WHITESPACE = " \t\r\n"
_SENTINEL_KEY = secrets.token_hex(8)
_ANY_OBJECT = StructType().add("unused", StringType())


def is_json_blank(text: ColumnOrName) -> Column:
    """Return true if the text is empty or contains only JSON whitespace."""
    return F.ltrim(text, F.lit(_WHITESPACE)) == ""


def is_json_array(text: ColumnOrName) -> Column:
    """Return true if the first non-whitespace character is `[`."""
    return F.ltrim(text, F.lit(_WHITESPACE)).startswith("[")


def compact_json(text: ColumnOrName) -> Column:
    """Minify valid multiline JSON without changing any key or value."""
    text = column(text)
    minified = F.regexp_replace(text, rf"({_STRING})|\s++", "$1")
    return F.when(text.contains("\n") | text.contains("\r"), minified).otherwise(text)


def quote_numbers(text: ColumnOrName) -> Column:
    """Convert all JSON numbers to marker-delimited strings if parsing could reformat any."""
    text = column(text)
    quoted = F.regexp_replace(
        text, _UP_TO_NEXT_NUMBER, f'$1"{NUMBER_MARKER}$2{NUMBER_MARKER}"'
    )
    return F.when(text.rlike(_NON_CANONICAL_NUMBER), quoted).otherwise(text)


def unquote_numbers(value: Column) -> Column:
    """Undo `quote_numbers` in a parsed value, either a single number or nested JSON."""
    restored = value
    for marker in (f'"{NUMBER_MARKER}', f'{NUMBER_MARKER}"', NUMBER_MARKER):
        restored = F.replace(restored, F.lit(marker))
    return F.when(value.contains(NUMBER_MARKER), restored).otherwise(value)


def parse_records(text: ColumnOrName, record_schema: DataType) -> Column:
    """Parse an object or array of objects into an array of `record_schema`, or null if invalid.

    To detect trailing content, the text is wrapped in an object that ends with a random sentinel
    key. The parser finds that key, and no other, after the first value only if nothing trails it.
    """
    envelope_schema = MapType(StringType(), ArrayType(record_schema))

    def parse(text: Column) -> Column:
        is_array = is_json_array(text)
        as_array = F.when(is_array, text).otherwise(
            F.concat(F.lit("["), text, F.lit("]"))
        )
        wrapped = F.concat(
            F.lit('{"records":'), as_array, F.lit(f',"{_SENTINEL_KEY}":[]}}')
        )

        def validate(parsed: Column) -> Column:
            records = parsed["records"]
            has_expected_keys = F.map_keys(parsed) == F.lit(["records", _SENTINEL_KEY])
            is_complete = has_expected_keys & (is_array | (F.size(records) == 1))
            return F.when(
                is_complete & F.forall(records, lambda x: x.isNotNull()), records
            )

        return evaluate_once(
            F.from_json(wrapped, envelope_schema, STRICT_JSON_OPTIONS), validate
        )

    return evaluate_once(text, parse)


def count_array_records(text: ColumnOrName) -> Column:
    """Return the length of a well-formed JSON array of objects, or null for any other text."""
    return F.when(is_json_array(text), F.array_size(parse_records(text, _ANY_OBJECT)))
