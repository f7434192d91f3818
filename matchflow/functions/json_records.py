"""Strict decoding of JSON records with ``from_json``.

On its own, ``from_json`` ignores text after the first value and does not distinguish ``1.5``
from ``"1.5"``. Prefixing every string in the body, including keys, solves both problems: a
parsed value that has the prefix was a JSON string, and an unprefixed sentinel appended to the
body cannot be spoofed by the body itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchflow.schemas import STRING, build_schema

_STRING_PREFIX = "_"
_SENTINEL = "end"
_WHITESPACE = r"[ \t\r\n]*+"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _prefix_strings(body: Column) -> Column:
    return F.regexp_replace(
        body, r'(?s)"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_PREFIX}$1'
    )


def is_empty_body(body: Column) -> Column:
    """Return whether the body is null, blank, an empty object or an empty array."""
    pattern = (
        rf"\A{_WHITESPACE}(?:\{{{_WHITESPACE}\}}|\[{_WHITESPACE}\])?{_WHITESPACE}\z"
    )
    return F.coalesce(body.rlike(pattern), F.lit(True))


def is_json(body: Column) -> Column:
    """Return whether the body is exactly one standard JSON value."""
    wrapped = F.concat(F.lit("["), _prefix_strings(body), F.lit(f',"{_SENTINEL}"]'))
    return F.get(
        F.from_json(wrapped, ArrayType(STRING), _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_SENTINEL)


def parse_body(body: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields from a body; pass the result to :func:`extract_records`."""
    is_array = body.rlike(rf"\A{_WHITESPACE}\[")
    wrapped = F.concat(
        F.when(is_array, '{"parts":[').otherwise('{"single":"yes","parts":[['),
        _prefix_strings(body),
        F.when(is_array, "").otherwise("]"),
        F.lit(f',[{{"{_SENTINEL}":"yes"}}]]}}'),
    )
    record_schema = build_schema(
        **dict.fromkeys(
            [_SENTINEL, *(_STRING_PREFIX + name for name in fields)], STRING
        )
    )
    schema = build_schema(
        single=STRING, parts=ArrayType(ArrayType(record_schema)), error=STRING
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def extract_records(parsed: Column) -> Column:
    """Return the records if the body is a single object or an array of objects, otherwise null."""
    records = F.get(parsed["parts"], 0)
    trailer = F.get(parsed["parts"], 1)
    well_formed = (
        parsed["error"].isNull()
        & F.get(trailer, 0)[_SENTINEL].isNotNull()
        & (parsed["single"].isNull() | (F.size(records) == 1))
        & F.forall(records, lambda record: record.isNotNull())
    )
    return F.when(well_formed, records)


def has_number(record: Column, name: str) -> Column:
    """Return whether the field is a JSON number, including one that overflows a double."""
    # The parser returns an overflow as a quoted "Infinity", which no prefixed string can match.
    return (
        record[_STRING_PREFIX + name]
        .rlike(r'\A(?:-?[0-9]|"-?Infinity")')
        .eqNullSafe(True)
    )


def number_field(record: Column, name: str) -> Column:
    """Return the field as a double if it is a JSON number, otherwise null."""
    return record[_STRING_PREFIX + name].try_cast("double")


def text_field(record: Column, name: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    value = record[_STRING_PREFIX + name]
    return F.when(
        value.startswith(_STRING_PREFIX),
        F.substr(value, F.lit(len(_STRING_PREFIX) + 1)),
    )
