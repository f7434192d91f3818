"""Extract mentions of known PII formats and candidate identifiers from text.

The patterns are written so that Java matches them in linear time and without recursion, even on
a megabyte of digits.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.functions.arrays import let
from matchflow.llm.columns import find_all, running

#: The ``kind`` of a mention that matches none of the known formats.
IDENTIFIER = "identifier"

_CONTEXT_CHARS = 48


class _PiiFormat(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(find_all(F.reverse(value), "[0-9]"), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_identifier_candidate(value: Column) -> Column:
    return (F.length(value) >= 6) & (
        value.contains("@") | (F.length(_extract_digits(value)) >= 4)
    )


_LOCAL_PART = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": _PiiFormat(
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _PiiFormat(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": _PiiFormat(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# A token containing a digit or "@", with an optional area code and trailing digit groups.
_TOKEN = r"[\w.@+/-]*[A-Za-z0-9]"
_AREA_CODE = r"(?:\([0-9]{1,5}\)\x20?)?"
_CANDIDATE_FORMAT = _PiiFormat(
    rf"(?<![\w.@+/-]){_AREA_CODE}(?=[A-Za-z_.+/-]*+[0-9@]){_TOKEN}"
    rf"(?:(?<=[0-9])\x20{_AREA_CODE}(?=[0-9]){_TOKEN})*+",
    _is_identifier_candidate,
)


def _find_valid_matches(text: Column, pii_type: str, pii_format: _PiiFormat) -> Column:
    """Return valid matches, with offsets from the cumulative lengths of matches and gaps."""

    def build_mentions(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running(lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(pii_type).alias("kind"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def get_valid_mentions(values: Column) -> Column:
        matches = let(
            F.split(text, pii_format.pattern), lambda gaps: build_mentions(values, gaps)
        )
        valid_matches = F.filter(
            matches, lambda match: pii_format.is_valid(match["value"])
        )
        return F.when(F.size(values) > 0, valid_matches).otherwise(F.array())

    return let(find_all(text, pii_format.pattern), get_valid_mentions)


def _drop_overlapping_candidates(ordered: Column) -> Column:
    def is_disjoint(max_ends: Column, span: Column, i: Column) -> Column:
        after_previous = F.coalesce(
            F.get(max_ends, i - 1) <= span["start"], F.lit(True)
        )
        before_next = F.coalesce(
            F.get(ordered, i + 1)["start"] >= span["end"], F.lit(True)
        )
        return after_previous & before_next

    return let(
        running(ordered["end"], F.greatest),
        lambda max_ends: F.filter(
            ordered,
            lambda span, i: (span["kind"] != IDENTIFIER)
            | is_disjoint(max_ends, span, i),
        ),
    )


def mentions(text: Column) -> Column:
    """Return the matches of :data:`FORMATS` and the candidate identifiers that do not overlap them.

    Each mention has ``start`` and exclusive ``end`` in code points, ``kind``, ``value``, and the
    context ``before`` and ``after`` it. Each format is matched independently, leftmost first. A
    match that fails validation is dropped without retrying its substrings.
    """
    formats = FORMATS | {IDENTIFIER: _CANDIDATE_FORMAT}
    matches = F.concat(
        *(_find_valid_matches(text, kind, fmt) for kind, fmt in formats.items())
    )
    filtered_matches = let(F.sort_array(matches), _drop_overlapping_candidates)
    return F.when(text.rlike("[0-9@]"), filtered_matches).otherwise(F.array())
