"""Column expressions for text and arrays. Each costs at most O(n log n) per row."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.functions.arrays import index_range, let

#: A sequence of non-whitespace characters. Java regexes only recognise ASCII whitespace by default.
WORD = r"\S+"

_POSITION_BITS = 32


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches that :func:`find_all` would return."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ngram_fingerprints(words: Column, ngram_size: int) -> Column:
    """Return a bigint fingerprint per word n-gram: hash in the high bits, position in the low."""

    def fingerprint_at(position: Column) -> Column:
        ngram_hash = F.hash(
            words[position], *(words[position + n] for n in range(1, ngram_size))
        )
        return F.shiftleft(ngram_hash.cast("bigint"), _POSITION_BITS) + position

    return F.transform(index_range(F.size(words) - ngram_size + 1), fingerprint_at)


def mark_hash(mark: Column) -> Column:
    """Extract the hash from an :func:`ngram_fingerprints` element. Hashes may collide."""
    return F.shiftright(mark, _POSITION_BITS)


def fingerprint_position(mark: Column) -> Column:
    """Extract the zero-based start position from an :func:`ngram_fingerprints` element."""
    return mark.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        num_steps = F.ceil(F.log2(F.size(array))).cast("int")
        return F.aggregate(index_range(num_steps), array, scan_step)

    return let(values, scan)
