"""Detect licences by matching canonical digests.

Text is normalized to remove differences that the SPDX matching guidelines treat as insignificant,
then hashed and joined to the digests of known licences. Matching is exact, so changing or adding
a single word prevents a match. Because a notice is rarely the whole document, each paragraph and
line is also matched separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.arrays import let
from matchflow.llm.columns import document_text
from matchflow.llm.frames import broadcast_if_small, document_key
from matchflow.llm.license_texts import LONG_LICENSE_DIGESTS, iter_license_texts
from matchflow.sources.tables import create_small_dataframe
from matchflow.sources.workspace import materialize

# Equivalent spellings in licence text, applied after lowercasing and removing punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = (
    r"(?:copyright\x20*+(?:\(c\)|[©0-9<\[])|©|\(c\)\x20*+[0-9])"
    r"(?:.*?(?=all rights reserved|(?:licen[sc]ed|released|distributed) under)|.*)"
)
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z])[.)]\x20"
_SEPARATOR = r"[^\p{L}\p{N}\n]+"
_ALL_RIGHTS_RESERVED = "all rights reserved "


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _canonical_lines(text: Column) -> Column:
    """Normalize lines to lowercase words and numbers, dropping copyrights and list markers."""
    lowered = _apply_replacements(F.lower(text), {"&": " and "})
    stripped = F.regexp_replace(
        lowered, f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})", ""
    )
    normalized = F.regexp_replace(stripped, _SEPARATOR, " ")
    return F.trim(_apply_replacements(normalized, {" \n": "\n", "\n ": "\n"}))


def _unwrap_lines(lines: Column) -> Column:
    return F.array_join(F.array_remove(F.split(lines, "\n"), ""), " ")


def _digest(words: Column) -> Column:
    # Drop "all rights reserved" before licence text, where it is part of the copyright statement.
    return F.sha2(
        _apply_replacements(words, {_ALL_RIGHTS_RESERVED: ""} | EQUIVALENT_SPELLINGS),
        256,
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of the normalized text.

    Ignores case, punctuation, line wrapping, spelling variants and copyright statements.
    """
    return _digest(_unwrap_lines(_canonical_lines(text)))


def _segment_digests(lines: Column) -> Column:
    """Return the full-text digest, followed by the paragraph and line digests."""
    text_and_paragraphs = F.transform(
        F.array_union(F.array(lines), F.split(lines, "\n\n")), _unwrap_lines
    )
    return F.transform(
        F.array_union(text_and_paragraphs, F.split(lines, "\n")), _digest
    )


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences, headers and notices as ``(license_id, text)`` rows."""
    return create_small_dataframe(
        spark, iter_license_texts(), "license_id string, text string"
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one text file per licence, named by licence ID."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(folder, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def _catalogue_digests(catalogue: DataFrame) -> DataFrame:
    digests_df = catalogue.select(
        "license_id", canonical_digest(F.col("text")).alias("digest")
    )
    return digests_df.dropna().filter(F.col("digest") != F.sha2(F.lit(""), 256))


def _built_in_digests(spark: SparkSession) -> DataFrame:
    long_licenses_df = create_small_dataframe(
        spark, LONG_LICENSE_DIGESTS, "license_id string, digest string"
    )
    return _catalogue_digests(default_catalogue(spark)).union(long_licenses_df)


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each document against the licences in ``catalogue`` (license_id, text).

    Returns ``doc_id``, the full-text ``digest``, ``is_license_text`` (whether the full text
    matches) and the sorted ``licenses``: full-text matches if any, otherwise paragraph and line
    matches. Text is read once, and only digests are shuffled. The catalogue defaults to
    :func:`default_catalogue` plus the full Apache, GNU, Mozilla, Artistic and CC0 texts.

    Null or empty texts match nothing, and long texts are not truncated. IDs may be null; rows
    with the same ID and text are deduplicated. A text listed under multiple licence IDs matches
    all of them. Catalogue entries with no ID or no letters are ignored, as are extra columns.
    Empty input returns no rows.
    """
    lookup_df = (
        _built_in_digests(documents.sparkSession)
        if catalogue is None
        else _catalogue_digests(catalogue)
    )
    lookup_df = materialize(lookup_df.distinct())
    digests = F.posexplode(let(_canonical_lines(document_text()), _segment_digests))
    keyed_df = documents.select(document_key().alias("key"), "text")
    segments_df = keyed_df.select("key", digests.alias("unit_no", "digest"))
    is_full_text = F.col("unit_no") == 0
    joined_df = segments_df.join(broadcast_if_small(lookup_df), "digest", "left")
    grouped = joined_df.filter(is_full_text | F.col("license_id").isNotNull()).groupBy(
        "key"
    )
    full_text_licenses = F.collect_set(F.when(is_full_text, F.col("license_id")))
    licenses = F.when(F.size(full_text_licenses) > 0, full_text_licenses).otherwise(
        F.collect_set("license_id")
    )
    return grouped.agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
        (F.size(full_text_licenses) > 0).alias("is_license_text"),
        F.sort_array(licenses).alias("licenses"),
    ).select("key.doc_id", "digest", "is_license_text", "licenses")
