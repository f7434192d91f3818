"""Rule-based cleaning: remove lines that violate a rule, then flag documents that lost too much.

All rules are row-level column expressions, so there is no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.arrays import let
from matchflow.llm.columns import (
    WORD,
    count_matches,
    document_text,
    find_all,
    ngram_fingerprints,
    mark_hash,
    fingerprint_position,
)
from matchflow.llm.frames import with_struct_fields

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOLS = "#*$%&|<>"
_MENU_SEPARATORS = "|>/»·›•"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_REPEAT_WINDOW = 3

# Common link text in site menus and pagination controls.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log ?(?:in|out)",
    "(?:main )?menu",
    "(?:next|previous)(?: page| post)?",
    "read more",
    "search",
    "sign (?:in|out|up)",
    "skip to (?:main )?content",
)
# Phrases from consent banners, legal footers, sharing widgets and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "(?:accept|uses?) (?:all |of )?cookies",
    "(?:cookie|privacy) policy",
    "enable javascript",
    "javascript is (?:disabled|required)",
    "lorem ipsum",
    "share (?:this|on) (?:article|page|post|social media)",
    "subscribe to our newsletter",
    "terms (?:and conditions|of service|of use)",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and phrase lists. Phrases are case-insensitive regular expressions."""

    #: Minimum number of words per document.
    min_words: int = 50
    #: Maximum percentage of a document's words in repeated trigrams.
    max_repeat_percent: int = 50
    #: Maximum fraction of a document's characters removed by the line rules.
    max_lost_share: float = 0.3
    #: Maximum runs of symbols or of exclamation and question marks per word in a line.
    max_noise_per_word: float = 0.3
    #: A line with separators is a menu if its entries average this many words or fewer.
    max_menu_entry_words: float = 3.0
    #: Longer lines are treated as prose, even if they contain one of the phrases.
    max_boilerplate_chars: int = 200
    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def _phrases_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(phrases)})" if phrases else "(?!)"


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first violated rule in :data:`LINE_RULES`, or null for a valid or blank line."""
    n_words = count_matches(line, WORD)
    is_short = F.length(line) <= rules.max_boilerplate_chars
    is_menu_label = line.rlike(
        rf"^\P{{L}}*+{_phrases_pattern(rules.menu_labels)}\P{{L}}*+$"
    )
    has_boilerplate = line.rlike(rf"\b{_phrases_pattern(rules.boilerplate_phrases)}")
    has_sentence_end = line.endswith(".") | line.rlike(_SENTENCE_END)
    is_menu = let(
        count_matches(line, rf"\s[{_MENU_SEPARATORS}]\s"),
        lambda n_sep: (n_sep > 1)
        & (n_words - n_sep <= (n_sep + 1) * rules.max_menu_entry_words),
    )
    is_noisy = let(
        count_matches(line, f"[!?]{{2,}}|[{_SYMBOLS}]+"),
        lambda n_runs: (n_runs > 1) & (n_runs > n_words * rules.max_noise_per_word),
    )
    # A cheap regex pre-check skips the separator and symbol counts for most lines.
    return let(
        line.rlike(f"[!?{_SYMBOLS}{_MENU_SEPARATORS}]"),
        lambda has_symbols: F.when(~line.rlike(WORD), None)
        .when((is_short & is_menu_label) | (has_symbols & is_menu), "navigation")
        .when(is_short & has_boilerplate, "boilerplate")
        .when(~has_sentence_end | (has_symbols & is_noisy), "punctuation"),
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(items), find_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Only n-grams with duplicate hashes are built as strings, then compared to rule out collisions.
    """

    def to_ngram(fingerprint: Column) -> Column:
        start = fingerprint_position(fingerprint)
        text = F.concat_ws(" ", *(words[start + n] for n in range(_REPEAT_WINDOW)))
        return F.struct(text.alias("text"), start.alias("start"))

    candidates = _items_with_duplicate_keys(
        ngram_fingerprints(words, _REPEAT_WINDOW), mark_hash
    )
    starts = _items_with_duplicate_keys(
        F.transform(candidates, to_ngram), lambda ngram: ngram["text"]
    )["start"]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _base_counts(text: Column) -> Column:
    duplicate_lines = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )
    return let(
        find_all(text, WORD),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            count_matches(text, f"[{_SYMBOLS}]").alias("n_symbols"),
            duplicate_lines.cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
        ),
    )


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def count_violations(lines: Column, rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule)).cast("bigint")

    def summarize(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
        removed = F.array_join(
            F.filter(lines, lambda line: line["rule"].isNotNull())["text"], ""
        )
        return F.struct(
            *(
                count_violations(lines, rule).alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
            (F.length(removed) / F.greatest(F.length(text), F.lit(1))).alias(
                "lost_share"
            ),
            F.array_join(valid_lines["text"], "\n").alias("clean_text"),
        )

    classified_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), _first_violated_rule(line, rules).alias("rule")
        ),
    )
    return let(classified_lines, summarize)


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the cleaned text, quality metrics and a ``kept`` flag to each document.

    A line is removed if it is a menu or a standalone menu label (navigation), is short and
    contains a boilerplate phrase (boilerplate), or has no sentence terminator or too many symbols
    (punctuation). This produces ``clean_text``, ``n_<rule>_lines`` and ``lost_share``, the
    fraction of characters removed.

    The base counts are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words``.
    ``base_failed`` flags text that is too short or too repetitive. ``kept`` is true unless the
    document fails those checks or exceeds ``max_lost_share``.

    Null or empty text has counts of 0 and is rejected. Blank lines are preserved, and long text
    is not truncated. Each row is evaluated independently, so IDs may be null or duplicated.
    Existing columns with an output column's name are replaced and all others pass through. Empty
    input returns an empty DataFrame.
    """
    with_counts = with_struct_fields(documents, _base_counts(document_text()))
    cleaned = with_struct_fields(with_counts, _clean_text(document_text(), rules))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    passes_rules = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": passes_rules})
