"""PII detection using known formats and bootstrapped context patterns.

Values that match a known format are the seeds. The words around their mentions become patterns,
such as ``call me at _``. A pattern's confidence comes from the values it extracts, and a value's
confidence from its best pattern. Scoring the two alternately, as in Agichtein and Gravano (2000),
discovers identifiers that match no known format. Patterns of common words, such as ``of _``,
co-occur with PII only by chance and are filtered out first. Only mentions and word counts are
shuffled, never the full text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.arrays import let
from matchflow.llm.columns import document_text, find_all
from matchflow.llm.frames import left_join_skewed, document_key
from matchflow.llm.pii_mentions import FORMATS, IDENTIFIER, mentions
from matchflow.sources.workspace import materialize

PII_TYPES = [*FORMATS, IDENTIFIER]

_CONTEXT_WORD = r"\p{L}+"
_PATTERNS_PER_MENTION = 4
_WORD_HASH_BUCKETS = 1 << 20
# Significance threshold for a pattern's lift, as a negative log p-value (p is about 3e-7).
_MIN_SIGNIFICANCE = 15


@dataclass(frozen=True)
class PiiScanResult:
    """The spans found by :func:`detect_pii`, with the supporting patterns and values."""

    #: One row per input row: ``doc_id`` and ``spans`` of ``kind``, ``start`` and exclusive ``end``
    #: in code points, sorted in :data:`PII_TYPES` order and then by position in the text.
    spans: DataFrame
    #: Each accepted ``pattern``, with its ``support`` (known value count) and ``confidence``.
    patterns: DataFrame
    #: Each seed and each discovered ``value``, with its ``confidence``.
    values: DataFrame


def _context_patterns(before: Column, after: Column) -> Column:
    def build_patterns(left: Column, right: Column) -> Column:
        placeholder = F.lit("_")
        left_1, left_2, right_1, right_2 = (
            F.get(s, i) for s in (left, right) for i in (0, 1)
        )
        templates = [
            (left_1, placeholder),
            (left_2, left_1, placeholder),
            (left_1, placeholder, right_1),
            (placeholder, right_1, right_2),
        ]
        complete_templates = F.filter(
            F.array(*(F.array(*template) for template in templates)),
            lambda parts: F.forall(parts, lambda part: part.isNotNull()),
        )
        return F.transform(complete_templates, lambda parts: F.array_join(parts, " "))

    left, right = (find_all(F.lower(side), _CONTEXT_WORD) for side in (before, after))
    return let(
        F.reverse(left), lambda lhs: let(right, lambda rhs: build_patterns(lhs, rhs))
    )


def _word_counts(documents: DataFrame, target_words: DataFrame) -> DataFrame:
    """Count each target ``word`` as ``uses``. Most other words are aggregated under a null key.

    Target words are hashed into a fixed number of buckets to bound the broadcast size.
    """
    bucket = F.pmod(F.hash("word"), F.lit(_WORD_HASH_BUCKETS)).alias("slot")
    buckets = F.broadcast(
        target_words.select(bucket, F.lit(True).alias("wanted")).distinct()
    )
    words = documents.select(
        F.explode(find_all(document_text(), _CONTEXT_WORD)).alias("word")
    )
    lowercase_words = words.select(F.lower("word").alias("word"))
    flagged_words = lowercase_words.select("word", bucket).join(buckets, "slot", "left")
    word = F.when(F.col("wanted"), F.col("word")).alias("word")
    return flagged_words.groupBy(word).agg(F.count("*").alias("uses"))


def _filter_edges_by_lift(
    edges: DataFrame, documents: DataFrame, min_support: int, min_lift: float
) -> DataFrame:
    """Keep the edges of patterns whose words co-occur with identifiers more than by chance."""
    n_values = F.col("n_values")
    frequency = F.col("uses")
    value_counts = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    word = F.explode(find_all(F.col("pattern"), _CONTEXT_WORD))
    words = materialize(
        value_counts.filter(n_values >= min_support).withColumn("word", word)
    )
    word_counts = materialize(_word_counts(documents, words))
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 1
    base_rate = edges.count() / _PATTERNS_PER_MENTION / total_words
    pattern_stats = left_join_skewed(words, word_counts, "word").groupBy(
        "pattern", "n_values"
    )
    pattern_stats = pattern_stats.agg(F.coalesce(F.min("uses"), F.lit(0)).alias("uses"))
    threshold = frequency * base_rate * min_lift
    # Negative log of the Chernoff bound for a Poisson count whose mean is the threshold.
    score = n_values * F.ln(F.try_divide(n_values, threshold)) - n_values + threshold
    has_lift = (2 * n_values >= frequency) | (
        (n_values > threshold) & (score >= _MIN_SIGNIFICANCE)
    )
    selected = materialize(pattern_stats.filter(has_lift).select("pattern", "n_values"))
    return (
        left_join_skewed(edges, selected, "pattern")
        .filter(n_values.isNotNull())
        .drop("n_values")
    )


def _select_confident_patterns(
    edges: DataFrame, values: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    # Smooth with one negative pseudocount so that low-support patterns are not overconfident.
    confidence = F.round(F.sum("confidence") / (F.count("*") + 1), 9).alias(
        "confidence"
    )
    scored = left_join_skewed(edges, values, "value").groupBy("pattern")
    scored = scored.agg(F.count("confidence").alias("support"), confidence)
    return scored.filter(
        (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
    )


def _max_confidence_per_value(values: DataFrame) -> DataFrame:
    return materialize(
        values.groupBy("value").agg(F.max("confidence").alias("confidence"))
    )


def _build_document_spans(doc_mentions: DataFrame, values: DataFrame) -> DataFrame:
    mention_rows = doc_mentions.select("key", F.inline("mentions"))
    confirmed = left_join_skewed(mention_rows, values, "value").filter(
        "confidence IS NOT NULL"
    )
    span = F.struct("kind", "start", "end").alias("span")
    ranked_spans = F.collect_set(
        F.struct(F.array_position(F.lit(PII_TYPES), F.col("kind")), span)
    )
    doc_spans = confirmed.groupBy("key").agg(
        F.sort_array(ranked_spans)["span"].alias("spans")
    )
    joined = doc_mentions.select("key").join(doc_spans, "key", "left")
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def detect_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_support: int = 5,
    min_confidence: float = 0.8,
    min_lift: float = 3.0,
) -> PiiScanResult:
    """Detect email and IP addresses, card and phone numbers, and identifiers in similar contexts.

    ``seeds`` can supply additional PII values in a ``value`` column. A pattern is accepted if it
    extracts at least ``min_support`` distinct known values and the smoothed mean confidence of
    all its values reaches ``min_confidence``, with unknown values counted as 0. Repeating a value
    therefore adds no support. Every mention of a value known after ``iterations`` rounds becomes
    a span; matches of the known formats always do.

    A pattern must also pass a lift test: either its value count is significantly above
    ``min_lift`` times the count expected by chance for its rarest word, or it is at least half
    that word's frequency. This requires a second pass over the text. Set ``min_lift`` to 0 to
    skip both the test and the extra pass.

    Null or empty text has no spans, and long text is not truncated. Rows with null or duplicate
    IDs each get the spans of their own text. Null seeds and other columns are ignored. Empty
    input returns empty DataFrames.
    """
    if iterations < 1 or min_lift < 0:
        raise ValueError(
            "iterations must be at least 1, and min_lift must not be negative."
        )
    mentions_col = mentions(document_text()).alias("mentions")
    doc_mentions = materialize(
        documents.select(document_key().alias("key"), mentions_col)
    )
    mention_rows = doc_mentions.select(F.inline("mentions"))
    pattern = F.explode(_context_patterns(F.col("before"), F.col("after"))).alias(
        "pattern"
    )
    edges = materialize(mention_rows.select(pattern, "value").distinct())
    if min_lift:
        edges = materialize(
            _filter_edges_by_lift(edges, documents, min_support, min_lift)
        )

    seed_values = mention_rows.filter(F.col("kind") != IDENTIFIER).select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value").dropna())
    values = _max_confidence_per_value(seed_values.withColumn("confidence", F.lit(1.0)))
    for _ in range(iterations):
        patterns = materialize(
            _select_confident_patterns(edges, values, min_support, min_confidence)
        )
        if patterns.isEmpty():
            break
        extracted = left_join_skewed(edges, patterns, "pattern").filter(
            "confidence IS NOT NULL"
        )
        values = _max_confidence_per_value(
            values.union(extracted.select("value", "confidence"))
        )
    return PiiScanResult(_build_document_spans(doc_mentions, values), patterns, values)
