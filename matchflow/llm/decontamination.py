"""Benchmark contamination detection in training documents, using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word n-gram and selects the minimum
hash in each sliding window. Two texts that share a full window select the same hash, so joining
on the selected fingerprints finds every shared span of that length. Each hit is then expanded to
its surrounding words and compared exactly, so hash collisions cannot cause false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.arrays import index_range, let
from matchflow.llm.columns import (
    document_text,
    find_all,
    ngram_fingerprints,
    lower_ascii,
    mark_hash,
    fingerprint_position,
)
from matchflow.llm.frames import left_join_skewed, document_key, pack_documents
from matchflow.sources.workspace import materialize

# Digits, lowercase ASCII letters and all non-ASCII characters.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Up to about a million 64-bit slots, giving a 1% false positive rate at five million fingerprints.
_BLOOM_SLOT_BITS = 20


def _normalized_words() -> Column:
    return find_all(lower_ascii(document_text()), _WORD)


def winnow(words: Column, span_words: int, ngram_size: int) -> Column:
    """Select the n-gram fingerprint with the minimum hash in each window of ``span_words`` words.

    Fingerprints sort by hash and then position, so ties go to the leftmost n-gram.
    """
    ngram_size = min(ngram_size, span_words)
    width = span_words - ngram_size + 1

    def sliding_min(values: Column) -> Column:
        starts = index_range(F.size(values) - width + 1)
        return F.transform(
            starts, lambda start: F.least(*(values[start + n] for n in range(width)))
        )

    fingerprints = ngram_fingerprints(words, ngram_size)
    return (
        fingerprints if width == 1 else F.array_distinct(let(fingerprints, sliding_min))
    )


def _fingerprint_column(fingerprint: Column) -> Column:
    return mark_hash(fingerprint).alias("fingerprint")


def _build_benchmark_windows(benchmark_df: DataFrame, span_words: int) -> DataFrame:
    """Return each distinct word ``window`` with its ``item_ids`` and winnowing ``span``.

    Spans of short items are rounded down to a power of two, which limits the number of span
    sizes that each document must be winnowed at.
    """

    def build_windows(words: Column) -> Column:
        num_windows = F.greatest(
            F.size(words) - span_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(num_windows),
            lambda start: F.concat_ws(
                " ", *(F.get(words, start + n) for n in range(span_words))
            ),
        )

    length = F.size(F.split("window", " "))
    winnow_span = F.when(length == span_words, span_words).otherwise(
        F.pow(2, F.length(F.bin(length)) - 1)
    )
    return (
        benchmark_df.select(
            "item_id",
            F.explode(let(_normalized_words(), build_windows)).alias("window"),
        )
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("span", winnow_span.cast("int"))
    )


def _build_benchmark_fingerprints(
    windows_df: DataFrame, spans: list[int], ngram_size: int
) -> DataFrame:
    """Return each fingerprint's ``extents``: its offset in each window and that window's length."""
    words = F.split("window", " ")
    first_fingerprints = (
        F.when(F.col("span") == span, winnow(words, span, ngram_size)[0])
        for span in spans
    )
    fingerprinted_df = windows_df.select(
        F.coalesce(*first_fingerprints).alias("mark"), F.size(words).alias("length")
    )
    extent = F.struct(fingerprint_position(F.col("mark")).alias("lead"), "length")
    return fingerprinted_df.groupBy(_fingerprint_column(F.col("mark"))).agg(
        F.collect_set(extent).alias("extents")
    )


def _bloom_filter_entry(fingerprint: Column) -> list[Column]:
    """Return a fingerprint's ``slot`` in a blocked Bloom filter and the ``bits`` it sets."""
    hashed = F.xxhash64(fingerprint)
    one = F.lit(1).cast("bigint")
    bit_indices = (
        F.shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", one, index) for index in bit_indices
    )
    slot = F.shiftrightunsigned(hashed, 64 - _BLOOM_SLOT_BITS)
    return [slot.alias("slot"), mask1.bitwiseOR(mask2).bitwiseOR(mask3).alias("bits")]


def _find_candidate_hits(
    documents_df: DataFrame,
    fingerprints_df: DataFrame,
    spans: list[int],
    span_words: int,
    ngram_size: int,
) -> DataFrame:
    """Find candidate hits with their ``context``, plus a ``first`` row per document, in one scan.

    A fixed-size Bloom filter is broadcast in place of the benchmark fingerprints, so the scan
    needs no shuffle regardless of benchmark size.
    """
    entries_df = fingerprints_df.select(*_bloom_filter_entry(F.col("fingerprint")))
    bloom_df = F.broadcast(
        entries_df.groupBy("slot").agg(F.bit_or("bits").alias("set_bits"))
    )
    words = F.col("words")
    position = fingerprint_position(F.col("mark"))
    winnowed_df = (
        documents_df.select(
            document_key().alias("key"), _normalized_words().alias("words")
        )
        .withColumn(
            "marks", F.concat(*(winnow(words, span, ngram_size) for span in spans))
        )
        .select("key", "words", F.posexplode_outer("marks").alias("mark_no", "mark"))
    )
    context = F.array(
        *(
            F.get(words, position + n)
            for n in range(ngram_size - span_words, span_words)
        )
    )
    probes_df = winnowed_df.select(
        "key",
        F.size(words).cast("bigint").alias("n_words"),
        (F.coalesce("mark_no", F.lit(0)) == 0).alias("first"),
        _fingerprint_column(F.col("mark")),
        position.alias("position"),
        context.alias("context"),
        *_bloom_filter_entry(_fingerprint_column(F.col("mark"))),
    )
    is_candidate = F.col("set_bits").bitwiseAND(F.col("bits")) == F.col("bits")
    filtered_df = probes_df.join(bloom_df, "slot", "left").filter(
        is_candidate | F.col("first")
    )
    output_cols = ("key", "n_words", "first", "fingerprint", "position")
    return filtered_df.select(
        *output_cols, F.when(is_candidate, F.col("context")).alias("context")
    )


def _verify_hits(
    hits_df: DataFrame, windows_df: DataFrame, context_offset: int
) -> DataFrame:
    """Return the sorted word positions and item ids for each document with an exact match."""
    start = F.col("position") - F.col("lead")
    words = F.slice("context", context_offset - F.col("lead") + 1, F.col("length"))
    candidates_df = hits_df.select(
        "key", "position", "context", F.inline("extents")
    ).select(
        "key",
        F.struct(start.alias("start"), (start + F.col("length")).alias("end")).alias(
            "range"
        ),
        # Replace out-of-bounds (null) words with ".", which never occurs in a benchmark window.
        F.array_join(words, " ", ".").alias("window"),
    )
    positions = F.transform(
        F.collect_set("range"), lambda r: F.sequence(r["start"], r["end"] - 1)
    )
    return (
        left_join_skewed(candidates_df, windows_df, "window")
        .filter("item_ids IS NOT NULL")
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _positions_to_ranges(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )


def _find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, span_words: int, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows and benchmark overlaps for contaminated documents."""
    if not 1 <= ngram_size <= span_words:
        raise ValueError("gram_words must lie between 1 and span_words.")
    windows_df = materialize(_build_benchmark_windows(benchmark_df, span_words))
    spans = sorted(
        row["span"] for row in windows_df.select("span").distinct().collect()
    ) or [span_words]
    fingerprints_df = materialize(
        _build_benchmark_fingerprints(windows_df, spans, ngram_size)
    )
    scanned_df = materialize(
        _find_candidate_hits(
            documents_df, fingerprints_df, spans, span_words, ngram_size
        )
    )
    hits_df = left_join_skewed(
        scanned_df.filter("context IS NOT NULL"), fingerprints_df, "fingerprint"
    )
    return scanned_df.filter("first").select("key", "n_words"), _verify_hits(
        hits_df, windows_df, span_words - ngram_size
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    span_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Report each document row's overlap with ``benchmark_df`` (item_id, text).

    Matching ignores ASCII case and punctuation. A window is ``span_words`` consecutive words of
    an item, or the whole item if shorter. Every word in a matching window counts as a hit.
    ``gram_words`` trades fingerprint count against false candidates and never changes the result.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the sorted ``item_ids`` and
    ``spans``: ranges of matched words with a zero-based ``start`` and exclusive ``end``.

    Null or empty text has no words, and such an item matches nothing. Text is never truncated.
    Rows with null or duplicate ids are each evaluated on their own text. Duplicate items count
    once, and items with a null id produce hits but are omitted from ``item_ids``. Other columns
    are ignored. An empty corpus returns no rows; with an empty benchmark, all documents are clean.
    """
    word_counts_df, overlaps_df = _find_overlaps(
        documents_df, benchmark_df, span_words, gram_words
    )
    joined_df = word_counts_df.join(overlaps_df, "key", "left").withColumn(
        "hit", F.coalesce("hit", F.array())
    )
    return joined_df.select(
        "key.doc_id",
        "n_words",
        F.size("hit").cast("bigint").alias("n_hit"),
        (F.size("hit") > 0).alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        _positions_to_ranges(F.col("hit")).alias("spans"),
    )


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    span_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    _, overlaps_df = _find_overlaps(documents_df, benchmark_df, span_words, gram_words)
    contaminated_df = materialize(overlaps_df.select("key"))
    return (
        pack_documents(documents_df, document_key())
        .join(contaminated_df, "key", "left_anti")
        .select("row.*")
    )
