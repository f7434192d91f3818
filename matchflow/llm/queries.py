"""Predefined queries that each apply one operator to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.decontamination import find_contamination
from matchflow.llm.licenses import scan_licenses
from matchflow.llm.mixing import plan_mix
from matchflow.llm.pii import detect_pii
from matchflow.llm.pii_mentions import FORMATS
from matchflow.llm.quality_model import (
    fit_quality_model,
    with_text_features,
    score_quality,
)
from matchflow.llm.quality_rules import LINE_RULES, apply_quality_rules
from matchflow.llm.sharding import write_shards
from matchflow.llm.simhash import cluster_near_duplicates
from matchflow.llm.tables import read_documents, read_table
from matchflow.llm.token_counts import count_tokens, load_vocabulary
from matchflow.llm.warc import write_archive
from matchflow.sources.workspace import materialize, new_output_path

#: Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 64
QUALITY_THRESHOLD = 0.3
#: Resolved relative to the directory in the TOKENIZER_DIR environment variable.
VOCABULARY_FILE = "piece_bpe_32k.model"


def _array_digest(entries: Column) -> Column:
    return F.sha2(F.array_join(entries, ","), 256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained with 20% of the labels held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features_df = with_text_features(read_documents(spark, data_dir))
    features_df = materialize(features_df.select("doc_id", "features"))
    model = fit_quality_model(
        features_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(features_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _array_digest(item_ids).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each record's metadata."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"), new_output_path(spark, "warc")
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line count per rule and ``kept`` flag."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the known formats."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return detect_pii(read_documents(spark, data_dir)).spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FORMATS
        ),
        _array_digest(format_spans(filter_spans(*FORMATS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens using a public vocabulary."""
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    token_counts = count_tokens(read_documents(spark, data_dir), load_vocabulary(path))
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and its canonical digest."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license_text",
        "digest",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and read them back with their ``shard`` column."""
    documents = read_table(spark, data_dir, "documents")
    return write_shards(documents, new_output_path(spark, "shards"), SHARDS)
