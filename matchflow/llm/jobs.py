"""Batch jobs that wrap the corpus operators, run with ``python -m matchflow.llm JOB``.

Inputs are Parquet tables and may have extra columns. Output paths must not exist, so a job can
never overwrite a corpus. Each job returns its output and cleans up its intermediate tables.
"""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.decontamination import decontaminate
from matchflow.llm.licenses import read_catalogue, scan_licenses
from matchflow.llm.mixing import plan_mix
from matchflow.llm.pii import detect_pii
from matchflow.llm.quality_model import (
    fit_quality_model,
    with_text_features,
    model_from_table,
    model_to_table,
    score_quality,
)
from matchflow.llm.quality_rules import QualityRules, apply_quality_rules
from matchflow.llm.sharding import DEFAULT_TABLE_SIZE, write_shards
from matchflow.llm.simhash import drop_near_duplicates
from matchflow.llm.token_counts import count_tokens, load_vocabulary
from matchflow.llm.warc import Archive, write_archive
from matchflow.sources.workspace import materialize, scratch_scope


def _write_and_read_back(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    min_words: int = QualityRules.min_words,
    max_lost_share: float = QualityRules.max_lost_share,
) -> DataFrame:
    """Remove low-quality lines and partition the documents into ``kept=true`` and ``kept=false``.

    Rejected documents keep their original text. Every row includes the counts used to filter it.
    """
    rules = QualityRules(min_words=min_words, max_lost_share=max_lost_share)
    checked_df = apply_quality_rules(spark.read.parquet(documents), rules)
    text = F.when(F.col("kept"), F.col("clean_text")).otherwise(F.col("text"))
    return _write_and_read_back(
        checked_df.withColumn("text", text).drop("clean_text"), output, "kept"
    )


@scratch_scope()
def train_quality_model(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    max_training_rows: int = 200_000,
) -> DataFrame:
    """Train a model to predict ``quality`` from labelled documents and save it as a table."""
    labels_df = spark.read.parquet(labels)
    features_df = with_text_features(spark.read.parquet(documents)).select(
        "doc_id", "features"
    )
    fitted_model = fit_quality_model(
        materialize(features_df), labels_df, max_training_rows=max_training_rows
    )
    return _write_and_read_back(model_to_table(spark, fitted_model), model)


def score_documents(
    spark: SparkSession, documents: str, model: str, output: str
) -> DataFrame:
    """Write each document's quality score, computed with a saved model."""
    quality_model = model_from_table(spark.read.parquet(model))
    scored_df = score_quality(
        with_text_features(spark.read.parquet(documents)), quality_model
    )
    return _write_and_read_back(scored_df.select("doc_id", "score"), output)


@scratch_scope()
def deduplicate_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Write one document from each cluster of exact and near duplicates."""
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    )
    return _write_and_read_back(deduplicated_df, output)


@scratch_scope()
def decontaminate_documents(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    span_words: int = 10,
) -> DataFrame:
    """Write the documents that share no span of ``span_words`` words with a benchmark item."""
    documents_df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    return _write_and_read_back(
        decontaminate(documents_df, benchmark_df, span_words, (span_words + 1) // 2),
        output,
    )


@scratch_scope()
def report_personal_data(
    spark: SparkSession, documents: str, output_dir: str, seeds: str | None = None
) -> DataFrame:
    """Write each document's PII ``spans`` and the learned ``patterns``.

    ``seeds`` is a table whose ``value`` column lists additional known PII identifiers.
    """
    seeds_df = spark.read.parquet(seeds) if seeds else None
    pii_result = detect_pii(spark.read.parquet(documents), seeds_df)
    _write_and_read_back(pii_result.patterns, f"{output_dir}/patterns")
    return _write_and_read_back(pii_result.spans, f"{output_dir}/spans")


@scratch_scope()
def report_licenses(
    spark: SparkSession, documents: str, output: str, catalogue: str | None = None
) -> DataFrame:
    """Write the licences detected in each document.

    ``catalogue`` is a directory with one text file per licence. It replaces the built-in catalogue.
    """
    custom_catalogue = read_catalogue(spark, catalogue) if catalogue else None
    return _write_and_read_back(
        scan_licenses(spark.read.parquet(documents), custom_catalogue), output
    )


def report_token_counts(
    spark: SparkSession, documents: str, vocabulary: str, output: str
) -> DataFrame:
    """Write each document's word and token counts, using the given vocabulary file."""
    counts_df = count_tokens(spark.read.parquet(documents), load_vocabulary(vocabulary))
    return _write_and_read_back(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"), output
    )


@scratch_scope()
def mix_documents(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Mix sources according to their target weights and write shards of fixed-length blocks.

    ``weights`` is a JSON file on the submitting machine that maps each source to its weight.
    """
    documents_df = spark.read.parquet(documents)
    target_weights = json.loads(Path(weights).read_bytes())
    mix = plan_mix(
        documents_df,
        target_weights,
        total_share,
        max_epochs,
        block_words,
        shard_blocks,
        seed,
    )
    return _write_and_read_back(
        mix.blocks().hint("rebalance", "shard"), output, "shard"
    )


def shard_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    shards: int = 64,
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write the documents sharded by id."""
    return write_shards(
        spark.read.parquet(documents), output, shards, table_size=table_size
    )


@scratch_scope()
def archive_pages(spark: SparkSession, pages: str, archive: str) -> DataFrame:
    """Write pages as WARC files with an index."""
    return write_archive(spark.read.parquet(pages), archive).index()


@scratch_scope()
def extract_pages(
    spark: SparkSession, archive: str, output: str, where: str | None = None
) -> DataFrame:
    """Write an archive's pages as a table, optionally filtered by a SQL predicate on the index."""
    warc_archive = Archive(spark, archive)
    return _write_and_read_back(
        warc_archive.pages(warc_archive.index().filter(where) if where else None),
        output,
    )


JOBS = {
    "clean": clean_documents,
    "train-quality": train_quality_model,
    "score-quality": score_documents,
    "deduplicate": deduplicate_documents,
    "decontaminate": decontaminate_documents,
    "personal-data": report_personal_data,
    "licenses": report_licenses,
    "count-tokens": report_token_counts,
    "mix": mix_documents,
    "shard": shard_documents,
    "write-warc": archive_pages,
    "read-warc": extract_pages,
}
