"""Queries that ingest stored pages, scraped text and updates into typed, up-to-date matches."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs import collect, updates
from matchflow.jobs.clean import write_clean_and_rejects
from matchflow.operators.cleaning import (
    validate_matches,
    count_missing_values,
    select_rejected_rows,
)
from matchflow.operators.extraction import audit_crawl
from matchflow.operators.partitioning import repartition_if_small
from matchflow.plans.inputs import get_table_paths
from matchflow.sources.tables import read_table, get_table_path, write_parquet
from matchflow.sources.text_files import write_csv
from matchflow.sources.workspace import new_output_path


def _read_scraped_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_matches")


def collect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw CSV row of strings for each match on each stored page."""
    pages_path = get_table_path(data_dir, "result_pages")
    return collect.collect_matches(
        spark, pages_path, new_output_path(spark, "raw-matches")
    )


def page_crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed fetches, repeated fetches and missing pages for each results listing."""
    return audit_crawl(read_table(spark, data_dir, "result_pages"))


def merge_recrawled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert crawled matches into the raw match table, keeping the latest fetch of each."""
    pages_path = get_table_path(data_dir, "result_pages")
    return collect.merge_pages(
        spark, pages_path, new_output_path(spark, "current-matches")
    )


def pages_to_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings directly from stored pages, deduplicating matches."""
    pages_path = get_table_path(data_dir, "result_pages")
    return collect.pages_to_standings(
        spark, pages_path, new_output_path(spark, "page-standings")
    )


def raw_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the scraped matches through CSV; lossless except empty strings become null."""
    return write_csv(
        repartition_if_small(_read_scraped_matches(spark, data_dir)),
        new_output_path(spark, "raw-csv"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw field per league."""
    return count_missing_values(_read_scraped_matches(spark, data_dir))


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scraped text into typed matches, writing invalid rows to a rejects table."""
    output_dir = new_output_path(spark, "cleaning")
    raw_df = _read_scraped_matches(spark, data_dir).distinct()
    return write_clean_and_rejects(
        raw_df, f"{output_dir}/clean", f"{output_dir}/rejects"
    )[0]


def rejected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scraped rows that fail validation, with the first invalid field."""
    rejects_df = select_rejected_rows(
        validate_matches(_read_scraped_matches(spark, data_dir))
    ).distinct()
    return write_parquet(rejects_df, new_output_path(spark, "rejects"))


def merge_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late results and corrections from the update feed into the match archive."""
    archive_path, updates_path = get_table_paths(
        data_dir, "match_results", "result_updates"
    )
    return updates.merge_result_updates(
        spark, archive_path, updates_path, new_output_path(spark, "merged-archive")
    )
