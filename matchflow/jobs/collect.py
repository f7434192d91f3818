"""Jobs that extract raw matches from stored results pages and build league standings."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs.clean import write_clean_and_rejects
from matchflow.operators.extraction import (
    current_matches,
    extract_matches_with_fetch_time,
    match_versions,
)
from matchflow.operators.keys import with_surrogate_id
from matchflow.operators.matches import team_match_log
from matchflow.operators.standings import season_standings
from matchflow.schemas import (
    FETCH_ORDER,
    LISTING_KEY,
    RAW_FIELDS,
    RESULT_PAGES,
    SCRAPED_MATCHES,
)
from matchflow.sources.maintained import open_raw_match_table
from matchflow.sources.tables import read_parquet, write_parquet
from matchflow.sources.text_files import write_csv
from matchflow.sources.workspace import scratch_scope


def collect_matches(spark: SparkSession, pages: str, raw_csv: str) -> DataFrame:
    """Write one CSV row of raw strings for every match listed on the stored pages.

    The files also include each row's fetch time, so the cleaning job can deduplicate matches.
    """
    raw_df = extract_matches_with_fetch_time(read_parquet(spark, pages, RESULT_PAGES))
    return write_csv(raw_df, raw_csv, keep_empty_text=True).drop("fetched_at")


@scratch_scope()
def merge_pages(spark: SparkSession, pages: str, raw_table: str) -> DataFrame:
    """Upsert a batch of pages into a table with the latest raw row per match.

    A row only replaces one from an older fetch, so batches can arrive out of order or be replayed.
    """
    table = open_raw_match_table(spark, raw_table)
    versions_df = match_versions(read_parquet(spark, pages, RESULT_PAGES))
    table.upsert(table.newer_rows(versions_df, FETCH_ORDER))
    return table.read().select("league", *RAW_FIELDS, "page_id")


def extract_matches_with_ids(spark: SparkSession, pages: str) -> DataFrame:
    """Return the latest raw row for each match, with a unique, deterministic surrogate ID."""
    latest_df = current_matches(read_parquet(spark, pages, RESULT_PAGES))
    return with_surrogate_id(latest_df, LISTING_KEY, "match_id").select(
        *SCRAPED_MATCHES.names
    )


@scratch_scope()
def pages_to_standings(spark: SparkSession, pages: str, output_dir: str) -> DataFrame:
    """Write the ``clean``, ``rejects`` and ``standings`` tables directly from stored pages."""
    raw_df = extract_matches_with_ids(spark, pages)
    clean_df, _ = write_clean_and_rejects(
        raw_df, f"{output_dir}/clean", f"{output_dir}/rejects"
    )
    return write_parquet(
        season_standings(team_match_log(clean_df)), f"{output_dir}/standings"
    )
