"""Incrementally maintained tables, and readers for plain Parquet or merged match archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchflow.schemas import (
    FEATURE_TABLE,
    FETCHED_MATCHES,
    LEAGUE_SEASON,
    LISTING_KEY,
    MATCH_RESULTS,
    RESULT_UPDATES,
    STRING,
    UPDATE_ORDER,
)
from matchflow.sources.tables import compute_files_digest, read_parquet
from matchflow.sources.upsert_table import UpsertTable

VERSION_FIELDS = [RESULT_UPDATES[name] for name in UPDATE_ORDER]


def open_raw_match_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the raw match table, which holds the latest fetched row for each listed match."""
    return UpsertTable(spark, path, FETCHED_MATCHES, LISTING_KEY, lookup=LEAGUE_SEASON)


def merged_archive(spark: SparkSession, path: str) -> UpsertTable:
    """Open the merged match archive, in which each row records its source update, if any."""
    schema = StructType(
        [*MATCH_RESULTS, *VERSION_FIELDS, StructField("merge_action", STRING)]
    )
    return UpsertTable(spark, path, schema, ["match_id"])


def open_feature_store(spark: SparkSession, path: str) -> UpsertTable:
    """Open the feature table.

    A match that was annulled or moved out of a league remains as a tombstone with no winner.
    """
    schema = StructType([*FEATURE_TABLE, *VERSION_FIELDS])
    return UpsertTable(spark, path, schema, ["league", "match_id"], lookup=["league"])


def read_versioned_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or merged archive with version columns, null for matches never updated."""
    table = merged_archive(spark, path)
    if table.next_load():
        return table.read().drop("merge_action")
    null_versions = {
        field.name: F.lit(None).cast(field.dataType) for field in VERSION_FIELDS
    }
    return read_parquet(spark, path, MATCH_RESULTS).withColumns(null_versions)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the matches from a plain or merged archive."""
    return read_versioned_archive(spark, path).select(*MATCH_RESULTS.names)


def get_archive_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes whenever the archive may have changed."""
    num_loads = merged_archive(spark, path).next_load()
    return (
        f"{num_loads} loads of {path}"
        if num_loads
        else compute_files_digest(spark, path)
    )
