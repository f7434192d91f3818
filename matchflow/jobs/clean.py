"""Job that validates and cleans raw match rows."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators.cleaning import (
    validate_matches,
    select_valid_rows,
    select_rejected_rows,
)
from matchflow.operators.partitioning import repartition_if_small
from matchflow.sources.match_files import read_raw_matches
from matchflow.sources.tables import write_parquet
from matchflow.sources.workspace import cached


def write_clean_and_rejects(
    raw_df: DataFrame, clean_path: str, rejects_path: str, scores_as_text: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse distinct raw rows once, then write and return the clean and rejected rows."""
    with cached(validate_matches(repartition_if_small(raw_df))) as validated_df:
        clean_df = write_parquet(
            select_valid_rows(validated_df, scores_as_text), clean_path
        )
        return clean_df, write_parquet(select_rejected_rows(validated_df), rejects_path)


def clean_matches(
    spark: SparkSession, raw_csv: str, output_dir: str, line_per_row: bool = False
) -> DataFrame:
    """Validate raw match CSV files or merged pages and write the ``clean`` and ``rejects`` tables."""
    raw_df = read_raw_matches(spark, raw_csv, line_per_row)
    return write_clean_and_rejects(
        raw_df, f"{output_dir}/clean", f"{output_dir}/rejects"
    )[0]
