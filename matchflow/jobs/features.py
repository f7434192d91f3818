"""Jobs that build the feature table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs.clean import write_clean_and_rejects
from matchflow.operators.audits import schedule_conflicts
from matchflow.operators.features import as_coded_features, prematch_features
from matchflow.operators.matches import get_played_matches
from matchflow.session import concurrently
from matchflow.sources.maintained import read_archive
from matchflow.sources.match_files import read_raw_matches
from matchflow.sources.tables import FEATURE_CODEC, write_parquet
from matchflow.sources.text_files import write_csv
from matchflow.sources.workspace import scratch_scope


def _write_with_conflicts(
    write_features: Callable[[], DataFrame], matches_df: DataFrame, output_dir: str
) -> DataFrame:
    """Concurrently write the features and schedule conflicts (teams playing twice on one date)."""

    def write_conflicts() -> DataFrame:
        return write_parquet(
            schedule_conflicts(matches_df), f"{output_dir}/schedule_conflicts"
        )

    return concurrently(matches_df.sparkSession, [write_features, write_conflicts])[0]


@scratch_scope()
def build_as_coded_features(
    spark: SparkSession, raw_csv: str, output_dir: str, line_per_row: bool = False
) -> DataFrame:
    """Convert raw match CSV files to the legacy ``features`` CSV used to train older models.

    Also writes the ``clean``, ``rejects`` and ``schedule_conflicts`` tables.
    """
    raw_df = read_raw_matches(spark, raw_csv, line_per_row)
    matches_df, _ = write_clean_and_rejects(
        raw_df, f"{output_dir}/clean", f"{output_dir}/rejects", scores_as_text=True
    )

    def write_features() -> DataFrame:
        return write_csv(
            as_coded_features(matches_df),
            f"{output_dir}/features",
            keep_empty_text=True,
        )

    return _write_with_conflicts(write_features, matches_df, output_dir)


@scratch_scope()
def build_prematch_features(
    spark: SparkSession, archive: str, output_dir: str
) -> DataFrame:
    """Build the ``features`` table from the match archive, using only data known before kick-off.

    Also writes the ``schedule_conflicts`` table.
    """
    matches_df = get_played_matches(read_archive(spark, archive))

    def write_features() -> DataFrame:
        features_df = prematch_features(matches_df)
        return write_parquet(
            features_df, f"{output_dir}/features", compression=FEATURE_CODEC
        )

    return _write_with_conflicts(write_features, matches_df, output_dir)
