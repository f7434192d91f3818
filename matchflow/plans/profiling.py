"""Queries that profile the training table."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs.profile import profile_features, round_report, summarise
from matchflow.operators import correlation, profiling
from matchflow.plans.inputs import (
    load_served_model,
    get_table_paths,
    load_training_table,
)
from matchflow.schemas import NUMERIC_FEATURES, REQUEST_NUMERIC_FIELDS
from matchflow.sources.tables import write_parquet
from matchflow.sources.workspace import new_output_path


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the training table by ``match_id``."""
    return profiling.preview(load_training_table(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column with exact quartiles, and also write a rounded report."""
    output_dir = new_output_path(spark, "summary")
    summary_df = write_parquet(
        summarise(load_training_table(spark, data_dir)), f"{output_dir}/exact"
    )
    write_parquet(round_report(summary_df), f"{output_dir}/report")
    return summary_df


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature per league."""
    features_df = load_training_table(spark, data_dir)
    return profiling.approximate_quartiles(features_df, NUMERIC_FEATURES, by="league")


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distributions of the label and the previous head-to-head result."""
    return profiling.class_shares(
        load_training_table(spark, data_dir), ["winner", "ls_winner"]
    )


def outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their correlation with a home win, an away win and a draw."""
    return correlation.outcome_correlations(
        load_training_table(spark, data_dir), NUMERIC_FEATURES
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return correlation.correlation_matrix(
        load_training_table(spark, data_dir), NUMERIC_FEATURES
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each numeric feature used by the served model."""
    features_df = load_training_table(spark, data_dir)
    inputs = load_served_model(spark, data_dir).features
    numeric_cols = [
        name for name in profiling.get_numeric_columns(features_df) if name in inputs
    ]
    return profiling.histograms(features_df, numeric_cols)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric fields in a scoring record."""
    return profiling.pair_density(
        load_training_table(spark, data_dir), REQUEST_NUMERIC_FIELDS
    )


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job and return its report, with one row per column."""
    features_path, model_path = get_table_paths(
        data_dir, "training_matches", "model_weights"
    )
    return profile_features(
        spark, features_path, model_path, new_output_path(spark, "profile")
    )
