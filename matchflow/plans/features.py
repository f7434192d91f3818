"""Queries that build, refresh and audit feature tables."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs.features import build_as_coded_features, build_prematch_features
from matchflow.jobs.updates import refresh_features
from matchflow.operators import audits
from matchflow.operators.partitioning import repartition_if_small
from matchflow.plans.inputs import archive, played, get_table_paths, load_training_table
from matchflow.sources.tables import read_table, get_table_path
from matchflow.sources.text_files import write_csv
from matchflow.sources.workspace import new_output_path


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the scraped matches as raw CSV and build the legacy (as-coded) feature file."""
    output_dir = new_output_path(spark, "as-coded-features")
    write_csv(
        repartition_if_small(read_table(spark, data_dir, "scraped_matches")),
        f"{output_dir}/raw",
    )
    return build_as_coded_features(spark, f"{output_dir}/raw", output_dir)


def build_prematch_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the archive's played matches, without target leakage."""
    matches_path = get_table_path(data_dir, "match_results")
    return build_prematch_features(
        spark, matches_path, new_output_path(spark, "prematch-features")
    )


def refresh_features_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the features affected by the update feed and return the stored feature table."""
    matches_path, updates_path = get_table_paths(
        data_dir, "match_results", "result_updates"
    )
    return refresh_features(
        spark, matches_path, updates_path, new_output_path(spark, "refreshed-features")
    )


def feature_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between each feature's legacy (as-coded) and pre-match values."""
    return audits.compare_feature_definitions(played(spark, data_dir))


def rank_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much end-of-season rank leakage inflates forecast performance per league."""
    return audits.measure_rank_leakage(played(spark, data_dir))


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that appear in the archive more than once on the same date."""
    return audits.schedule_conflicts(archive(spark, data_dir))


def team_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and false positives when searching matches by each team's name."""
    return audits.count_name_mentions(archive(spark, data_dir))


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table rows that fail validation and the rules they violate."""
    return audits.find_rule_violations(load_training_table(spark, data_dir))
