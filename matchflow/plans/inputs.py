"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.learning.linear_model import LinearModel
from matchflow.operators.matches import get_played_matches, team_match_log
from matchflow.sources.tables import read_table, get_table_path


def get_table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables, for use as job arguments."""
    return [get_table_path(data_dir, name) for name in names]


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all matches, both played and unplayed."""
    return read_table(spark, data_dir, "match_results")


def played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived matches that have both scores and two distinct teams."""
    return get_played_matches(archive(spark, data_dir))


def load_played_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the team match log for played matches."""
    return team_match_log(played(spark, data_dir))


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled feature table."""
    return read_table(spark, data_dir, "training_matches")


def load_served_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the currently served model."""
    return LinearModel.load(spark, get_table_path(data_dir, "model_weights"))
