"""Queries that score logged requests and unplayed fixtures with the served model."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs import score
from matchflow.plans.inputs import (
    load_served_model,
    get_table_paths,
    load_training_table,
)
from matchflow.serving.monitoring import compute_calibration, compute_input_drift
from matchflow.serving.requests import align_model_inputs, request_records
from matchflow.sources.tables import read_table, get_table_path
from matchflow.sources.workspace import new_output_path


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return score.read_requests(spark, get_table_path(data_dir, "score_requests"))


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all requests into typed records, with null for missing fields."""
    return request_records(_read_requests(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and write invalid ones to a quarantine table."""
    requests_path = get_table_path(data_dir, "score_requests")
    return score.check_requests(
        spark, requests_path, new_output_path(spark, "checked-requests")
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each record with the model's features and indicate which were supplied."""
    return align_model_inputs(
        _read_requests(spark, data_dir), load_served_model(spark, data_dir)
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record and write its aligned features and predicted outcome as JSON."""
    paths = get_table_paths(data_dir, "score_requests", "model_weights")
    return score.score_request_log(
        spark, *paths, new_output_path(spark, "scored-requests")
    )


def request_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON response for each request and write the responses as JSON files."""
    paths = get_table_paths(data_dir, "score_requests", "model_weights")
    return score.reply_to_requests(spark, *paths, new_output_path(spark, "replies"))


def fixture_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON scoring record for each unplayed fixture, built from earlier results."""
    archive_path = get_table_path(data_dir, "match_results")
    return score.write_fixture_records(
        spark, archive_path, new_output_path(spark, "fixture-records")
    )


def predict_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted outcome and its betting odds for each unplayed fixture."""
    paths = get_table_paths(data_dir, "match_results", "model_weights")
    return score.score_fixtures(
        spark, *paths, new_output_path(spark, "fixture-predictions")
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and bookmaker probabilities with observed outcome frequencies."""
    return compute_calibration(
        load_training_table(spark, data_dir), load_served_model(spark, data_dir)
    )


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing value counts and drift from the training data per day and feature."""
    requests_df = read_table(spark, data_dir, "score_requests").distinct()
    return compute_input_drift(requests_df, load_training_table(spark, data_dir))
