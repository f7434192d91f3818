"""Jobs that score logged requests and open fixtures with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.learning.linear_model import LinearModel
from matchflow.operators.features import scoring_records
from matchflow.schemas import SCORE_REQUESTS
from matchflow.serving.requests import (
    request_replies,
    with_request_status,
    score_requests,
)
from matchflow.serving.scoring import predict_fixtures
from matchflow.sources.maintained import read_archive
from matchflow.sources.tables import read_parquet, write_parquet
from matchflow.sources.text_files import write_json
from matchflow.sources.workspace import scratch_scope


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the ID and body of each logged request, dropping duplicates."""
    return (
        read_parquet(spark, path, SCORE_REQUESTS)
        .select("request_id", "body")
        .distinct()
    )


def check_requests(spark: SparkSession, requests: str, output_dir: str) -> DataFrame:
    """Validate that each logged request can be scored.

    Writes every status to the ``checked`` table and invalid bodies to the ``quarantine`` table.
    """
    status_df = with_request_status(read_requests(spark, requests)).selectExpr(
        "request_id", "if(status = 'ok', NULL, body) AS body", "status", "records"
    )
    checked_df = write_parquet(status_df, f"{output_dir}/checked")
    write_parquet(
        checked_df.filter("status != 'ok'").drop("records"), f"{output_dir}/quarantine"
    )
    return checked_df.drop("body")


def score_request_log(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score each record in the logged requests and write its inputs and prediction as JSON."""
    scored_df = score_requests(
        read_requests(spark, requests), LinearModel.load(spark, model)
    )
    return write_json(scored_df, output)


def reply_to_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Write a JSON reply for each logged request; malformed requests get an empty array."""
    replies_df = request_replies(
        read_requests(spark, requests), LinearModel.load(spark, model)
    )
    return write_json(replies_df, output)


@scratch_scope()
def write_fixture_records(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write a JSON scoring record for each of the archive's open fixtures."""
    return write_json(scoring_records(read_archive(spark, archive)), output)


@scratch_scope()
def score_fixtures(
    spark: SparkSession, archive: str, model: str, output: str
) -> DataFrame:
    """Write a table of predictions for the archive's open fixtures."""
    matches_df = read_archive(spark, archive)
    return write_parquet(
        predict_fixtures(matches_df, LinearModel.load(spark, model)), output
    )
