"""Queries that run each streaming job over all available input and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchflow.plans.inputs import get_table_paths
from matchflow.schemas import COLLECTED_MATCHES
from matchflow.sources.workspace import new_output_path
from matchflow.streaming import betting, form, ingest, scoring, standings


def _run_job(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
) -> str:
    """Run a streaming job to completion on the named tables and return its new output directory."""
    output_dir = new_output_path(spark, job.__name__)
    job(spark, *get_table_paths(data_dir, *table_names), output_dir).awaitTermination()
    return output_dir


def stream_collect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored pages and return the extracted raw match rows."""
    output_dir = _run_job(ingest.collect_matches, spark, data_dir, "result_pages")
    return spark.read.schema(COLLECTED_MATCHES).parquet(f"{output_dir}/matches")


def stream_clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate scraped matches, returning cleaned values or a rejection reason."""
    output_dir = _run_job(ingest.clean_matches, spark, data_dir, "scraped_matches")
    clean_df, rejects_df = ingest.read_cleaned(spark, output_dir)
    reasons_df = rejects_df.select("match_id", "league", "reason")
    return clean_df.unionByName(reasons_df, allowMissingColumns=True)


def stream_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update feed and return the archive's updated league standings."""
    output_dir = _run_job(
        standings.follow_results, spark, data_dir, "match_results", "result_updates"
    )
    return standings.read_standings(spark, output_dir)


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return each team's form per season."""
    return form.read_form(
        spark, _run_job(form.follow_form, spark, data_dir, "match_results")
    )


def stream_betting_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream picks and their revisions to compute each external model's betting returns."""
    output_dir = _run_job(
        betting.follow_picks, spark, data_dir, "model_picks", "match_results"
    )
    return betting.read_returns(spark, output_dir)


def stream_bet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream picks and result updates, and return the status of each model's latest pick."""
    table_names = "model_picks", "result_updates", "match_results"
    return betting.read_ledger(
        spark, _run_job(betting.follow_bets, spark, data_dir, *table_names)
    )


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logged requests and return the scored records."""
    job = scoring.score_arriving_requests
    output_dir = _run_job(job, spark, data_dir, "score_requests", "model_weights")
    return spark.read.parquet(f"{output_dir}/scored")
