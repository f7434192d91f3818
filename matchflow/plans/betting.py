"""Queries that evaluate picks against results: accuracy and flat-stake returns."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.jobs.backtest import walk_forward, write_ledger
from matchflow.operators import betting, evaluation
from matchflow.plans.inputs import (
    archive,
    played,
    load_served_model,
    get_table_paths,
    load_training_table,
)
from matchflow.serving.scoring import replay_model
from matchflow.sources.tables import read_table
from matchflow.sources.workspace import new_output_path


def _load_settled_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    picks_df = evaluation.final_picks(read_table(spark, data_dir, "model_picks"))
    return evaluation.settle_picks(picks_df, archive(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each external model."""
    return evaluation.confusion_counts(_load_settled_picks(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and accuracy for each external model."""
    return evaluation.classification_report(_load_settled_picks(spark, data_dir))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each external model's accuracy with the always-home and random-guess baselines."""
    return evaluation.baseline_accuracy(_load_settled_picks(spark, data_dir))


def settle_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ledger of final picks with their outcome, winning odds and payout."""
    paths = get_table_paths(data_dir, "model_picks", "match_results")
    return write_ledger(spark, *paths, new_output_path(spark, "ledger"))


def betting_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simulated betting returns for each external model."""
    totals_df = betting.bet_totals(_load_settled_picks(spark, data_dir), "model_name")
    return betting.returns(totals_df, pct_places=2)


def betting_returns_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's betting returns by league and season."""
    return betting.returns_by_season(_load_settled_picks(spark, data_dir))


def baseline_betting_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-league accuracy and returns of the always-home and always-favourite baselines."""
    picks_df = betting.baseline_picks(played(spark, data_dir))
    return betting.with_accuracy(
        betting.returns(betting.bet_totals(picks_df, "league", "strategy"))
    )


def served_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's per-season accuracy and returns on the training table."""
    return replay_model(
        load_training_table(spark, data_dir), load_served_model(spark, data_dir)
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bet on each match using a model trained on earlier seasons, and write per-season returns."""
    paths = get_table_paths(data_dir, "training_matches", "model_weights")
    bets_df = walk_forward(spark, *paths, new_output_path(spark, "walk-forward"))
    return bets_df.selectExpr(
        "match_id", "season", "train_rows", "outcome AS label", "prediction", "payout"
    )
