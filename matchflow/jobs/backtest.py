"""Jobs that settle external models' bets and run walk-forward backtests without look-ahead."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.learning.linear_model import LinearModel
from matchflow.learning.walk_forward import walk_forward_picks
from matchflow.operators.betting import bet_totals, returns, with_accuracy, with_payout
from matchflow.operators.evaluation import PICK_KEY, final_picks, settle_picks
from matchflow.schemas import MODEL_PICKS
from matchflow.sources.maintained import read_archive
from matchflow.sources.match_files import read_features
from matchflow.sources.tables import read_parquet, write_parquet
from matchflow.sources.workspace import scratch_scope


def write_ledger(
    spark: SparkSession, picks: str, archive: str, ledger: str
) -> DataFrame:
    """Settle each model's final picks against match results at a flat stake and write the ledger."""
    final_picks_df = final_picks(read_parquet(spark, picks, MODEL_PICKS))
    settled_df = settle_picks(final_picks_df, read_archive(spark, archive))
    columns = (*PICK_KEY, "pick_id", "prediction", "outcome", "winning_odd", "payout")
    return write_parquet(with_payout(settled_df).select(*columns), ledger)


@scratch_scope()
def walk_forward(
    spark: SparkSession,
    features: str,
    model: str,
    output_dir: str,
    line_per_row: bool = False,
) -> DataFrame:
    """Backtest each season with a model trained on earlier seasons.

    Uses the saved model's input columns. Writes the ``bets`` table, which is returned, and the
    ``seasons`` table with per-season accuracy and betting returns.
    """
    input_cols = LinearModel.load(spark, model).features
    picks = walk_forward_picks(read_features(spark, features, line_per_row), input_cols)
    bets_df = write_parquet(with_payout(picks), f"{output_dir}/bets")
    write_parquet(
        with_accuracy(returns(bet_totals(bets_df, "season"))), f"{output_dir}/seasons"
    )
    return bets_df
