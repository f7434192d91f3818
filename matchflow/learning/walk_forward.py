"""Walk-forward backtest: predict each season from earlier seasons to avoid look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import CLASS_WEIGHTS, LABELS
from matchflow.learning.design import design_matrix
from matchflow.learning.examples import Examples
from matchflow.learning.linear_model import predict_with_row_models
from matchflow.learning.logistic import Candidate, fit_candidates
from matchflow.schemas import ODDS
from matchflow.sources.tables import create_small_dataframe


def _fit_season_models(design_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Fit a model for each season whose prior seasons contain every label, in a single batch."""
    season_stats = (
        design_df.groupBy("season").agg(F.count("*"), F.collect_set("label")).collect()
    )
    candidates, keys = [], []
    prior_seasons = frozenset()
    train_rows = 0
    seen_labels = set()
    for season, row_count, season_labels in sorted(season_stats):
        if len(seen_labels) == len(LABELS):
            candidates.append(Candidate(tuple(input_cols), parts=prior_seasons))
            keys.append((season, train_rows))
        prior_seasons = prior_seasons | {season}
        train_rows = train_rows + row_count
        seen_labels.update(season_labels)
    with Examples(design_df, input_cols, part="season") as examples:
        models = fit_candidates(examples, candidates)
    weights_schema = ", ".join(f"{name} array<double>" for name in CLASS_WEIGHTS)
    rows = [(*key, *model.by_class()) for key, model in zip(keys, models)]
    return create_small_dataframe(
        design_df.sparkSession, rows, f"season int, train_rows bigint, {weights_schema}"
    )


def walk_forward_picks(features_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Return each match's outcome, odds and prediction from a logistic model of prior seasons."""
    design_df = design_matrix(
        features_df, input_cols, keep=["season", F.struct(*ODDS).alias("offered")]
    )
    # Safe to broadcast: there is at most one model per calendar year.
    joined_df = design_df.join(
        F.broadcast(_fit_season_models(design_df, input_cols)), "season"
    )
    return predict_with_row_models(joined_df, input_cols).selectExpr(
        "match_id",
        "season",
        "train_rows",
        "label AS outcome",
        "prediction",
        "offered.*",
    )
