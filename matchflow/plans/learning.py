"""Queries that prepare the training data and fit, select and compare models."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.outcomes import CLASS_PROBABILITIES
from matchflow.jobs import all_stages, retrain, train
from matchflow.learning import comparison, design, logistic, selection, trees, tuning
from matchflow.learning.design import ALL_INPUTS
from matchflow.learning.folds import with_folds
from matchflow.learning.neighbours import NEARLY_EXACT, nearest_neighbours, vote
from matchflow.operators.betting import winning_odd
from matchflow.operators.partitioning import repartition_if_small
from matchflow.operators.scaling import Bounds
from matchflow.plans.inputs import (
    load_served_model,
    get_table_paths,
    load_training_table,
)
from matchflow.schemas import ODDS
from matchflow.sources.tables import get_table_path
from matchflow.sources.text_files import write_csv
from matchflow.sources.workspace import new_output_path

_PREDICTION_COLUMNS = (*CLASS_PROBABILITIES, "prediction")


def _load_design_matrix(
    spark: SparkSession,
    data_dir: str,
    inputs: Sequence[str] = ALL_INPUTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    return design.design_matrix(load_training_table(spark, data_dir), inputs, keep)


def _load_training_split(
    spark: SparkSession, data_dir: str, inputs: Sequence[str] = ALL_INPUTS
) -> DataFrame:
    return design.holdout_split(_load_design_matrix(spark, data_dir, inputs))[0]


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 43 model features for each match, with missing values imputed."""
    return _load_design_matrix(spark, data_dir)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the matches (about 20%) in the test set shared by all jobs."""
    return _load_design_matrix(spark, data_dir, inputs=()).withColumn(
        "is_test", design.is_test()
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all features using training set bounds, and save the bounds.

    The result also includes the odds restored to their original scale.
    """
    design_df = _load_design_matrix(spark, data_dir)
    bounds = Bounds.fit(design.holdout_split(design_df)[0], ALL_INPUTS)
    bounds.save(spark, new_output_path(spark, "bounds"))
    restored_odds = (
        F.round(bounds.unscaled(odds_col), 6).alias(f"{odds_col}_restored")
        for odds_col in ODDS
    )
    is_test = design.is_test().alias("is_test")
    return bounds.scale(design_df).select(
        "match_id", is_test, *ALL_INPUTS, *restored_odds
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five folds, stratified by class."""
    return with_folds(_load_training_split(spark, data_dir, inputs=()))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the training rows so that each outcome contributes equally."""
    return design.with_balanced_weights(
        _load_training_split(spark, data_dir, inputs=())
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all features and predict test set outcome probabilities."""
    train_df, test_df = design.split_and_scale(
        _load_design_matrix(spark, data_dir), ALL_INPUTS
    )
    predictions_df = logistic.fit_logistic(train_df, ALL_INPUTS).predict(test_df)
    return predictions_df.select("match_id", "label", *_PREDICTION_COLUMNS)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all features and predict test set outcome probabilities."""
    train_df, test_df = design.holdout_split(_load_design_matrix(spark, data_dir))
    predictions_df = trees.fit_random_forest(train_df, ALL_INPUTS).predict(test_df)
    return predictions_df.select("match_id", "label", *_PREDICTION_COLUMNS)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on all features and predict test set outcomes."""
    train_df, test_df = design.holdout_split(_load_design_matrix(spark, data_dir))
    predictions_df = trees.fit_gradient_boosting(train_df, ALL_INPUTS).predict(test_df)
    return predictions_df.select("match_id", "label", "prediction")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test match by a vote of the five nearest training matches in its league."""
    inputs = load_served_model(spark, data_dir).features
    train_df, test_df = design.split_and_scale(
        _load_design_matrix(spark, data_dir, inputs, keep=["league"]), inputs
    )
    return nearest_neighbours(train_df, test_df, inputs, within=["league"]).select(
        "match_id",
        "label",
        F.size("found").alias("neighbours"),
        F.array_max("found.distance").alias("far_distance"),
        vote().alias("prediction"),
    )


def knn_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test match's five approximate nearest training neighbours across all leagues."""
    inputs = load_served_model(spark, data_dir).features
    train_df, test_df = design.split_and_scale(
        _load_design_matrix(spark, data_dir, inputs), inputs
    )
    neighbours_df = nearest_neighbours(train_df, test_df, inputs, reach=NEARLY_EXACT)
    exploded_df = neighbours_df.withColumn("prediction", vote()).select(
        "*", F.posexplode("found")
    )
    return exploded_df.selectExpr(
        "match_id",
        "pos + 1 AS neighbour_no",
        "col.neighbour_id",
        "col.distance",
        "prediction",
    )


def fit_league_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per league, and predict that league's test matches with it."""
    paths = get_table_paths(data_dir, "training_matches", "model_weights")
    return train.train_league_models(
        spark, *paths, new_output_path(spark, "league-models")
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four classifiers' cross-validated accuracy on the same five training folds."""
    train_df, _ = design.split_and_scale(
        _load_design_matrix(spark, data_dir), ALL_INPUTS
    )
    return comparison.cross_validate_models(train_df, ALL_INPUTS)


def select_features_rfe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 13 features by recursive feature elimination and report the elimination order."""
    return selection.eliminate_features(
        _load_training_split(spark, data_dir), ALL_INPUTS
    ).report(spark)


def feature_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated accuracy for each feature count from 5 to 39."""
    train_df = _load_training_split(spark, data_dir)
    elimination = selection.eliminate_features(
        train_df, ALL_INPUTS, keep=min(selection.SWEPT_COUNTS)
    )
    return selection.feature_count_sweep(train_df, elimination)


def class_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-unit odds ratio of each of the served model's features for each outcome."""
    inputs = load_served_model(spark, data_dir).features
    return logistic.fit_logistic(
        _load_training_split(spark, data_dir, inputs), inputs
    ).odds_ratios(spark)


def _run_tuning(
    spark: SparkSession, data_dir: str, inputs: Sequence[str]
) -> tuning.Tuning:
    train_df, _ = design.split_and_scale(
        _load_design_matrix(spark, data_dir, inputs), inputs
    )
    return tuning.tune_logistic(train_df, inputs)


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of 28 combinations of penalty, intercept and class weighting."""
    return _run_tuning(
        spark, data_dir, load_served_model(spark, data_dir).features
    ).report(spark)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four classifiers' predictions per test match, with its label and winning odds."""
    inputs = load_served_model(spark, data_dir).features
    _, predictions_df = train.predict_test_rows(
        load_training_table(spark, data_dir), inputs
    )
    prediction_cols = (f"pred_{name}" for name in comparison.MODEL_NAMES)
    winning_odds_col = winning_odd(F.col("label")).alias("winning_odd")
    return predictions_df.select(
        "match_id", "label", winning_odds_col, *prediction_cols
    )


def holdout_betting_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest flat-stake betting returns on each classifier's test set predictions."""
    paths = get_table_paths(data_dir, "training_matches", "model_weights")
    return train.bet_on_test_rows(spark, *paths, new_output_path(spark, "holdout-bets"))


def refit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the tuned model on all matches, save it and return the reloaded weights."""
    inputs = load_served_model(spark, data_dir).features
    best_params = _run_tuning(spark, data_dir, inputs).best
    features_df = load_training_table(spark, data_dir)
    model = train.refit_and_save(
        features_df, inputs, best_params, new_output_path(spark, "model")
    )
    param_cols = {name: F.lit(value) for name, value in asdict(best_params).items()}
    return model.to_table(spark).withColumns(param_cols)


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the training table as a CSV feature file and run the full training job on it."""
    output_dir = new_output_path(spark, "training")
    features_path = f"{output_dir}/features"
    write_csv(
        repartition_if_small(load_training_table(spark, data_dir)),
        features_path,
        keep_empty_text=True,
    )
    return train.train_outcome_model(
        spark, features_path, f"{output_dir}/reports", f"{output_dir}/model"
    )


def update_retrain_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update feed, retrain the model and predict the remaining unplayed fixtures."""
    paths = get_table_paths(
        data_dir, "match_results", "result_updates", "model_weights"
    )
    return retrain.update_retrain_predict(
        spark, *paths, new_output_path(spark, "retraining")
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from stored pages to a saved model and return row counts per stage."""
    pages_path = get_table_path(data_dir, "result_pages")
    return all_stages.run_all_stages(
        spark, pages_path, new_output_path(spark, "all-stages")
    )
