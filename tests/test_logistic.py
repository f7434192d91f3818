import numpy as np
import pytest
from matchflow.learning.design import (
    ALL_INPUTS,
    design_matrix,
    holdout_split,
    split_and_scale,
)
from matchflow.learning.league_models import fit_league_models, predict_by_league
from matchflow.learning.linear_model import LinearModel
from matchflow.operators.partitioning import MAX_GROUP_ROWS_SETTING
from matchflow.operators.scaling import Bounds
from matchflow.plans import betting, learning
from matchflow.sources.tables import create_small_dataframe
from tests.helpers import collect_rows, read_table_rows, write_tables
from tests.slow_models import (
    PROBABILITIES,
    SERVED_INPUTS,
    to_pandas_by_match_id,
    load_design_matrix,
    solve_optimal_weights,
    probabilities,
    min_max_scale,
)

INPUTS = list(ALL_INPUTS)


@pytest.fixture(scope="module")
def design(data_dir):
    return load_design_matrix(data_dir)


@pytest.fixture(scope="module")
def train(design):
    return design[~design.is_test]


@pytest.fixture(scope="module")
def held_out(design):
    return design[design.is_test]


def test_scaling_uses_training_bounds_and_restores_odds(spark, awkward_dir):
    design = load_design_matrix(awkward_dir)
    result = to_pandas_by_match_id(learning.minmax_scale(spark, awkward_dir))
    np.testing.assert_array_equal(
        result[INPUTS], min_max_scale(design, design[~design.is_test], INPUTS)
    )
    np.testing.assert_array_equal(result.a_odd_restored, design.a_odd)


def test_scaling_without_training_rows_returns_nulls(spark, awkward_dir, tmp_path):
    test_ids = load_design_matrix(awkward_dir).query("is_test").index
    all_rows = read_table_rows(awkward_dir, "training_matches")
    test_rows = [row for row in all_rows if row["match_id"] in test_ids]
    result = to_pandas_by_match_id(
        learning.minmax_scale(spark, write_tables(tmp_path, training_matches=test_rows))
    )
    assert len(result) == len(test_rows) and result.drop(columns="is_test").isna().all(
        axis=None
    )


def test_bounds_and_model_save_load_round_trip(spark, tmp_path):
    bounds = Bounds(b=(0.1, 2.0), a=(None, None))
    bounds.save(spark, str(tmp_path / "bounds"))
    assert list(Bounds.load(spark, str(tmp_path / "bounds")).items()) == list(
        bounds.items()
    )
    model = LinearModel(("z", "a"), np.random.default_rng(0).normal(size=(3, 3)))
    model.save(spark, str(tmp_path / "model"))
    loaded = LinearModel.load(spark, str(tmp_path / "model"))
    assert loaded.features == model.features and (loaded.weights == model.weights).all()


def test_probabilities_match_reference_solver(spark, data_dir, train, held_out):
    weights = solve_optimal_weights(min_max_scale(train, train, INPUTS), train.label)
    expected = probabilities(min_max_scale(held_out, train, INPUTS), weights)
    result = to_pandas_by_match_id(learning.fit_logistic(spark, data_dir))
    np.testing.assert_allclose(result[PROBABILITIES], expected, atol=1e-5)
    np.testing.assert_array_equal(
        result.prediction, np.argmax(result[PROBABILITIES], axis=1)
    )


def test_odds_ratios(spark, data_dir, train):
    expected = np.exp(solve_optimal_weights(train[SERVED_INPUTS], train.label)[1:])
    ratios = collect_rows(learning.class_odds_ratios(spark, data_dir))
    assert len(ratios) == 39
    for label, feature, ratio, rank in ratios:
        expected_ratio = expected[SERVED_INPUTS.index(feature), label]
        assert ratio == pytest.approx(expected_ratio, rel=1e-5)
        assert rank == (expected[:, label] >= expected_ratio).sum()


def test_recursive_feature_elimination_matches_reference_solver(spark, small_dir):
    train = load_design_matrix(small_dir).query("not is_test")
    remaining = list(INPUTS)
    dropped = []
    while len(remaining) > 13:
        importances = (
            solve_optimal_weights(train[remaining], train.label)[1:] ** 2
        ).sum(axis=1)
        dropped.append(
            (
                remaining.pop(importances.argmin()),
                pytest.approx(importances.min(), rel=0.01),
            )
        )
    result = learning.select_features_rfe(spark, small_dir)
    dropped_df = result.where("NOT selected").orderBy("dropped_round")
    assert collect_rows(dropped_df.select("feature", "importance")) == dropped
    assert collect_rows(dropped_df.select("dropped_round")) == [
        (step,) for step in range(1, 31)
    ]
    assert [
        row.feature for row in result.where("dropped_round IS NULL").collect()
    ] == remaining


@pytest.mark.parametrize("rows_per_task", [10**6, 200])
def test_per_league_models_match_reference_solver(
    spark, data_dir, train, held_out, configure, rows_per_task
):
    configure(MAX_GROUP_ROWS_SETTING, rows_per_task)
    result = to_pandas_by_match_id(learning.fit_league_models(spark, data_dir))
    assert result.index.equals(held_out.index)
    for league, league_test in held_out.groupby("league"):
        league_train = train[train.league == league]
        weights = solve_optimal_weights(
            min_max_scale(league_train, league_train, SERVED_INPUTS), league_train.label
        )
        expected = probabilities(
            min_max_scale(league_test, league_train, SERVED_INPUTS), weights
        )
        np.testing.assert_allclose(
            result.loc[league_test.index, PROBABILITIES], expected, atol=1e-5
        )
        assert (result.train_rows[league_test.index] == len(league_train)).all()


def test_league_missing_outcome_class_has_no_model(spark):
    schema = "league string, x double, label int"
    models = fit_league_models(
        create_small_dataframe(spark, [("a", 1.0, 0), ("a", 2.0, 1)], schema), ["x"]
    )
    test_df = create_small_dataframe(spark, [("a", 1.0, 0), ("unseen", 1.0, 0)], schema)
    predictions_df = predict_by_league(test_df, models, ["x"]).orderBy("league")
    expected = [(2, None, None), (0, None, None)]
    assert (
        collect_rows(predictions_df.select("train_rows", "p_home", "prediction"))
        == expected
    )


def test_walk_forward_trains_on_earlier_seasons_only(spark, data_dir, design):
    result = to_pandas_by_match_id(betting.walk_forward_backtest(spark, data_dir))
    for season, test_df in design.groupby("season"):
        train_df = design[design.season < season]
        bets = result[result.season == season]
        if train_df.label.nunique() < 3:
            assert bets.empty
            continue
        weights = solve_optimal_weights(train_df[SERVED_INPUTS], train_df.label)
        probs = probabilities(test_df[SERVED_INPUTS], weights)
        np.testing.assert_array_equal(bets.prediction, probs.argmax(axis=1))
        winning_odds = np.choose(
            test_df.label, [test_df.d_odd, test_df.a_odd, test_df.h_odd]
        ).clip(0)
        np.testing.assert_allclose(
            bets.payout, 100 * winning_odds * (bets.prediction == test_df.label)
        )
        assert (bets.train_rows == len(train_df)).all()
