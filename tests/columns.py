"""Expected output schemas for queries that have no reference SQL."""

from pyspark.sql.types import StructType

from matchflow.learning.design import ALL_INPUTS

EXPECTED_SCHEMAS = {
    "class_odds_ratios": "label int, feature string, odds_ratio double, feature_rank int",
    "collect_matches": """page_id bigint, row_no int, league string, season string,
        match_date string, match_name string, result string, h_odd string, d_odd string,
        a_odd string""",
    "cross_validate_models": """model_name string, fold_no int, train_rows bigint, fold_rows bigint,
        accuracy double, mean_accuracy double, std_accuracy double""",
    "feature_count_sweep": """feature_count int, features string, train_rows bigint,
        mean_accuracy double, std_accuracy double""",
    "feature_quartiles_approx": """league string, feature string, value_count bigint, q25 double,
        q50 double, q75 double""",
    "fit_gradient_boosting": "match_id bigint, label int, prediction int",
    "fit_league_models": """match_id bigint, league string, label int, train_rows bigint,
        p_draw double, p_away double, p_home double, prediction int""",
    "fit_logistic": """match_id bigint, label int, p_draw double, p_away double, p_home double,
        prediction int""",
    "fit_random_forest": """match_id bigint, label int, p_draw double, p_away double, p_home double,
        prediction int""",
    "holdout_betting_returns": """model_name string, train_rows bigint, bets bigint,
        bets_won bigint, accuracy double, home_accuracy double, investment double, payout double,
        net_return double, return_pct double""",
    "knn_classify": """match_id bigint, label int, neighbours int, far_distance double,
        prediction int""",
    "knn_neighbours_approx": """match_id bigint, neighbour_no int, neighbour_id bigint,
        distance double, prediction int""",
    "merge_recrawled_matches": """league string, season string, match_date string,
        match_name string, result string, h_odd string, d_odd string, a_odd string,
        page_id bigint""",
    "minmax_scale": f"""match_id bigint, is_test boolean, {" double, ".join(ALL_INPUTS)} double,
        h_odd_restored double, d_odd_restored double, a_odd_restored double""",
    "page_crawl_audit": """league string, url string, fetches bigint, failed_fetches bigint,
        pages_seen bigint, last_page int, missing_pages bigint, repeat_fetches bigint""",
    "pages_to_standings": """league string, season int, team string, played bigint, points bigint,
        goals bigint, goals_sf bigint, goals_df bigint, team_rank int""",
    "predict_holdout": """match_id bigint, label int, winning_odd double, pred_logistic int,
        pred_random_forest int, pred_gradient_boosting int, pred_knn int""",
    "refit_final_model": """feature string, feature_no int, w_draw double, w_away double,
        w_home double, c double, fit_intercept boolean, balanced boolean""",
    "request_replies": """request_id bigint, records int, home_wins int, away_wins int, draws int,
        reply string""",
    "run_all_stages": "stage string, rows_in bigint, rows_out bigint, accuracy double",
    "select_features_rfe": "feature string, selected boolean, dropped_round int, importance double",
    "stratified_folds": "match_id bigint, label int, fold_no int",
    "stream_collect_matches": """page_id bigint, row_no int, league string, season string,
        match_date string, match_name string, result string, h_odd string, d_odd string,
        a_odd string""",
    "train_outcome_model": """model_name string, features string, train_rows bigint,
        test_rows bigint, cv_accuracy double, accuracy double, investment double, net_return double,
        return_pct double""",
    "tune_logistic": """c double, fit_intercept boolean, balanced boolean, train_rows bigint,
        mean_accuracy double, is_best boolean""",
    "update_retrain_predict": """match_id bigint, league string, match_date date, home_team string,
        away_team string, train_rows bigint, c double, fit_intercept boolean, balanced boolean,
        p_draw double, p_away double, p_home double, prediction string, picked_odd double""",
    "walk_forward_backtest": """match_id bigint, season int, train_rows bigint, label int,
        prediction int, payout double""",
}


def assert_expected_schema(df, name):
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[name]).simpleString()
    )
