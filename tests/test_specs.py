"""Compare exact queries with their reference SQL in DuckDB, and check the schemas of the rest."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.columns import EXPECTED_SCHEMAS, assert_expected_schema
from tests.helpers import assert_meets_spec, find_query

SLICING_QUERIES = [
    "season_standings",
    "rank_to_date",
    "running_totals",
    "result_runs",
    "longest_streaks",
    "latest_matches",
    "last_meeting",
    "fixture_team_history",
    "fixture_scoring_records",
    "build_prematch_feature_table",
    "stream_team_form",
    "attach_season_ranks",
    "season_rank_changes",
    "build_feature_table",
    "rank_leak_audit",
    "refresh_features_after_updates",
    "stream_standings",
    "describe_features",
]
# These queries are slow, so their schemas are checked in the tests that verify their results.
SLOW_QUERIES = {
    "cross_validate_models",
    "fit_gradient_boosting",
    "fit_random_forest",
    "holdout_betting_returns",
    "predict_holdout",
    "run_all_stages",
    "train_outcome_model",
    "update_retrain_predict",
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected SQL comparisons concurrently, as they are latency-bound on tiny tables."""
    input_dir = request.getfixturevalue(request.param)
    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    query_names = {item.callspec.params["name"] for item in selected_tests}
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(assert_meets_spec, spark, name, input_dir)
            for name in sorted(query_names)
        }


def test_queries_without_sql_spec_have_expected_schema(spark, small_dir):
    def check_schema(name):
        assert_expected_schema(find_query(name)(spark, small_dir), name)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(check_schema, sorted(EXPECTED_SCHEMAS.keys() - SLOW_QUERIES)))
