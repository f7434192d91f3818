from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from matchflow import cli
from matchflow.jobs import all_stages
from matchflow.learning.design import design_matrix, split_and_scale
from matchflow.learning.linear_model import LinearModel
from matchflow.plans import learning
from tests.columns import assert_expected_schema
from tests.helpers import collect_rows, read_table_rows, write_tables
from tests.pages import get_latest_match_rows
from tests.slow_models import PROBABILITIES, to_pandas_by_match_id, load_design_matrix


@pytest.fixture(scope="module")
def runs(spark, data_dir, large_dir):
    """Run slow training queries concurrently, as their many small jobs leave most cores idle."""
    large_data_queries = [
        "fit_gradient_boosting",
        "fit_random_forest",
        "run_all_stages",
    ]
    other_queries = [
        "train_outcome_model",
        "predict_holdout",
        "holdout_betting_returns",
    ]
    input_dirs = dict.fromkeys(large_data_queries, large_dir) | dict.fromkeys(
        other_queries, data_dir
    )
    with ThreadPoolExecutor(len(input_dirs)) as pool:
        return {
            name: pool.submit(getattr(learning, name), spark, path)
            for name, path in input_dirs.items()
        }


def get_accuracy_threshold(model_name, labels):
    return 0.36 if model_name == "knn" else (labels == 2).mean()


def test_random_forest_returns_valid_probabilities_and_beats_home_win_baseline(
    spark, data_dir
):
    result = to_pandas_by_match_id(learning.fit_random_forest(spark, data_dir))
    assert result.index.equals(load_design_matrix(data_dir).query("is_test").index)
    np.testing.assert_allclose(result[PROBABILITIES].sum(axis=1), 1)
    np.testing.assert_array_equal(
        result.prediction, np.argmax(result[PROBABILITIES], axis=1)
    )
    assert (result.prediction == result.label).mean() > (result.label == 2).mean()


@pytest.mark.parametrize("name", ["fit_random_forest", "fit_gradient_boosting"])
def test_tree_models_beat_home_win_baseline_by_margin_on_large_dataset(runs, name):
    result = runs[name].result()
    assert_expected_schema(result, name)
    result = to_pandas_by_match_id(result)
    assert len(result) >= 5_000
    assert (result.prediction == result.label).mean() >= (
        result.label == 2
    ).mean() + 0.03


def test_no_bets_are_placed_when_train_or_test_set_is_empty(spark, small_dir, tmp_path):
    input_dir = write_tables(
        tmp_path, training_matches=read_table_rows(small_dir, "training_matches")[:1]
    )
    assert learning.holdout_betting_returns(spark, input_dir).isEmpty()


def test_interrupted_pipeline_resumes_from_incomplete_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    pages_path = f"{small_dir}/result_pages.parquet"
    output_dir = str(tmp_path)
    build_features = all_stages.STAGES["features"]

    def simulate_interrupted_write(run):
        build_features(run)
        next((tmp_path / "features").glob("*.parquet")).write_bytes(b"half a file")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setitem(all_stages.STAGES, "features", simulate_interrupted_write)
        all_stages.run_all_stages(spark, pages_path, output_dir)
    clean_stage_files = sorted(tmp_path.glob("clean/*"))
    cli.main(["run-all", "--pages", pages_path, "--output-dir", output_dir])
    assert sorted(tmp_path.glob("clean/*")) == clean_stage_files

    stage_metrics = {
        row[0]: row[1:]
        for row in collect_rows(
            all_stages.run_all_stages(spark, pages_path, output_dir)
        )
    }
    page_rows = read_table_rows(small_dir, "result_pages")
    raw_count = len(get_latest_match_rows(page_rows))
    clean_count = raw_count - spark.read.parquet(f"{output_dir}/rejects").count()
    holdout_pdf = to_pandas_by_match_id(
        spark.read.parquet(f"{output_dir}/holdout_predictions")
    )
    assert stage_metrics == {
        "collect": (len(page_rows), raw_count, None),
        "clean": (raw_count, clean_count, None),
        "features": (clean_count, clean_count, None),
        "train": (
            clean_count,
            clean_count,
            pytest.approx((holdout_pdf.prediction == holdout_pdf.label).mean()),
        ),
    }
    assert len(LinearModel.load(spark, f"{output_dir}/model").features) == 13
    with pytest.raises(ValueError, match="other pages"):
        other_input_dir = write_tables(tmp_path / "others", result_pages=page_rows[:3])
        all_stages.run_all_stages(
            spark, f"{other_input_dir}/result_pages.parquet", output_dir
        )


def test_full_pipeline_beats_home_win_baseline_on_large_dataset(spark, runs):
    stage_metrics_df = runs["run_all_stages"].result()
    assert_expected_schema(stage_metrics_df, "run_all_stages")
    output_dir = stage_metrics_df.inputFiles()[0].rsplit("/", 3)[0]
    labels = to_pandas_by_match_id(
        spark.read.parquet(f"{output_dir}/holdout_predictions")
    ).label
    assert len(labels) >= 2_000
    assert (
        stage_metrics_df.where("stage = 'train'").first().accuracy
        > (labels == 2).mean()
    )
