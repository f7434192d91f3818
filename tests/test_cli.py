import inspect

import pytest

from matchflow import cli
from matchflow.plans.specs import render_sql
from matchflow.schemas import MATCH_RESULTS
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)
from tests.pages import get_latest_match_rows


def run(job, **paths):
    cli.main(
        [job, *(f"--{name.replace('_', '-')}={path}" for name, path in paths.items())]
    )


def get_feed_paths(folder):
    tables = {"archive": "match_results", "updates": "result_updates"}
    return {option: f"{folder}/{name}.parquet" for option, name in tables.items()}


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_parameters_are_exposed_as_cli_options(name):
    parameters = inspect.signature(cli.JOBS[name]).parameters
    path_params = [
        param for param in parameters if param not in ("spark", "pace", "line_per_row")
    ]
    argv = [f"--{param.replace('_', '-')}={param}" for param in path_params]
    options = vars(cli.build_parser().parse_args([name, *argv]))
    assert [options[param] for param in path_params] == path_params
    assert ("line_per_row" in options) == ("line_per_row" in parameters)


def test_missing_path_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["features", "--archive", "matches"])
    assert "--output-dir" in capsys.readouterr().err


def test_check_requests_quarantines_invalid_requests(spark, awkward_dir, tmp_path):
    requests_path = f"{awkward_dir}/score_requests.parquet"
    cli.main(
        ["check-requests", "--requests", requests_path, "--output-dir", str(tmp_path)]
    )
    invalid_requests_sql = f"""
        SELECT DISTINCT request_id, body, status
        FROM ({render_sql("request_outcomes")}) JOIN score_requests USING (request_id)
        WHERE status <> 'ok'
    """
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        run_sql(invalid_requests_sql, awkward_dir),
    )


def test_stream_processes_available_input_and_terminates(spark, awkward_dir, tmp_path):
    scraped_path = f"{awkward_dir}/scraped_matches.parquet"
    cli.main(["stream-clean", "--scraped", scraped_path, "--output-dir", str(tmp_path)])
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects").drop("batch")
    assert_same_rows(rejects_df, run_sql(render_sql("rejected_matches"), awkward_dir))


def test_clean_deduplicates_refetched_matches(spark, data_dir, tmp_path):
    pages_path = f"{data_dir}/result_pages.parquet"
    latest_rows = get_latest_match_rows(read_table_rows(data_dir, "result_pages"))
    write_tables(
        tmp_path, scraped_matches=[(i, *row[:-1]) for i, row in enumerate(latest_rows)]
    )
    expected = run_sql(render_sql("clean_matches"), tmp_path).drop_columns("match_id")
    run("collect", pages=pages_path, raw_csv=tmp_path / "collected")
    run("merge-pages", pages=pages_path, raw_table=tmp_path / "merged")
    for raw_dir in ("collected", "merged"):
        run("clean", raw_csv=tmp_path / raw_dir, output_dir=tmp_path)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/clean").drop("match_id"), expected
        )


def test_builds_features_and_predictions_from_merged_archive(
    spark, awkward_dir, tmp_path
):
    merged_path = tmp_path / "merged"
    model_path = f"{awkward_dir}/model_weights.parquet"
    run("merge-updates", **get_feed_paths(awkward_dir), merged_table=merged_path)
    run("features", archive=merged_path, output_dir=tmp_path)
    run(
        "score-fixtures",
        archive=merged_path,
        model=model_path,
        output=tmp_path / "predicted",
    )
    matches = run_sql(render_sql("merge_result_updates"), awkward_dir).select(
        MATCH_RESULTS.names
    )
    weights = read_table_rows(awkward_dir, "model_weights")
    write_tables(tmp_path, match_results=collect_rows(matches), model_weights=weights)
    specs = {
        "features": "build_prematch_feature_table",
        "predicted": "predict_fixtures",
    }
    for name, spec in specs.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"),
            run_sql(render_sql(spec), tmp_path),
        )


def test_input_without_data_files_raises_and_preserves_existing_output(spark, tmp_path):
    for name in (
        "archive/_SUCCESS",
        "archive/older/part.parquet",
        "out/features/part.parquet",
    ):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).touch()
    with pytest.raises(FileNotFoundError, match="no data files"):
        run("features", archive=tmp_path / "archive", output_dir=tmp_path / "out")
    assert (tmp_path / "out/features/part.parquet").exists()
