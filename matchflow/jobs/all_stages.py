"""Resumable end-to-end pipeline from stored pages to a saved model.

Each stage reads the previous stage's tables. Once its output is complete, it writes a completion
marker under ``receipts`` with its row counts and a digest of the page files. A run skips
completed stages and reruns the rest from scratch, so partial output is never read.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchflow.functions.outcomes import CLASS_PROBABILITIES
from matchflow.jobs.clean import write_clean_and_rejects
from matchflow.jobs.collect import extract_matches_with_ids
from matchflow.jobs.train import refit_and_save
from matchflow.learning.design import (
    ALL_INPUTS,
    design_matrix,
    holdout_split,
    split_and_scale,
)
from matchflow.learning.logistic import fit_logistic
from matchflow.learning.selection import SELECTED_INPUTS, eliminate_features
from matchflow.learning.tuning import tune_logistic
from matchflow.operators.features import prematch_features
from matchflow.schemas import (
    BIGINT,
    CLEAN_MATCHES,
    DOUBLE,
    FEATURE_TABLE,
    RESULT_PAGES,
    SCRAPED_MATCHES,
    STRING,
    build_schema,
)
from matchflow.sources.filesystem import is_committed
from matchflow.sources.tables import (
    compute_files_digest,
    read_parquet,
    create_small_dataframe,
    write_parquet,
)
from matchflow.sources.workspace import scratch_scope

_STAGE_METRICS_SCHEMA = build_schema(
    stage=STRING, rows_in=BIGINT, rows_out=BIGINT, accuracy=DOUBLE, pages=STRING
)


class _RunContext(NamedTuple):
    spark: SparkSession
    pages: str
    folder: str


class _StageMetrics(NamedTuple):
    rows_in: int
    rows_out: int
    accuracy: float | None = None


def _run_collect_stage(run: _RunContext) -> _StageMetrics:
    raw_df = write_parquet(
        extract_matches_with_ids(run.spark, run.pages), f"{run.folder}/raw"
    )
    return _StageMetrics(
        read_parquet(run.spark, run.pages, RESULT_PAGES).count(), raw_df.count()
    )


def _run_clean_stage(run: _RunContext) -> _StageMetrics:
    raw_df = read_parquet(run.spark, f"{run.folder}/raw", SCRAPED_MATCHES)
    clean_df, _ = write_clean_and_rejects(
        raw_df, f"{run.folder}/clean", f"{run.folder}/rejects"
    )
    return _StageMetrics(raw_df.count(), clean_df.count())


def _run_features_stage(run: _RunContext) -> _StageMetrics:
    clean_df = read_parquet(run.spark, f"{run.folder}/clean", CLEAN_MATCHES)
    features_df = write_parquet(prematch_features(clean_df), f"{run.folder}/features")
    return _StageMetrics(clean_df.count(), features_df.count())


def _run_train_stage(run: _RunContext) -> _StageMetrics:
    features_df = read_parquet(run.spark, f"{run.folder}/features", FEATURE_TABLE)
    unscaled_train_df, _ = holdout_split(design_matrix(features_df))
    input_cols = (
        eliminate_features(unscaled_train_df, ALL_INPUTS)
        .models[SELECTED_INPUTS]
        .features
    )
    train_df, test_df = split_and_scale(
        design_matrix(features_df, input_cols), input_cols
    )
    best_params = tune_logistic(train_df, input_cols).best
    predictions_df = fit_logistic(train_df, input_cols, best_params).predict(test_df)
    holdout_df = write_parquet(
        predictions_df.select("match_id", "label", *CLASS_PROBABILITIES, "prediction"),
        f"{run.folder}/holdout_predictions",
    )
    refit_and_save(features_df, input_cols, best_params, f"{run.folder}/model")
    row_count = features_df.count()
    return _StageMetrics(
        row_count,
        row_count,
        holdout_df.selectExpr("avg(int(prediction = label))").first()[0],
    )


STAGES = {
    "collect": _run_collect_stage,
    "clean": _run_clean_stage,
    "features": _run_features_stage,
    "train": _run_train_stage,
}


def run_all_stages(spark: SparkSession, pages: str, output_dir: str) -> DataFrame:
    """Collect, clean, build features and train, resuming at the first unfinished stage.

    Returns per-stage metrics. Raises ``ValueError`` if the output directory contains a run
    on different input pages.
    """
    pages_digest = compute_files_digest(spark, pages)
    marker_paths = {name: f"{output_dir}/receipts/{name}" for name in STAGES}
    for name, stage in STAGES.items():
        if not is_committed(spark, marker_paths[name]):
            with scratch_scope():
                metrics = stage(_RunContext(spark, pages, output_dir))
            write_parquet(
                create_small_dataframe(
                    spark, [(name, *metrics, pages_digest)], _STAGE_METRICS_SCHEMA
                ),
                marker_paths[name],
            )
        elif (
            read_parquet(spark, marker_paths[name], _STAGE_METRICS_SCHEMA).first()[
                "pages"
            ]
            != pages_digest
        ):
            raise ValueError(
                f"{output_dir} holds a run on other pages; give these a new folder."
            )
    return (
        spark.read.schema(_STAGE_METRICS_SCHEMA)
        .parquet(*marker_paths.values())
        .drop("pages")
    )
