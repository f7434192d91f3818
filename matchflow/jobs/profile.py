"""Job that profiles a feature table and writes report tables for exploratory analysis."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.learning.design import LAST_WINNER_INDICATORS, model_input
from matchflow.learning.linear_model import LinearModel
from matchflow.operators import profiling
from matchflow.operators.correlation import outcome_correlations
from matchflow.schemas import NUMERIC_FEATURES
from matchflow.session import concurrently
from matchflow.sources.match_files import read_features
from matchflow.sources.tables import write_parquet
from matchflow.sources.workspace import scratch_scope

_REPORT_PLACES = 2
_CORRELATION_COLUMNS = {
    "winner_h": "corr_home",
    "winner_a": "corr_away",
    "winner_d": "corr_draw",
}


def summarise(df: DataFrame) -> DataFrame:
    """Return unrounded summary statistics for every numeric column except ``match_id``."""
    return profiling.describe(
        df, profiling.get_numeric_columns(df, exclude=["match_id"])
    )


def round_report(report_df: DataFrame) -> DataFrame:
    """Round the report's double columns for display."""
    double_cols = (name for name, dtype in report_df.dtypes if dtype == "double")
    return report_df.withColumns(
        {name: F.bround(name, _REPORT_PLACES) for name in double_cols}
    )


def _build_column_report(
    overview_df: DataFrame, correlations_df: DataFrame, input_cols: Collection[str]
) -> DataFrame:
    pivoted_df = correlations_df.groupBy(F.col("feature").alias("column_name")).agg(
        *(
            F.expr(f"max(if(target = '{target}', correlation, NULL)) AS {name}")
            for target, name in _CORRELATION_COLUMNS.items()
        )
    )
    stat_cols = ("mean", "min_value", "max_value")
    return overview_df.join(pivoted_df, "column_name", "left").select(
        *overview_df.drop(*stat_cols).columns,
        F.col("column_name").isin(*input_cols).alias("in_model"),
        *stat_cols,
        *_CORRELATION_COLUMNS.values(),
    )


@scratch_scope()
def profile_features(
    spark: SparkSession,
    features: str,
    model: str,
    report_dir: str,
    line_per_row: bool = False,
) -> DataFrame:
    """Write profiling reports for a feature table and model inputs; return the per-column report."""
    features_df = read_features(spark, features, line_per_row)
    input_cols = LinearModel.load(spark, model).features
    numeric_input_cols = [
        name for name in input_cols if name not in LAST_WINNER_INDICATORS
    ]
    encoded_df = features_df.select("*", *map(model_input, LAST_WINNER_INDICATORS))
    numeric_cols = profiling.get_numeric_columns(features_df, exclude=["match_id"])
    report_builders = {
        "shape": lambda: profiling.profile_columns(features_df, numeric_cols),
        "correlations": lambda: outcome_correlations(features_df, NUMERIC_FEATURES),
        "preview": lambda: profiling.preview(features_df),
        "summary": lambda: round_report(summarise(features_df)),
        "class_shares": lambda: profiling.class_shares(
            features_df, ["winner", "ls_winner"]
        ),
        "histograms": lambda: profiling.histograms(encoded_df, input_cols),
        "pair_density": lambda: profiling.pair_density(features_df, numeric_input_cols),
    }

    def write_report(name: str) -> DataFrame:
        return write_parquet(report_builders[name](), f"{report_dir}/{name}")

    overview_df, correlations_df, *_ = concurrently(
        spark, [partial(write_report, name) for name in report_builders]
    )
    return write_parquet(
        _build_column_report(overview_df, correlations_df, input_cols),
        f"{report_dir}/columns",
    )
