"""Per-league logistic regression models, trained in a single job.

Each league is fitted in a single task unless it is too large, in which case training is distributed
across executors. Both paths minimise the same objective, and the models are kept in a DataFrame.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import CLASS_WEIGHTS, LABELS
from matchflow.kernels.softmax import fit_group
from matchflow.learning.examples import Examples
from matchflow.learning.linear_model import predict_with_row_models
from matchflow.learning.logistic import (
    MAX_ITERATIONS,
    TOLERANCE,
    Candidate,
    fit_candidates,
)
from matchflow.operators.groups import left_join_lookup
from matchflow.operators.partitioning import get_max_group_rows
from matchflow.sources.tables import create_small_dataframe
from matchflow.sources.workspace import materialize

_WEIGHTS_SCHEMA = "league string, " + ", ".join(
    f"{name} array<double>" for name in CLASS_WEIGHTS
)
_LARGE_LEAGUE_BATCH_SIZE = 256


def _scaled(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Min-max scale the input columns using each row's ``lows`` and ``highs`` arrays."""
    ranges = {
        name: (f"lows[{i}]", f"highs[{i}] - lows[{i}]")
        for i, name in enumerate(input_cols)
    }
    return df.withColumns(
        {
            name: F.expr(f"coalesce(try_divide(`{name}` - {min_sql}, {range_sql}), 0D)")
            for name, (min_sql, range_sql) in ranges.items()
        }
    )


def _fit_large_leagues(
    train_df: DataFrame, leagues_df: DataFrame, input_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Fit large leagues in batches of bounded size, yielding a weights DataFrame per batch."""
    spark = train_df.sparkSession
    league_names = (row.league for row in leagues_df.select("league").toLocalIterator())
    while batch := list(islice(league_names, _LARGE_LEAGUE_BATCH_SIZE)):
        league_index_df = create_small_dataframe(
            spark, enumerate(batch), "league_no int, league string"
        )
        candidates = [
            Candidate(tuple(input_cols), parts=frozenset({i}))
            for i in range(len(batch))
        ]
        with Examples(
            train_df.join(F.broadcast(league_index_df), "league"),
            input_cols,
            "league_no",
        ) as examples:
            models = fit_candidates(examples, candidates)
        weights = [(name, *model.by_class()) for name, model in zip(batch, models)]
        yield create_small_dataframe(spark, weights, _WEIGHTS_SCHEMA)


def fit_league_models(train_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Fit a model per league, returning ``train_rows``, ordered ``features``, bounds and weights.

    Each class's weights start with its intercept and apply to inputs scaled by the league's own
    ``lows`` and ``highs``. Weights are null unless the league's data contains all three outcomes.
    """
    league_stats_df = materialize(
        train_df.groupBy("league").agg(
            F.count("*").alias("train_rows"),
            (F.size(F.collect_set("label")) == len(LABELS)).alias("has_model"),
            F.array(*map(F.min, input_cols)).alias("lows"),
            F.array(*map(F.max, input_cols)).alias("highs"),
        )
    )
    trainable_df = league_stats_df.filter("has_model")
    scaled_df = _scaled(
        left_join_lookup(train_df, trainable_df, ["league"]).filter("has_model"),
        input_cols,
    )
    is_large = F.col("train_rows") > get_max_group_rows(train_df.sparkSession)
    fit_league = partial(
        fit_group, names=CLASS_WEIGHTS, tolerance=TOLERANCE, max_passes=MAX_ITERATIONS
    )
    small_leagues = (
        scaled_df.filter(~is_large)
        .select("league", *input_cols, "label")
        .groupBy("league")
    )
    weights_df = reduce(
        DataFrame.union,
        _fit_large_leagues(scaled_df, trainable_df.filter(is_large), input_cols),
        small_leagues.applyInArrow(lambda table: fit_league(table), _WEIGHTS_SCHEMA),
    )
    models_df = league_stats_df.join(weights_df, "league", "left").withColumn(
        "features", F.lit(list(input_cols))
    )
    return models_df.select(
        "league", "train_rows", "features", "lows", "highs", *CLASS_WEIGHTS
    )


def predict_by_league(
    df: DataFrame, models_df: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Add probabilities and a prediction from each row's league model, or nulls if it has none."""
    joined_df = left_join_lookup(df, models_df.drop("features"), ["league"]).fillna(
        {"train_rows": 0}
    )
    return predict_with_row_models(_scaled(joined_df, input_cols), input_cols)
