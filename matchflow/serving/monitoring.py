"""Calibration and input drift monitoring for the served model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import (
    CLASS_ODDS,
    CLASS_PROBABILITIES,
    LABELS,
    encode_label,
)
from matchflow.learning.linear_model import LinearModel
from matchflow.operators.betting import ALL_ODDS_OFFERED
from matchflow.operators.groups import Groups
from matchflow.schemas import REQUEST_NUMERIC_FIELDS
from matchflow.serving.requests import request_records
from matchflow.serving.scoring import predict_as_served
from matchflow.sources.workspace import materialize

# Corrects for floating-point error that leaves a probability just below its bin's lower edge.
_EDGE_TOLERANCE = 1e-9
_MICROS_PER_DAY = 86_400_000_000


def compute_calibration(
    features_df: DataFrame, model: LinearModel, num_bins: int = 10
) -> DataFrame:
    """Compute observed outcome frequencies per probability bin for the model and the market.

    Market-implied probabilities are the inverse odds, normalised to sum to 1. Both forecasters
    are evaluated on the same matches: those with odds for all three outcomes.
    """
    inverse_odds_sum = sum(1 / F.col(odds_col) for odds_col in CLASS_ODDS)
    probabilities = {
        "market": [1 / F.col(odds_col) / inverse_odds_sum for odds_col in CLASS_ODDS],
        "model": [F.col(name) for name in CLASS_PROBABILITIES],
    }
    forecasts = [
        F.struct(
            F.lit(name).alias("forecaster"), F.lit(label).alias("outcome"), p.alias("p")
        )
        for name, class_probabilities in probabilities.items()
        for label, p in zip(LABELS, class_probabilities)
    ]
    predictions_df = predict_as_served(features_df.filter(ALL_ODDS_OFFERED), model)
    actual_label = encode_label(F.col("winner")).alias("label")
    forecasts_df = predictions_df.select(actual_label, F.inline(F.array(*forecasts)))
    bin_no = F.least(
        F.floor(num_bins * F.col("p") + _EDGE_TOLERANCE), F.lit(num_bins - 1)
    )
    return forecasts_df.groupBy(
        "forecaster", "outcome", bin_no.cast("int").alias("bin_no")
    ).agg(
        F.expr("count(*) AS matches"),
        F.expr("count_if(label = outcome) AS hits"),
        F.expr("avg(int(label = outcome)) AS hit_rate"),
        F.expr("avg(p) AS mean_probability"),
        F.expr("avg(pow(p - int(label = outcome), 2)) AS brier_score"),
    )


def _to_utc_date(timestamp_col: str) -> Column:
    micros = f"unix_micros({timestamp_col})"
    epoch_days = f"({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    return F.date_from_unix_date(F.expr(epoch_days).cast("int"))


def _value_counts(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Count rows by key, feature and ``value``, treating non-finite values as null."""
    unpivoted_df = df.unpivot(list(keys), list(feature_cols), "feature", "cell")
    value = F.expr("if(abs(double(cell)) < double('inf'), double(cell), NULL) AS value")
    return materialize(unpivoted_df.groupBy(*keys, "feature", value).count())


def _with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop null values and add ``up_to``, the group's count of values at or below the row's."""
    non_null_df = counts_df.filter("value IS NOT NULL").withColumn(
        "up_to", F.col("count")
    )
    return (
        Groups.of(non_null_df, keys)
        .ordered_by("value")
        .running({"up_to": "sum(up_to)"})
        .rows
    )


def compute_input_drift(
    requests_df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str] = REQUEST_NUMERIC_FIELDS,
) -> DataFrame:
    """Compute missing value counts and drift from the training data per UTC day and feature.

    ``requests_df`` must be deduplicated. ``distance`` is the exact Kolmogorov-Smirnov statistic:
    the maximum difference between the two empirical CDFs, or null if either sample is empty.
    The maximum occurs at or just below one of the day's observed values, so the training CDF is
    computed once rather than replicated for each day.
    """
    daily_keys = ["request_date", "feature"]
    dated_df = requests_df.withColumn("request_date", _to_utc_date("received_at"))
    request_counts_df = _value_counts(
        request_records(dated_df, feature_cols, daily_keys[:1]),
        daily_keys[:1],
        feature_cols,
    )
    train_counts_df = _value_counts(train_df, [], feature_cols)

    padded_counts_df = train_counts_df.union(
        request_counts_df.select("feature", "value", F.lit(0))
    )
    padded_counts_df = materialize(
        padded_counts_df.groupBy("feature", "value").agg(F.sum("count").alias("count"))
    )
    train_cumulative_df = _with_cumulative_counts(
        padded_counts_df, ["feature"]
    ).selectExpr(
        "feature", "value", "up_to AS train_up_to", "up_to - count AS train_below"
    )
    train_sizes_df = train_counts_df.groupBy("feature").agg(
        F.expr("sum(nvl2(value, count, 0)) AS train_values")
    )
    daily_df = request_counts_df.groupBy(*daily_keys).agg(
        F.expr("sum(count) AS records"), F.expr("sum(nvl2(value, 0, count)) AS missing")
    )
    # The sample sizes are safe to broadcast because there is only one row per feature.
    daily_df = materialize(
        daily_df.join(F.broadcast(train_sizes_df), "feature", "left").fillna(0)
    )
    ks_expr = """max(greatest(
        abs(up_to / (records - missing) - try_divide(train_up_to, train_values)),
        abs((up_to - count) / (records - missing) - try_divide(train_below, train_values))
    )) AS distance"""
    cdf_points_df = (
        _with_cumulative_counts(request_counts_df, daily_keys)
        .join(train_cumulative_df, ["feature", "value"])
        .join(daily_df, daily_keys)
    )
    return daily_df.join(
        cdf_points_df.groupBy(*daily_keys).agg(F.expr(ks_expr)), daily_keys, "left"
    )
