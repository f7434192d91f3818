"""Pearson correlations over pairwise complete rows.

Hundreds of ``corr`` aggregates exceed Spark's codegen limits, and MLlib's correlation matrix does
not support missing values. Instead, each task computes partial moments for all pairs with a few
matrix products, and Spark merges the partial results.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.numbers import present
from matchflow.functions.outcomes import AWAY_TEAM, DRAW, HOME_TEAM, indicator
from matchflow.kernels.moments import MOMENTS, pair_moments
from matchflow.schemas import DOUBLE, INT, build_schema

OUTCOME_TARGETS = {"winner_h": HOME_TEAM, "winner_a": AWAY_TEAM, "winner_d": DRAW}


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``row_count`` and ``correlation`` for each ``(feature_a, feature_b)`` in one scan.

    The correlation is null if either column is constant over the rows where both are present.
    """
    col_names = sorted({name for pair in pairs for name in pair})
    index_pairs = [(col_names.index(a), col_names.index(b)) for a, b in pairs]
    partial_moments = df.select(
        *(present(name).alias(name) for name in col_names)
    ).mapInArrow(
        partial(pair_moments, pairs=index_pairs),
        build_schema(a=INT, b=INT, **dict.fromkeys(MOMENTS, DOUBLE)),
    )
    # Add a zero-count row per pair so every pair appears in the result even for empty input.
    values_sql = ", ".join(f"({a}, {b}, 0D)" for a, b in index_pairs)
    zero_counts = df.sparkSession.sql(f"VALUES {values_sql} AS empty(a, b, n)")
    partial_moments = partial_moments.unionByName(zero_counts, allowMissingColumns=True)
    mean_offsets = {
        f"off_{side}": F.expr(
            f"""mean_{side} - try_divide(sum(n * mean_{side}) OVER (PARTITION BY a, b),
                                         sum(n) OVER (PARTITION BY a, b))"""
        )
        for side in "ab"
    }
    correlation_sql = """
        if(min(min_a) < max(max_a) AND min(min_b) < max(max_b),
           try_divide(sum(ab + n * off_a * off_b),
                      sqrt(sum(aa + n * off_a * off_a)) * sqrt(sum(bb + n * off_b * off_b))),
           NULL)
    """
    moments_by_pair = partial_moments.withColumns(mean_offsets).groupBy("a", "b")
    names_array = F.lit(col_names)
    return moments_by_pair.agg(
        F.expr("bigint(sum(n)) AS row_count"),
        F.expr(correlation_sql).alias("correlation"),
    ).select(
        F.get(names_array, "a").alias("feature_a"),
        F.get(names_array, "b").alias("feature_b"),
        "row_count",
        "correlation",
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the correlation for each unordered pair of distinct features."""
    return pairwise_correlations(df, list(combinations(sorted(features), 2)))


def with_outcome_indicators(df: DataFrame) -> DataFrame:
    """One-hot encode the match outcome as ``winner_h``, ``winner_a`` and ``winner_d``."""
    return df.withColumns(
        {
            target: indicator("winner", winner)
            for target, winner in OUTCOME_TARGETS.items()
        }
    )


def rank_features(scores: DataFrame, score_col: str, per: str) -> DataFrame:
    """Add ``feature_rank``, ordered by signed score descending, nulls last, ties broken by name."""
    window = Window.partitionBy(per).orderBy(F.desc_nulls_last(score_col), "feature")
    return scores.withColumn("feature_rank", F.row_number().over(window))


def outcome_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the features by their correlation with each of the three outcomes."""
    pairs = list(product(OUTCOME_TARGETS, features))
    correlations = pairwise_correlations(with_outcome_indicators(df), pairs)
    renamed = correlations.withColumnsRenamed(
        {"feature_a": "target", "feature_b": "feature"}
    )
    return rank_features(renamed, "correlation", per="target")
