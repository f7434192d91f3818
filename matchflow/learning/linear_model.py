"""Three-class linear model, stored as a plain table and evaluated with column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.outcomes import (
    CLASS_PROBABILITIES,
    CLASS_WEIGHTS,
    LABELS,
    argmax_label,
)
from matchflow.operators.correlation import rank_features
from matchflow.schemas import MODEL_WEIGHTS
from matchflow.sources.tables import read_parquet, create_small_dataframe, write_parquet

INTERCEPT = "intercept"
MAX_FEATURES = 1_000

_SCORE_COLUMNS = ("_draw_score", "_away_score", "_home_score")


def _with_prediction(df: DataFrame, score_exprs: Sequence[str]) -> DataFrame:
    """Add softmax class probabilities and the ``prediction`` label from three linear scores."""
    max_score = f"greatest({', '.join(_SCORE_COLUMNS)})"
    sum_exp = " + ".join(f"exp({score} - {max_score})" for score in _SCORE_COLUMNS)
    probabilities = {
        name: F.expr(f"exp({score} - {max_score}) / ({sum_exp})")
        for name, score in zip(CLASS_PROBABILITIES, _SCORE_COLUMNS)
    }
    label = F.when(
        F.isnotnull(_SCORE_COLUMNS[0]),
        argmax_label([F.col(score) for score in _SCORE_COLUMNS]),
    )
    scored_df = df.withColumns(dict(zip(_SCORE_COLUMNS, map(F.expr, score_exprs))))
    return scored_df.withColumns({**probabilities, "prediction": label}).drop(
        *_SCORE_COLUMNS
    )


def predict_with_row_models(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Score each row using its own weight arrays, in :meth:`LinearModel.by_class` format."""
    terms = ["1", *(f"`{name}`" for name in feature_cols)]
    score_exprs = [
        " + ".join(f"{weights_col}[{i}] * {term}" for i, term in enumerate(terms))
        for weights_col in CLASS_WEIGHTS
    ]
    return _with_prediction(df, score_exprs)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Ordered feature names and a weight matrix with a column per class and intercepts in row 0."""

    features: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model from a Parquet table in :meth:`to_table` format."""
        weights_df = read_parquet(spark, path, MODEL_WEIGHTS)
        rows = weights_df.orderBy("feature_no").take(MAX_FEATURES + 2)
        weights = {row.feature: [row[name] for name in CLASS_WEIGHTS] for row in rows}
        intercepts = weights.pop(INTERCEPT, [0.0] * len(LABELS))
        if not 0 < len(weights) <= MAX_FEATURES:
            raise ValueError(
                f"{path} must hold a model of 1 to {MAX_FEATURES} features."
            )
        return cls(tuple(weights), np.array([intercepts, *weights.values()]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its ordered feature names, overwriting any existing model."""
        write_parquet(self.to_table(spark).coalesce(1), path)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of weights per feature, indexed from 1, with the intercepts at index 0."""
        named_weights = zip((INTERCEPT, *self.features), self.weights.tolist())
        rows = [(name, i, *weights) for i, (name, weights) in enumerate(named_weights)]
        return create_small_dataframe(spark, rows, MODEL_WEIGHTS)

    def by_class(self) -> list[list[float]]:
        """Return each class's intercept and coefficients, in label order."""
        return self.weights.T.tolist()

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as the sum of its squared coefficients."""
        return dict(zip(self.features, (self.weights[1:] ** 2).sum(axis=1).tolist()))

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """Return the odds ratio for a unit increase in each feature, ranked within each class."""
        rows = [
            (label, name, ratios[label])
            for name, ratios in zip(self.features, np.exp(self.weights[1:]).tolist())
            for label in LABELS
        ]
        ratios_df = create_small_dataframe(
            spark, rows, "label int, feature string, odds_ratio double"
        )
        return rank_features(ratios_df, "odds_ratio", per="label")

    def score_sql(self, struct_col: str | None = None) -> list[str]:
        """Return each class's score as SQL, reading the features from ``struct_col`` if given."""
        prefix = f"{struct_col}." if struct_col else ""
        terms = ["1", *(f"{prefix}`{name}`" for name in self.features)]
        return [
            " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
            for weights in self.by_class()
        ]

    def predict(self, df: DataFrame, struct_col: str | None = None) -> DataFrame:
        """Add ``p_draw``, ``p_away``, ``p_home`` and the ``prediction`` label, with no shuffle."""
        return _with_prediction(df, self.score_sql(struct_col))
