"""An interpretable quality classifier: an additive model with pairwise interactions.

Text features are extracted once, the model is fitted on a bounded sample of labelled documents,
and each document is scored by summing one lookup table entry per feature and feature pair. No
text is shuffled.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.columns import document_text
from matchflow.llm.kernels import additive, text_features
from matchflow.llm.kernels.additive import Model, Term
from matchflow.llm.kernels.text_features import FEATURES
from matchflow.sources.tables import create_small_dataframe

MODEL_SCHEMA = (
    "features array<string>, edges array<array<double>>, log_odds array<double>"
)


def with_text_features(documents: DataFrame) -> DataFrame:
    """Add ``features``, the model's input array of :data:`FEATURES`, computed from the full text.

    All features are 0 for null or empty text. An existing ``features`` column is replaced.
    """
    features_udf = F.arrow_udf(text_features.measure, "array<double>")
    return documents.withColumn(
        "features", features_udf(document_text().cast("binary"))
    )


def _sample_by_hash(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hash, so the result is independent of partitioning."""
    sample_key = F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 52)) / (1 << 52)
    # Filter first so that each task does not send its own top max_rows rows to the global limit.
    sampled = examples.filter(sample_key * examples.count() < max_rows)
    return sampled.orderBy(sample_key, "label").limit(max_rows)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 200_000,
    bins: int = 128,
    pairs: int = 6,
    cycles: int = 40,
    learning_rate: float = 0.1,
) -> Model:
    """Fit a model for ``label`` on :func:`with_text_features` rows joined to ``labels``.

    The join key is ``doc_id``. At most ``max_training_rows`` rows are sampled and collected to
    the driver. Each feature gets a lookup table of up to ``bins`` entries, as do the top
    ``pairs`` feature pairs. Each boosting cycle adds one shallow tree to every table.

    Rows with a null ID or a label other than 0 or 1, including null, are excluded from training.
    Duplicate labels count once. If either class is missing, the model predicts the smoothed
    positive rate for every document, which is 0.5 when there are no examples.
    """
    targets = labels.select("doc_id", F.col(label).alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    examples = features_df.select("doc_id", "features").join(
        targets.distinct(), "doc_id"
    )
    sample = _sample_by_hash(examples, max_training_rows).toArrow()
    x_train = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    y_train = sample["label"].to_numpy().astype(float)
    return additive.fit(
        np.asfortranarray(x_train), y_train, bins, pairs, cycles, learning_rate
    )


def score_quality(features_df: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of label 1, to the output of :func:`with_text_features`.

    Each row is scored independently, including those with null or empty text, so IDs may be null
    or duplicated and identical texts get the same score. An existing ``score`` column is replaced
    and all others pass through. Empty input returns an empty DataFrame.
    """
    score_udf = F.arrow_udf(lambda features: model.probabilities(features), "double")
    return features_df.withColumn("score", score_udf("features"))


def model_to_table(spark: SparkSession, model: Model) -> DataFrame:
    """Serialize the model as one row per term, plus an intercept row with no features."""
    terms = [
        (
            [FEATURES[i] for i in term.features],
            [edges.tolist() for edges in term.edges],
            term.table.ravel().tolist(),
        )
        for term in model.terms
    ]
    return create_small_dataframe(
        spark, [([], [], [model.intercept]), *terms], MODEL_SCHEMA
    )


def model_from_table(table: DataFrame) -> Model:
    """Deserialize a model from the output of :func:`model_to_table`."""
    intercept, *terms = sorted(table.collect(), key=lambda row: row["features"])
    return Model(
        intercept["log_odds"][0],
        [
            Term(
                tuple(FEATURES.index(name) for name in row["features"]),
                tuple(np.array(edges) for edges in row["edges"]),
                np.reshape(row["log_odds"], [len(edges) + 1 for edges in row["edges"]]),
            )
            for row in terms
        ],
    )
