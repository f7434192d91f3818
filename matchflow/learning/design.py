"""Design matrix construction and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import (
    AWAY_TEAM,
    DRAW,
    HOME_TEAM,
    encode_label,
    indicator,
)
from matchflow.operators.scaling import Bounds
from matchflow.schemas import NUMERIC_FEATURES

# Sentinel far below any real rank, count or odds, so models can distinguish missing values.
MISSING_VALUE = -33.0
SEED = 101
TEST_FRACTION = 0.2

LAST_WINNER_INDICATORS = {
    "ls_winner_missing": None,
    "ls_winner_away_team": AWAY_TEAM,
    "ls_winner_draw": DRAW,
    "ls_winner_home_team": HOME_TEAM,
}
ALL_INPUTS = (*NUMERIC_FEATURES, *LAST_WINNER_INDICATORS)


def model_input(name: str, missing: float = MISSING_VALUE) -> Column:
    """Derive the named model input from the feature table, as a double without nulls or NaNs."""
    if name in LAST_WINNER_INDICATORS:
        return indicator("ls_winner", LAST_WINNER_INDICATORS[name]).alias(name)
    return F.expr(f"coalesce(nanvl(double(`{name}`), NULL), {missing!r}D) AS `{name}`")


def design_matrix(
    features_df: DataFrame,
    input_cols: Sequence[str] = ALL_INPUTS,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Select only ``match_id``, ``keep``, ``label`` and the inputs, to avoid target leakage."""
    label = encode_label(F.col("winner")).alias("label")
    return features_df.select("match_id", *keep, label, *map(model_input, input_cols))


def is_test(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return whether a row is in the test set, based only on a hash of the seed and ``match_id``.

    The split is deterministic across jobs, even if rows are reordered or added. It is not
    chronological: the training set includes matches played after those in the test set.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError("The test share must be at least 0 and below 1.")
    return F.expr(
        f"md5(concat('{seed}:', match_id)) < '{int(test_fraction * 16**4):04x}'"
    )


def holdout_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and test sets."""
    is_test_row = is_test()
    return df.filter(~is_test_row), df.filter(is_test_row)


def split_and_scale(
    design_df: DataFrame, input_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, both min-max scaled using the training set's bounds."""
    train_df, _ = holdout_split(design_df)
    return holdout_split(Bounds.fit(train_df, input_cols).scale(design_df))


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``row_weight`` column with mean 1 that gives every class the same total weight."""
    class_counts = dict(df.groupBy("label").count().collect())
    mean_class_size = sum(class_counts.values()) / max(len(class_counts), 1)
    weight = F.lit(None).cast("double")
    for label, count in class_counts.items():
        weight = F.when(F.col("label") == label, mean_class_size / count).otherwise(
            weight
        )
    return df.withColumn("row_weight", weight)
