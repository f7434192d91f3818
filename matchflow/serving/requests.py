"""Parse and score logged prediction requests, in batch or streaming mode.

All transformations operate on one request at a time, so none needs a shuffle. Deduplicate the
requests first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.json_records import (
    has_number,
    is_empty_body,
    is_json,
    number_field,
    parse_body,
    extract_records,
    text_field,
)
from matchflow.functions.outcomes import (
    LABELS,
    PREDICTION_TEXTS,
    argmax_label,
    decode_label,
)
from matchflow.learning.design import LAST_WINNER_INDICATORS
from matchflow.learning.linear_model import LinearModel
from matchflow.schemas import REQUEST_NUMERIC_FIELDS


def _with_records(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``records``, parsed for the given features; null if the request cannot be scored."""
    body = F.col("body")
    fields = [
        *(name for name in features if name not in LAST_WINNER_INDICATORS),
        "ls_winner",
    ]
    parsed = requests.withColumn(
        "parsed", F.when(~is_empty_body(body), parse_body(body, fields))
    )
    return parsed.withColumn("records", extract_records(F.col("parsed"))).drop("parsed")


def _explode_records(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    # An inner explode would add a filter that parses every body a second time.
    exploded = _with_records(requests, features).select(
        *requests.drop("body").columns,
        F.posexplode_outer("records").alias("place", "record"),
    )
    return exploded.filter("place IS NOT NULL").withColumn(
        "record_no", F.expr("place + 1")
    )


def _extract_model_inputs(record: Column, features: Sequence[str]) -> list[Column]:
    """Extract one column per model feature from a record, defaulting missing values to 0."""
    inputs = []
    for name in features:
        if name in LAST_WINNER_INDICATORS:
            value = text_field(record, "ls_winner").eqNullSafe(
                LAST_WINNER_INDICATORS[name]
            )
            inputs.append(value.cast("double").alias(name))
        else:
            inputs.append(
                F.coalesce(number_field(record, name), F.lit(0.0)).alias(name)
            )
    return inputs


def with_request_status(requests: DataFrame) -> DataFrame:
    """Add ``status`` (ok, empty, invalid or wrong_shape) and the ``records`` count."""
    body = F.col("body")
    with_counts = _with_records(requests, ()).withColumn(
        "records", F.coalesce(F.array_size("records"), F.lit(0))
    )
    status = (
        F.when(F.col("records") > 0, "ok")
        .when(is_empty_body(body), "empty")
        .when(is_json(body), "wrong_shape")
        .otherwise("invalid")
    )
    return with_counts.select(*requests.columns, status.alias("status"), "records")


def request_records(
    requests: DataFrame,
    numeric_fields: Sequence[str] = REQUEST_NUMERIC_FIELDS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one typed row per record, with nulls for missing or wrongly typed fields.

    ``extra_cols`` lists additional request columns to include in the output.
    """
    record = F.col("record")
    return _explode_records(requests, numeric_fields).select(
        "request_id",
        "record_no",
        *extra_cols,
        *(number_field(record, name).alias(name) for name in numeric_fields),
        text_field(record, "ls_winner").alias("ls_winner"),
    )


def align_model_inputs(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row per record and feature, with its value and whether it was ``supplied``."""
    record = F.col("record")
    has_last_winner = text_field(record, "ls_winner").isNotNull()
    feature_structs = []
    values = _extract_model_inputs(record, model.features)
    for feature_no, (name, value) in enumerate(zip(model.features, values), 1):
        supplied = (
            has_last_winner
            if name in LAST_WINNER_INDICATORS
            else has_number(record, name)
        )
        feature_structs.append(
            F.struct(
                F.lit(feature_no).alias("feature_no"),
                F.lit(name).alias("feature"),
                value.alias("input_value"),
                supplied.alias("supplied"),
            )
        )
    records = _explode_records(requests, model.features)
    return records.select(
        "request_id", "record_no", F.inline(F.array(*feature_structs))
    )


def score_requests(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row per record, with its features in model order and the predicted outcome."""
    inputs = _explode_records(requests, model.features).select(
        "request_id",
        "record_no",
        *_extract_model_inputs(F.col("record"), model.features),
    )
    return model.predict(inputs).select(
        *inputs.columns, decode_label(F.col("prediction")).alias("prediction")
    )


def request_replies(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Return each request's scored records as a JSON array, with counts per predicted outcome."""

    def add_prediction(inputs: Column, scores: Column) -> Column:
        label = argmax_label([scores[label] for label in LABELS])
        return inputs.withField("prediction", decode_label(label))

    def count_predictions(outcome: str) -> Column:
        return F.size(
            F.filter("answers", lambda record: record["prediction"] == outcome)
        )

    aligned = F.transform(
        "records",
        lambda record: F.struct(*_extract_model_inputs(record, model.features)),
    )
    scores = F.expr(
        f"transform(aligned, each -> array({', '.join(model.score_sql('each'))}))"
    )
    scored = (
        _with_records(requests, model.features)
        .withColumn("aligned", aligned)
        .withColumn(
            "answers",
            F.coalesce(F.zip_with("aligned", scores, add_prediction), F.array()),
        )
    )
    draws, away_wins, home_wins = map(count_predictions, PREDICTION_TEXTS)
    return scored.select(
        "request_id",
        F.size("answers").alias("records"),
        home_wins.alias("home_wins"),
        away_wins.alias("away_wins"),
        draws.alias("draws"),
        F.to_json("answers").alias("reply"),
    )
