import datetime as dt
import json
import random

import numpy as np

from matchflow.learning.linear_model import LinearModel
from matchflow.plans import serving
from matchflow.schemas import REQUEST_NUMERIC_FIELDS
from matchflow.serving.monitoring import compute_input_drift
from matchflow.serving.requests import (
    align_model_inputs,
    request_records,
    with_request_status,
    score_requests,
)
from matchflow.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows

# Synthetic request bodies, deliberately malformed in ways that a lenient parser accepts.
EDGE_CASE_BODIES = [
    '{"h_odd": 1, "h_odd": "2"}',
    '{"h_odd": "1", "h_odd": 2, "ls_winner": "DRAW", "ls_winner": 3}',
    '{"h_odd": {"a": {"x": 1, "x": 2}, "d_odd": 7}, "a_odd": 3}',
    '{"h\\u005fodd": 1.5e2, "d_odd": -0.25E-1, "ls_winner": "HOME\\u005fTEAM"}',
    '{"h_odd": 123456789012345678901234567890123456789012345, "d_odd": 0.1234567890123456789012}',
    '{"h_odd": "NaN", "d_odd": "Infinity", "ls_winner": "-33"}',
    '{"h_odd": NaN}',
    '{"h_odd": -Infinity}',
    '{"h_odd": 01}',
    '{"h_odd": +1}',
    '{"h_odd": 1.}',
    '{"h_odd": 1,}',
    '{"h_odd": tru, "d_odd": 1}',
    '{"ls_winner": "\\x, "d_odd": 1}',
    '{"ls_winner": "a\tb"}',
    '{"h_odd": 1} // note',
    '{"h_odd": 1}, {"h_odd": 2}',
    '[{"h_odd": 1}], [{"end": "yes"}]',
    '[{"h_odd": 1}], [{"end": 1}]]} rest',
    '[{"h_odd": 1}]], "x": [1',
    '1, "end"',
    '1] "',
    '{"end": "yes", "error": "x", "parts": []}',
    '\ufeff{"h_odd": 1}',
    "\x0c{}",
    "\xa0",
    '[{"h_odd": 1}, ""]',
    '""',
]


def generate_mutated_bodies(count):
    rng = random.Random(3)
    seed_bodies = [
        '[{"h_odd":1.5,"ls_winner":"DRAW"},{"x":[1,{"y":"\\""}],"d_odd":2}]',
        '{"a_odd":-3e1}',
    ]
    for _ in range(count):
        body = rng.choice(seed_bodies)
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *'{}[]",:\\ 1e-_'])
                + body[pos + rng.randrange(2) :]
            )
        yield body


def reject_constant(name):
    raise ValueError(name)


def decode(body):
    """Parse a request body with the standard library's JSON parser and return (status, records)."""
    if not body.strip(" \t\r\n"):
        return "empty", []
    try:
        payload = json.loads(body, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return "invalid", []
    if payload in ({}, []):
        return "empty", []
    records = payload if isinstance(payload, list) else [payload]
    return (
        ("ok", records)
        if all(isinstance(r, dict) for r in records)
        else ("wrong_shape", [])
    )


def get_typed_field(record, name, expected_type):
    return record.get(name) if isinstance(record.get(name), expected_type) else None


def create_requests_df(spark, bodies):
    return create_small_dataframe(
        spark, enumerate(bodies), "request_id bigint, body string"
    ).repartition(4)


def test_request_parsing_matches_strict_json_parser(spark):
    bodies = [*EDGE_CASE_BODIES, *generate_mutated_bodies(4_000)]
    decoded = [decode(body) for body in bodies]
    assert_same_rows(
        with_request_status(create_requests_df(spark, bodies)),
        [
            (request_id, bodies[request_id], status, len(records))
            for request_id, (status, records) in enumerate(decoded)
        ],
    )
    expected = [
        (
            request_id,
            record_no,
            *(get_typed_field(r, name, float) for name in REQUEST_NUMERIC_FIELDS),
            get_typed_field(r, "ls_winner", str),
        )
        for request_id, (_, records) in enumerate(decoded)
        for record_no, r in enumerate(records, 1)
    ]
    assert_same_rows(request_records(create_requests_df(spark, bodies)), expected)


def test_scoring_aligns_records_to_model_features_and_predicts_draw_on_ties(spark):
    weights = np.array([[0, 0, 0], [0, 1, 1], [0, 0, 5]], float)
    model = LinearModel(("ht_wins", "ls_winner_missing"), weights)
    body = '[{"ls_winner": "DRAW"}, {"ht_wins": 2, "ls_winner": "DRAW", "h_odd": 9}, {"x": 1}]'
    assert_same_rows(
        score_requests(create_requests_df(spark, [body]), model),
        [
            (0, 1, 0.0, 0.0, "Draw"),
            (0, 2, 2.0, 0.0, "Away team wins"),
            (0, 3, 0.0, 1.0, "Home team wins"),
        ],
    )


def test_replies_deserialize_to_scored_records(spark, awkward_dir):
    scored_rows = (
        serving.score_requests_batch(spark, awkward_dir).orderBy("record_no").collect()
    )
    replies = collect_rows(serving.request_replies(spark, awkward_dir))
    assert len(replies) == serving.request_outcomes(spark, awkward_dir).count()
    for request_id, *counts, reply in replies:
        expected = [
            list(row.asDict().items())[2:]
            for row in scored_rows
            if row[0] == request_id
        ]
        assert json.loads(reply, object_pairs_hook=list) == expected
        predictions = [record[-1][1] for record in expected]
        outcomes = "Home team wins", "Away team wins", "Draw"
        assert counts == [len(predictions), *map(predictions.count, outcomes)]


def test_number_overflowing_double_is_marked_as_supplied(spark):
    body = '{"a": 1e999, "b": -1e999, "c": "Infinity", "d": "1", "e": -0.5, "f": true}'
    requests_df = create_small_dataframe(
        spark, [(1, body)], "request_id bigint, body string"
    )
    aligned_df = align_model_inputs(
        requests_df, LinearModel(tuple("abcdefg"), np.zeros((8, 3)))
    )
    assert {row.feature for row in aligned_df.filter("supplied").collect()} == set(
        "abe"
    )


def test_input_drift_uses_utc_dates_and_finite_values(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    received_at = dt.datetime(2021, 5, 1, 23, tzinfo=dt.timezone.utc)
    body = '[{"a": -0.0, "b": 1}, {"a": 3, "c": 1e999}, {"a": 1%s}]' % ("0" * 400)
    schema = "request_id bigint, received_at timestamp, body string"
    training_rows = [
        (0.0, None, 1.0),
        (1.0, float("nan"), 1.0),
        (2.0, None, 1.0),
        (3.0, None, 1.0),
    ]
    training_df = create_small_dataframe(
        spark, training_rows, "a double, b double, c double"
    )
    drift_df = compute_input_drift(
        create_small_dataframe(spark, [(1, received_at, body)], schema),
        training_df,
        ["a", "b", "c"],
    )
    expected = [("a", 3, 1, 4, 0.25), ("b", 3, 2, 0, None), ("c", 3, 3, 4, None)]
    assert_same_rows(drift_df, [(received_at.date(), *row) for row in expected])
