"""Tests that stored feature tables are built, read and refreshed without shuffling wide rows."""

import pytest
from matchflow.operators import keys
from matchflow.operators.partitioning import MAX_GROUP_ROWS_SETTING
from matchflow.plans.specs import render_sql
from tests.awkward import START
from tests.helpers import assert_same_rows, write_tables
from tests.shuffles import generate_round_robin_matches


@pytest.fixture
def inputs(tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    matches = generate_round_robin_matches(north=4, south=3)
    corrected = (1, 0, START, *matches[0][1:6], 0, 9, 2.0, 3.0, 4.0)
    annulled = (2, 5, START, *matches[5][1:6], None, None, 2.0, 3.0, 4.0)
    write_tables(tmp_path, match_results=matches, result_updates=[corrected, annulled])
    return [
        f"{tmp_path}/{name}.parquet" for name in ("match_results", "result_updates")
    ]


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_anti_join_is_exact_regardless_of_filter_saturation(
    spark, configure, monkeypatch, words
):
    configure(MAX_GROUP_ROWS_SETTING, 10)
    monkeypatch.setattr(keys, "_FILTER_WORDS", words)
    df = spark.range(600).selectExpr("id AS no", "nullif(id div 2, 0) AS id")
    unmatched_df = keys.without(df, spark.range(0, 300, 3), ["id"])
    expected = [(i, i // 2 or None) for i in range(600) if i < 2 or i // 2 % 3]
    assert_same_rows(unmatched_df, expected)
