"""Parse scraped text into typed matches. Every row is either valid or rejected with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.text import (
    clean_odd,
    is_blank,
    parse_match_date,
    season_start,
    split_score,
    split_teams,
)
from matchflow.operators.matches import with_outcome
from matchflow.schemas import CLEAN_MATCHES, ODDS, RAW_FIELDS

_PARSERS = {
    "season": season_start,
    "match_date": parse_match_date,
    "match_name": split_teams,
    "result": split_score,
    **dict.fromkeys(ODDS, clean_odd),
}


def _parsed_column_name(field: str) -> str:
    return f"parsed_{field}"


def validate_matches(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows and add ``reason``: the first field that fails to parse, or null.

    Only odds may be missing. Split the result with :func:`select_valid_rows` and
    :func:`select_rejected_rows`.
    """
    parsed_cols = {
        _parsed_column_name(field): parse(F.col(field))
        for field, parse in _PARSERS.items()
    }
    failure_reasons = []
    for field in RAW_FIELDS:
        is_invalid = F.isnull(_parsed_column_name(field))
        if field in ODDS:
            is_invalid &= ~is_blank(F.col(field))
        failure_reasons.append(F.when(is_invalid, field))
    return raw_df.withColumns(parsed_cols).withColumn(
        "reason", F.coalesce(*failure_reasons)
    )


def select_valid_rows(
    validated_df: DataFrame, scores_as_text: bool = False
) -> DataFrame:
    """Return the rows that passed validation as typed matches with their winner and points.

    ``scores_as_text`` compares scores lexicographically to match the as-coded features, so 10:2
    is an away win.
    """
    teams_col = _parsed_column_name("match_name")
    score_col = _parsed_column_name("result")
    typed_df = validated_df.filter("reason IS NULL").selectExpr(
        "match_id",
        "league",
        "match_name",
        score_col,
        *(
            f"{_parsed_column_name(name)} AS {name}"
            for name in ("season", "match_date", *ODDS)
        ),
        f"{teams_col}[0] AS home_team",
        f"{teams_col}[1] AS away_team",
        f"int({score_col}[0]) AS home_score",
        f"int({score_col}[1]) AS away_score",
    )
    text_scores = (F.get(score_col, 0), F.get(score_col, 1))
    numeric_scores = (typed_df.home_score, typed_df.away_score)
    outcome_df = with_outcome(
        typed_df, *(text_scores if scores_as_text else numeric_scores)
    )
    return outcome_df.select(*CLEAN_MATCHES.names)


def select_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original text and ``reason``."""
    return validated_df.filter("reason IS NOT NULL").drop(
        *map(_parsed_column_name, RAW_FIELDS)
    )


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count missing (null or empty) and present values per league and raw field."""
    counts = raw_df.groupBy("league").agg(
        F.count("*").alias("row_count"),
        *(F.expr(f"count_if({field} != '') AS {field}") for field in RAW_FIELDS),
    )
    unpivoted = counts.unpivot(
        ["league", "row_count"], list(RAW_FIELDS), "column_name", "present"
    )
    return unpivoted.selectExpr(
        "league",
        "column_name",
        "row_count",
        "row_count - present AS missing",
        "present",
    )
