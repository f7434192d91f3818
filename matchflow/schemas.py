"""Schemas and column lists for the tables shared between jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LEAGUE_SEASON = ("league", "season")
TEAM_SEASON = ("league", "season", "team")
UPDATE_ORDER = ("issued_at", "update_id")
LISTING_KEY = ("league", "season", "match_date", "match_name")
FETCH_ORDER = ("fetched_at", "page_id", "row_no")

ODDS = ("h_odd", "d_odd", "a_odd")
RAW_FIELDS = ("season", "match_date", "match_name", "result", *ODDS)

# Pre-match features for one team. Abbreviations: "ls" = last, "sf" = conceded, "l" = recent,
# "wavg" = exponentially weighted average.
SIDE_FEATURES = {
    "rank": INT,
    "ls_rank": INT,
    "days_ls_match": INT,
    "points": BIGINT,
    "l_points": DOUBLE,
    "l_wavg_points": DOUBLE,
    "goals": BIGINT,
    "l_goals": DOUBLE,
    "l_wavg_goals": DOUBLE,
    "goals_sf": BIGINT,
    "l_goals_sf": DOUBLE,
    "l_wavg_goals_sf": DOUBLE,
    "wins": BIGINT,
    "draws": BIGINT,
    "losses": BIGINT,
    "win_streak": BIGINT,
    "loss_streak": BIGINT,
    "draw_streak": BIGINT,
}
SIDE_PREFIXES = {"home": "ht", "away": "at"}
TEAM_FEATURES = {
    f"{prefix}_{name}": data_type
    for prefix in SIDE_PREFIXES.values()
    for name, data_type in SIDE_FEATURES.items()
}
NUMERIC_FEATURES = (*ODDS, *TEAM_FEATURES)

# Numeric fields of a scoring record, in the order clients are expected to send them.
REQUEST_NUMERIC_FIELDS = (
    "h_odd",
    "d_odd",
    "a_odd",
    "ht_rank",
    "ht_l_points",
    "at_rank",
    "at_l_points",
    "at_l_wavg_points",
    "at_l_wavg_goals",
    "at_l_wavg_goals_sf",
    "at_win_streak",
)

_RAW_FIELD_TYPES = dict.fromkeys(RAW_FIELDS, STRING)
_ODDS_TYPES = dict.fromkeys(ODDS, DOUBLE)
_MATCH_STATE_TYPES = dict(
    league=STRING,
    season=INT,
    match_date=DATE,
    home_team=STRING,
    away_team=STRING,
    home_score=INT,
    away_score=INT,
    **_ODDS_TYPES,
)
_CLEAN_MATCH_TYPES = dict(
    match_id=BIGINT,
    league=STRING,
    season=INT,
    match_date=DATE,
    match_name=STRING,
    home_team=STRING,
    away_team=STRING,
    winner=STRING,
    home_score=INT,
    away_score=INT,
    **_ODDS_TYPES,
    h_match_points=INT,
    a_match_points=INT,
)

RESULT_PAGES = build_schema(
    page_id=BIGINT, league=STRING, url=STRING, fetched_at=TIMESTAMP, html=STRING
)
COLLECTED_MATCHES = build_schema(
    page_id=BIGINT, row_no=INT, league=STRING, **_RAW_FIELD_TYPES
)
FETCHED_MATCHES = StructType([*COLLECTED_MATCHES, RESULT_PAGES["fetched_at"]])
SCRAPED_MATCHES = build_schema(match_id=BIGINT, league=STRING, **_RAW_FIELD_TYPES)
MATCH_RESULTS = build_schema(match_id=BIGINT, **_MATCH_STATE_TYPES)
RESULT_UPDATES = build_schema(
    update_id=BIGINT, match_id=BIGINT, issued_at=TIMESTAMP, **_MATCH_STATE_TYPES
)
CLEAN_MATCHES = build_schema(**_CLEAN_MATCH_TYPES)
FEATURE_TABLE = build_schema(**_CLEAN_MATCH_TYPES, **TEAM_FEATURES, ls_winner=STRING)
MODEL_PICKS = build_schema(
    pick_id=BIGINT,
    match_id=BIGINT,
    model_name=STRING,
    prediction=INT,
    picked_at=TIMESTAMP,
)
SCORE_REQUESTS = build_schema(request_id=BIGINT, received_at=TIMESTAMP, body=STRING)
MODEL_WEIGHTS = build_schema(
    feature=STRING, feature_no=INT, w_draw=DOUBLE, w_away=DOUBLE, w_home=DOUBLE
)

TABLES = {
    "result_pages": RESULT_PAGES,
    "scraped_matches": SCRAPED_MATCHES,
    "match_results": MATCH_RESULTS,
    "result_updates": RESULT_UPDATES,
    "model_picks": MODEL_PICKS,
    "training_matches": FEATURE_TABLE,
    "score_requests": SCORE_REQUESTS,
    "model_weights": MODEL_WEIGHTS,
}
