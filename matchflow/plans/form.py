"""Queries that compute each team's pre-match form from the match archive."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import history
from matchflow.operators.form import (
    RECENT_MEANS,
    RESULT_POINTS,
    STREAKS,
    WEIGHTED_MEANS,
    form_before_match,
    with_recent_form_as_coded,
)
from matchflow.operators.matches import get_scheduled_matches, team_match_log
from matchflow.operators.meetings import with_last_meeting
from matchflow.operators.standings import STAT_COLUMNS
from matchflow.plans.inputs import archive, played, load_played_log
from matchflow.schemas import LEAGUE_SEASON, TEAM_SEASON

_TEAM_MATCH_COLUMNS = ("match_id", "host", "team")


def _load_pre_match_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_before_match(load_played_log(spark, data_dir))


def _expand_venue_columns(*names: str) -> list[str]:
    return [prefix + name for prefix in ("", "home_", "away_") for name in names]


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-match season totals of points, goals and goals conceded, overall and by venue."""
    return _load_pre_match_form(spark, data_dir).select(
        *_TEAM_MATCH_COLUMNS, *_expand_venue_columns(*STAT_COLUMNS)
    )


def running_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-match season counts of wins, draws and losses, overall and by venue."""
    return _load_pre_match_form(spark, data_dir).select(
        *_TEAM_MATCH_COLUMNS, *_expand_venue_columns(*RESULT_POINTS)
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean points, goals and goals conceded over each team's previous three matches."""
    return _load_pre_match_form(spark, data_dir).select(
        *_TEAM_MATCH_COLUMNS, "recent_matches", *RECENT_MEANS
    )


def recent_form_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three legacy recent-form features that older models were trained on."""
    return with_recent_form_as_coded(_load_pre_match_form(spark, data_dir)).select(
        *_TEAM_MATCH_COLUMNS, *RECENT_MEANS
    )


def ewma_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially weighted mean points, goals and goals conceded before each match."""
    return _load_pre_match_form(spark, data_dir).select(
        *_TEAM_MATCH_COLUMNS, *WEIGHTED_MEANS
    )


def current_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win, loss or draw streak before each match."""
    return _load_pre_match_form(spark, data_dir).select(*_TEAM_MATCH_COLUMNS, *STREAKS)


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days since each team's previous match day in the same season."""
    return _load_pre_match_form(spark, data_dir).select(
        *_TEAM_MATCH_COLUMNS, "last_date", "days_ls_match"
    )


def result_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each team's season into numbered streaks of wins, draws and losses."""
    streaks_df = history.result_runs(load_played_log(spark, data_dir))
    return streaks_df.select(
        *_TEAM_MATCH_COLUMNS, *LEAGUE_SEASON, "outcome", "run_no", "run_position"
    )


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's longest single-season win, draw and loss streaks."""
    return history.find_longest_streaks(load_played_log(spark, data_dir))


def latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three matches for each team and season."""
    latest_df = history.latest_matches(load_played_log(spark, data_dir))
    return latest_df.select(
        "match_id", "host", *TEAM_SEASON, "match_date", "recency", *STAT_COLUMNS
    )


def last_meeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner of the previous head-to-head meeting for each match."""
    return with_last_meeting(played(spark, data_dir)).select(
        "match_id", "last_match_id", "last_date", "ls_winner", "ls_winner_as_coded"
    )


def fixture_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' earlier results in the season for each unplayed fixture."""
    return history.get_fixture_history(
        team_match_log(get_scheduled_matches(archive(spark, data_dir)))
    )
