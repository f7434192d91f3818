"""Views of the match archive: played matches, fixtures, and the per-team match log."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import (
    AWAY_TEAM,
    HOME_TEAM,
    match_points,
    match_winner,
)
from matchflow.functions.text import TEAM_SEPARATOR
from matchflow.operators.partitioning import get_partition_id_cols

MATCH_ORDER = ("match_date", "match_id")


def has_result() -> Column:
    """Return whether both scores of the match are non-null."""
    return F.expr("home_score IS NOT NULL AND away_score IS NOT NULL")


def is_played() -> Column:
    """Return whether the match has a result and two different teams."""
    return has_result() & F.expr("home_team != away_team")


def with_outcome(
    matches_df: DataFrame, home_score: Column, away_score: Column
) -> DataFrame:
    """Add ``winner`` and both teams' match points by comparing the two score columns."""
    winner = F.col("winner")
    return matches_df.withColumn(
        "winner", match_winner(home_score, away_score)
    ).withColumns(
        {
            "h_match_points": match_points(winner, HOME_TEAM),
            "a_match_points": match_points(winner, AWAY_TEAM),
        }
    )


def get_scheduled_matches(
    archive_df: DataFrame, scores_as_text: bool = False
) -> DataFrame:
    """Return archived matches between two different teams, with the cleaned match columns.

    A fixture (a match missing either score) has no winner or points. ``scores_as_text``
    compares scores as strings to match the as-coded features, where 10:2 is an away win.
    """
    score_type = "string" if scores_as_text else "int"
    matches_df = archive_df.filter("home_team != away_team").withColumn(
        "match_name", F.concat_ws(TEAM_SEPARATOR, "home_team", "away_team")
    )
    return with_outcome(
        matches_df,
        F.col("home_score").cast(score_type),
        F.col("away_score").cast(score_type),
    )


def get_played_matches(
    archive_df: DataFrame, scores_as_text: bool = False
) -> DataFrame:
    """Return the scheduled matches that have both scores."""
    return get_scheduled_matches(archive_df.filter(has_result()), scores_as_text)


def team_match_log(matches_df: DataFrame) -> DataFrame:
    """Unpivot each cleaned match into two rows, one per team, in a single scan."""
    stack_expr = """
        stack(2,
            'home', home_team, away_team, h_match_points, home_score, away_score,
            'away', away_team, home_team, a_match_points, away_score, home_score
        ) AS (host, team, opponent, points, goals, goals_sf)
    """
    shared_cols = (
        "match_id",
        "league",
        "season",
        "match_date",
        *get_partition_id_cols(matches_df),
    )
    match_log_df = matches_df.selectExpr(*shared_cols, stack_expr)
    return match_log_df.select(
        "match_id",
        "host",
        *(name for name in match_log_df.columns if name not in ("match_id", "host"))
    )


def get_team_history(
    match_log_df: DataFrame,
    league: str,
    season: int,
    team: str,
    cutoff_date: datetime.date,
    host: str | None = None,
) -> DataFrame:
    """Return a team's season matches strictly before ``cutoff_date``, optionally for one venue."""
    history_df = match_log_df.filter(
        (F.col("league") == league)
        & (F.col("season") == season)
        & (F.col("team") == team)
        & (F.col("match_date") < cutoff_date)
    )
    return history_df if host is None else history_df.filter(F.col("host") == host)
