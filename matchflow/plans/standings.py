"""Queries that compute league standings and ranks from the match archive."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import standings
from matchflow.operators.features import log_crowding
from matchflow.operators.form import form_before_match
from matchflow.operators.groups import Groups
from matchflow.operators.rank_to_date import ranks_to_date, teams_ranked
from matchflow.plans.inputs import played, load_played_log
from matchflow.schemas import LEAGUE_SEASON, TEAM_SEASON


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team for each played match."""
    return load_played_log(spark, data_dir)


def venue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's points and goals by season and venue (home or away)."""
    return standings.compute_venue_totals(load_played_log(spark, data_dir))


def team_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's points and goals by match day and venue."""
    return standings.compute_team_day_totals(load_played_log(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings per league and season, ranking unfinished seasons on results to date."""
    return standings.season_standings(load_played_log(spark, data_dir))


def season_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank changes between consecutive seasons, including teams that joined or left."""
    return standings.compute_rank_changes(load_played_log(spark, data_dir))


def attach_season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both teams in each match to their final ranks for that season and the previous one."""
    match_log_df = load_played_log(spark, data_dir)
    ranks_df = standings.join_consecutive_ranks(
        standings.season_standings(match_log_df)
    )
    joined_df = Groups.of(match_log_df, TEAM_SEASON).join(ranks_df).rows
    return joined_df.selectExpr(
        "match_id", "host", "team", "team_rank AS season_rank", "ls_rank"
    )


def rank_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rank at the start of each match day and the number of teams ranked."""
    match_log_df = load_played_log(spark, data_dir)
    match_day_keys = (*LEAGUE_SEASON, "match_date")
    skew = log_crowding(match_log_df, match_day_keys)
    form_df = form_before_match(match_log_df, crowded=skew)
    ranked_df = ranks_to_date(
        form_df,
        standings.compute_season_end_totals(match_log_df),
        skew,
        carry=[*match_day_keys, "team"],
    )
    joined_df = (
        Groups.of(ranked_df, match_day_keys, skew).join(teams_ranked(match_log_df)).rows
    )
    return joined_df.selectExpr(
        "match_id", "host", "team", "rank AS team_rank", "teams_ranked"
    )


def outcome_shares_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure home advantage as home win, draw and away win rates per league and season."""
    return standings.compute_outcome_shares(played(spark, data_dir))
