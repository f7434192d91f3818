"""League standings and their underlying team aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.numbers import percentage
from matchflow.functions.outcomes import AWAY_TEAM, DRAW, HOME_TEAM
from matchflow.operators.groups import Groups, filter_to_groups
from matchflow.operators.partitioning import SkewEstimates, get_partition_id_cols
from matchflow.schemas import LEAGUE_SEASON, TEAM_SEASON
from matchflow.sources.workspace import materialize

STAT_COLUMNS = ("points", "goals", "goals_sf")
# Best team first: by points, goal difference and goals scored, then by name.
STANDINGS_ORDER = ("-points", "goals_sf - goals", "-goals", "team")


def _aggregate_totals(match_log_df: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in STAT_COLUMNS)
    return match_log_df.groupBy(*keys).agg(F.count("*").alias("played"), *sum_exprs)


def with_goal_difference(totals_df: DataFrame) -> DataFrame:
    """Add ``goals_df``: goals scored minus goals conceded."""
    return totals_df.withColumn("goals_df", F.expr("goals - goals_sf"))


def compute_venue_totals(match_log_df: DataFrame) -> DataFrame:
    """Aggregate each team's matches, points and goals by season and venue."""
    return _aggregate_totals(match_log_df, *TEAM_SEASON, "host")


def compute_team_day_totals(match_log_df: DataFrame) -> DataFrame:
    """Aggregate each team's matches, points and goals by match date and venue."""
    # Few rows share a date, so only skewed seasons benefit from map-side aggregation.
    seasons = Groups.in_bounded_tasks(match_log_df, TEAM_SEASON)
    totals = seasons.map(
        lambda df: _aggregate_totals(df, *TEAM_SEASON, "match_date", "host")
    )
    return with_goal_difference(totals.rows)


def compute_season_totals(match_log_df: DataFrame) -> DataFrame:
    """Aggregate each team's matches, points and goals by season."""
    return with_goal_difference(_aggregate_totals(match_log_df, *TEAM_SEASON))


def compute_season_end_totals(match_log_df: DataFrame) -> DataFrame:
    """Return each team's season points and goals, with its last result's date as ``last_date``."""
    sum_exprs = (F.sum(name).alias(name) for name in STAT_COLUMNS)
    seasons = match_log_df.filter("points IS NOT NULL").groupBy(
        *TEAM_SEASON, *get_partition_id_cols(match_log_df)
    )
    return seasons.agg(*sum_exprs, F.max("match_date").alias("last_date"))


def rank_teams(
    totals_df: DataFrame, like: DataFrame | SkewEstimates | None = None
) -> DataFrame:
    """Add ``team_rank``: the team's position in its league and season, with no ties."""
    ordered_groups = Groups.of(totals_df, LEAGUE_SEASON, like).ordered_by(
        *STANDINGS_ORDER
    )
    return ordered_groups.numbered("place").rows.selectExpr(
        *totals_df.columns, "int(place) AS team_rank"
    )


def season_standings(match_log_df: DataFrame) -> DataFrame:
    """Compute standings for every league and season from the log of played matches."""
    return rank_teams(compute_season_totals(match_log_df), like=match_log_df)


def build_league_table(match_log_df: DataFrame, league: str, season: int) -> DataFrame:
    """Return the standings for one league and season, ordered by rank."""
    matches_df = match_log_df.filter(
        (F.col("league") == league) & (F.col("season") == season)
    )
    return season_standings(matches_df).orderBy("team_rank")


def get_last_season_ranks(standings_df: DataFrame) -> DataFrame:
    """Return each final rank as ``ls_rank`` for ``season + 1``, never carrying it across a gap."""
    return standings_df.selectExpr(
        "league",
        "try_add(season, 1) season",
        "team",
        "team_rank ls_rank",
        *get_partition_id_cols(standings_df),
    )


def join_consecutive_ranks(standings_df: DataFrame) -> DataFrame:
    """Return ``team_rank`` and last season's ``ls_rank`` for every team that has either."""
    stacked_df = standings_df.selectExpr(
        "league",
        "team",
        *get_partition_id_cols(standings_df),
        """stack(2, season, team_rank, NULL, try_add(season, 1), NULL, team_rank)
           AS (season, team_rank, ls_rank)""",
    )
    return stacked_df.groupBy(*TEAM_SEASON, *get_partition_id_cols(stacked_df)).agg(
        F.max("team_rank").alias("team_rank"), F.max("ls_rank").alias("ls_rank")
    )


def compute_rank_changes(match_log_df: DataFrame) -> DataFrame:
    """Compare ranks between consecutive league seasons, flagging teams that joined or left."""
    standings_df = materialize(season_standings(match_log_df))
    seasons_df = standings_df.select(*LEAGUE_SEASON).distinct()
    next_seasons_df = seasons_df.withColumn("season", F.try_add("season", F.lit(1)))
    consecutive_seasons_df = materialize(
        seasons_df.join(next_seasons_df, list(LEAGUE_SEASON), "left_semi")
    )
    return filter_to_groups(
        join_consecutive_ranks(standings_df), consecutive_seasons_df
    ).selectExpr(
        *TEAM_SEASON,
        """CASE WHEN ls_rank IS NULL THEN 'joined' WHEN team_rank IS NULL THEN 'left'
           ELSE 'stayed' END AS movement""",
        "team_rank",
        "ls_rank",
        "ls_rank - team_rank AS places_gained",
    )


def compute_outcome_shares(matches_df: DataFrame) -> DataFrame:
    """Return counts and percentages of home wins, draws and away wins per league and season."""
    counts_df = matches_df.groupBy(*LEAGUE_SEASON).agg(
        F.count("*").alias("played"),
        F.count_if(F.col("winner") == HOME_TEAM).alias("home_wins"),
        F.count_if(F.col("winner") == DRAW).alias("draws"),
        F.count_if(F.col("winner") == AWAY_TEAM).alias("away_wins"),
    )
    pct_to_count_col = {
        "home_pct": "home_wins",
        "draw_pct": "draws",
        "away_pct": "away_wins",
    }
    return counts_df.withColumns(
        {
            pct_col: percentage(F.col(count_col), F.col("played"))
            for pct_col, count_col in pct_to_count_col.items()
        }
    )
