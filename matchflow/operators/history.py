"""Team match history: result streaks, recent matches, and results preceding each fixture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.outcomes import DRAW_POINTS, WIN_POINTS
from matchflow.operators.form import RECENT_MATCHES
from matchflow.operators.groups import Groups, filter_to_groups
from matchflow.operators.matches import MATCH_ORDER
from matchflow.operators.standings import STAT_COLUMNS
from matchflow.schemas import TEAM_SEASON
from matchflow.sources.workspace import materialize

_PRE_RANK_BUCKETS = 1_024


def result_runs(match_log_df: DataFrame) -> DataFrame:
    """Split each team's season into streaks of wins, draws and losses.

    Adds ``outcome``, the 1-based ``run_no`` and ``run_position``, and the
    ``first_match_id`` and ``first_date`` of the match's streak.
    """
    with_previous = (
        Groups.of(match_log_df, TEAM_SEASON)
        .ordered_by(*MATCH_ORDER)
        .numbered("match_no")
        .with_columns({"last_no": "match_no", "last_points": "points"})
        .running(
            {"last_no": "max(last_no)", "last_points": "max_by(last_points, last_no)"},
            include_own=False,
        )
    )
    streaks = with_previous.with_columns(
        {
            "run_no": "if(points <=> last_points, 0, 1)",
            "first_no": "if(points <=> last_points, NULL, match_no)",
            "first_match_id": "match_id",
            "first_date": "match_date",
        }
    ).running(
        {
            "run_no": "sum(run_no)",
            "first_no": "max(first_no)",
            "first_match_id": "max_by(first_match_id, first_no)",
            "first_date": "max_by(first_date, first_no)",
        }
    )
    return streaks.rows.selectExpr(
        *match_log_df.columns,
        f"decode(points, {WIN_POINTS}, 'win', {DRAW_POINTS}, 'draw', 'loss') AS outcome",
        "int(run_no) AS run_no",
        "int(match_no - first_no + 1) AS run_position",
        "first_match_id",
        "first_date",
    )


def find_longest_streaks(match_log_df: DataFrame) -> DataFrame:
    """Return each league's longest single-season win, draw and loss streaks, including ties."""
    streaks_df = result_runs(match_log_df).selectExpr(
        "league",
        "outcome",
        "team",
        "season",
        "run_position AS run_length",
        "first_match_id",
        "first_date",
        "match_date AS last_date",
    )
    # Pre-rank within hash buckets. Tasks drop shorter streaks before the shuffle, and a league
    # is not sent to a single partition even if all of its streaks tie.
    bucket_window = Window.partitionBy(
        "league", "outcome", F.pmod(F.hash("team"), F.lit(_PRE_RANK_BUCKETS))
    )
    ranked_df = streaks_df.withColumn(
        "place", F.rank().over(bucket_window.orderBy(F.desc("run_length")))
    )
    candidates_df = materialize(ranked_df.filter("place = 1"))
    max_lengths_df = candidates_df.groupBy("league", "outcome").agg(
        F.max("run_length").alias("run_length")
    )
    return filter_to_groups(candidates_df, max_lengths_df).select(*streaks_df.columns)


def latest_matches(
    match_log_df: DataFrame, num_matches: int = RECENT_MATCHES
) -> DataFrame:
    """Return each team's last ``num_matches`` matches per season, with a 1-based ``recency``.

    Matches on the same date tie on recency, so a team can have more than ``num_matches`` rows.
    """
    seasons = Groups.in_bounded_tasks(match_log_df, TEAM_SEASON)
    recency_window = Window.partitionBy(*TEAM_SEASON).orderBy(F.desc("match_date"))
    is_recent = F.col("recency") <= num_matches
    latest_df = seasons.ordinary.withColumn(
        "recency", F.rank().over(recency_window)
    ).filter(is_recent)
    if seasons.crowded is None:
        return latest_df
    # For a skewed season, rank distinct dates instead; at most ``num_matches`` dates remain.
    recency = F.sum("count").over(recency_window) - F.col("count") + 1
    dates_df = seasons.crowded.groupBy(*TEAM_SEASON, "match_date").count()
    dates_df = (
        dates_df.withColumn("recency", recency.cast("int"))
        .filter(is_recent)
        .drop("count")
    )
    return latest_df.unionByName(
        seasons.crowded.join(F.broadcast(dates_df), [*TEAM_SEASON, "match_date"])
    )


def get_fixture_history(match_log_df: DataFrame) -> DataFrame:
    """Return both teams' earlier results in the same season for each fixture in the match log."""
    fixtures_df = match_log_df.filter("points IS NULL").selectExpr(
        *TEAM_SEASON, "host", "match_id AS fixture_id", "match_date AS fixture_date"
    )
    played_df = match_log_df.filter("points IS NOT NULL").withColumnRenamed(
        "host", "past_host"
    )
    last_fixtures_df = fixtures_df.groupBy(*TEAM_SEASON).agg(
        F.max("fixture_date").alias("last_fixture")
    )
    prior_results = Groups.of(played_df, TEAM_SEASON).join(last_fixtures_df)
    prior_results = prior_results.map(lambda df: df.filter("match_date < last_fixture"))
    numbered_results = prior_results.ordered_by(*MATCH_ORDER).numbered("match_no")
    history_df = numbered_results.join_many(fixtures_df).filter(
        "match_date < fixture_date"
    )
    history_cols = (
        "int(match_no) AS match_no",
        "match_id",
        "match_date",
        "past_host",
        *STAT_COLUMNS,
    )
    return history_df.selectExpr("fixture_id", "host", "team", *history_cols)
