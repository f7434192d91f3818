"""Data quality checks on the archive and feature tables, to run before using them in a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matchflow.functions.outcomes import (
    AWAY_TEAM,
    DRAW,
    DRAW_POINTS,
    HOME_TEAM,
    WIN_POINTS,
    match_points,
    match_winner,
)
from matchflow.operators.features import (
    as_coded_features,
    by_league,
    log_crowding,
    prematch_features,
    side_by_side,
)
from matchflow.operators.form import STREAKS, form_before_match
from matchflow.operators.groups import left_join_lookup, filter_to_groups
from matchflow.operators.matches import get_played_matches, team_match_log
from matchflow.operators.partitioning import SkewEstimates, get_partition_id_cols
from matchflow.operators.rank_to_date import ranks_to_date
from matchflow.operators.standings import rank_teams, compute_season_end_totals
from matchflow.schemas import ODDS, SIDE_PREFIXES, TEAM_FEATURES, TEAM_SEASON
from matchflow.sources.workspace import materialize


def schedule_conflicts(matches: DataFrame) -> DataFrame:
    """Find teams that appear more than once on a date, in played matches or fixtures."""
    team_day_keys = ("league", "team", "match_date")
    appearances = matches.selectExpr(
        "league",
        "match_date",
        "match_id",
        "stack(2, home_team, away_team, away_team, home_team) AS (team, opponent)",
    )
    # Conflicts are rare, so count by key hash first to prefilter to candidate team-days.
    hashed = appearances.withColumn("day", F.xxhash64(*team_day_keys))
    duplicate_hashes = materialize(
        hashed.groupBy("day").count().filter("count > 1").drop("count")
    )
    per_opponent = (
        filter_to_groups(hashed, duplicate_hashes)
        .groupBy(*team_day_keys, "opponent")
        .agg(
            F.expr("count(*) AS appearances"),
            F.expr("min(match_id) AS first_match_id"),
            F.expr("max(match_id) AS last_match_id"),
        )
    )
    per_day = per_opponent.groupBy(*team_day_keys).agg(
        F.expr("sum(appearances) AS appearances"),
        F.expr(
            "sum(if(team = opponent, appearances div 2, appearances)) AS match_count"
        ),
        F.expr("count(*) AS opponents"),
        F.expr("min(first_match_id) AS first_match_id"),
        F.expr("max(last_match_id) AS last_match_id"),
    )
    return per_day.filter("appearances > 1")


def _find_substring_names(names: DataFrame) -> DataFrame:
    """Return every ``(league, name, team)`` where the league's ``team`` is a substring of ``name``.

    To avoid pairwise comparison, each name is exploded into substrings of the name lengths that
    occur in its league, and the substrings are looked up with an equi-join.
    """
    name_lengths = names.groupBy("league").agg(
        F.collect_set(F.length("name")).alias("lengths")
    )
    substrings = (
        left_join_lookup(names, name_lengths, ["league"])
        .selectExpr("league", "name", "explode(lengths) AS size")
        .filter("size <= length(name)")
        .selectExpr("*", "explode(sequence(1, length(name) - size + 1)) AS start")
        .selectExpr("league", "name", "substring(name, start, size) AS team")
    )
    return filter_to_groups(substrings, names.withColumnRenamed("name", "team"))


def count_name_mentions(matches: DataFrame) -> DataFrame:
    """Count the matches and false positives returned by a substring search for each team name."""
    team_names = matches.selectExpr("league", "stack(2, home_team, away_team) AS name")
    substring_pairs = _find_substring_names(materialize(team_names.distinct()))
    teams_by_name = materialize(
        substring_pairs.groupBy("league", "name").agg(
            F.collect_set("team").alias("has")
        )
    )
    match_teams = matches.select("league", "home_team", "away_team")
    for side in ("home", "away"):
        join_keys = ["league", f"{side}_team"]
        match_teams = left_join_lookup(
            match_teams, teams_by_name.toDF(*join_keys, f"{side}_has"), join_keys
        )
    search_hits = match_teams.withColumn(
        "team", F.explode(F.array_union("home_has", "away_has"))
    )
    mentions = search_hits.groupBy("league", "team").agg(
        F.expr("count(*) AS mentions"),
        F.expr("count_if(team IN (home_team, away_team)) AS own_matches"),
        F.expr("count_if(team NOT IN (home_team, away_team)) AS false_mentions"),
    )
    names_by_team = teams_by_name.selectExpr("league", "explode(has) AS team").groupBy(
        "league", "team"
    )
    return mentions.join(
        names_by_team.agg(F.expr("count(*) - 1 AS other_teams")), ["league", "team"]
    )


def _feature_table_rules() -> dict[str, Column]:
    """Map each feature table validation rule to the condition under which a row violates it."""
    winner = F.col("winner")
    normalized_winner = F.when(winner.isin(HOME_TEAM, AWAY_TEAM), winner).otherwise(
        DRAW
    )
    rules = {
        "winner": winner != match_winner(F.col("home_score"), F.col("away_score")),
        "match_points": (
            F.col("h_match_points") != match_points(normalized_winner, HOME_TEAM)
        )
        | (F.col("a_match_points") != match_points(normalized_winner, AWAY_TEAM)),
        "odds": F.expr(
            " OR ".join(f"{odd} IS NULL OR isnan({odd}) OR {odd} < 1" for odd in ODDS)
        ),
    }
    for side in SIDE_PREFIXES.values():
        expected_points = f"{WIN_POINTS} * {side}_wins + {DRAW_POINTS} * {side}_draws"
        active_streak_count = " + ".join(
            f"if({side}_{streak} > 0, 1, 0)" for streak in STREAKS
        )
        rules[f"{side}_points"] = F.expr(f"{side}_points != {expected_points}")
        rules[f"{side}_streaks"] = F.expr(f"{active_streak_count} > 1")
    return rules


def find_rule_violations(features: DataFrame) -> DataFrame:
    """Validate the feature table and return one row per input row and violated rule."""
    violated_rules = F.array(
        *(
            F.when(is_violated, name)
            for name, is_violated in _feature_table_rules().items()
        )
    )
    rule_results = features.select(
        "match_id", "league", F.explode(violated_rules).alias("rule_name")
    )
    return rule_results.filter("rule_name IS NOT NULL")


def compare_feature_tables(
    left: DataFrame, right: DataFrame, features: Sequence[str], tolerance: float = 1e-6
) -> DataFrame:
    """Return each feature's mismatch count and maximum absolute difference between two tables."""
    summary_exprs = []
    for name in features:
        if isinstance(left.schema[name].dataType, NumericType):
            abs_diff = f"double(abs(l.{name} - r.{name}))"
        else:
            abs_diff = "double(NULL)"
        is_mismatch = (
            f"coalesce({abs_diff} > {tolerance!r}D, l.{name} IS DISTINCT FROM r.{name})"
        )
        summary_exprs.append(
            f"""struct('{name}' AS feature, count(*) AS compared, count_if({is_mismatch}) AS differing,
                max(if({is_mismatch}, {abs_diff}, NULL)) AS max_gap)"""
        )
    joined = left.alias("l").join(
        right.alias("r"), ["match_id", *get_partition_id_cols(left)]
    )
    return joined.selectExpr(f"array({', '.join(summary_exprs)}) AS report").selectExpr(
        "inline(report)"
    )


def compare_feature_definitions(matches: DataFrame) -> DataFrame:
    """Run :func:`compare_feature_tables` on as-coded and pre-match features of played matches."""

    def compare(league_matches: DataFrame, skew_estimates: SkewEstimates) -> DataFrame:
        as_coded = as_coded_features(
            get_played_matches(league_matches, scores_as_text=True), skew_estimates
        )
        prematch = prematch_features(league_matches, skew_estimates)
        return compare_feature_tables(as_coded, prematch, [*TEAM_FEATURES, "ls_winner"])

    agg_exprs = (
        "sum(compared) compared",
        "sum(differing) differing",
        "max(max_gap) max_gap",
    )
    return (
        by_league(matches, compare, tables=2)
        .groupBy("feature")
        .agg(*map(F.expr, agg_exprs))
    )


def measure_rank_leakage(matches: DataFrame) -> DataFrame:
    """Measure per league how much more often final rank predicts the winner than rank to date."""
    match_log = team_match_log(matches)
    season_totals = materialize(compute_season_end_totals(match_log))
    skew_estimates = log_crowding(match_log)
    final_ranks = rank_teams(season_totals, skew_estimates).selectExpr(
        *TEAM_SEASON, "team_rank AS final"
    )
    form = form_before_match(match_log, per_season=final_ranks, crowded=skew_estimates)
    team_ranks = ranks_to_date(form, season_totals, skew_estimates, carry=["final"])
    match_ranks = side_by_side(team_ranks, ["rank", "final"]).dropna()

    def count_correct_predictions(rank_col: str) -> Column:
        predicted_winner = match_winner(
            F.col(f"at_{rank_col}"), F.col(f"ht_{rank_col}")
        )
        return F.count_if(F.col("winner") == predicted_winner)

    league_groups = matches.join(match_ranks, "match_id").groupBy("league")
    return league_groups.agg(
        F.count("*").alias("compared"),
        count_correct_predictions("final").alias("final_hits"),
        count_correct_predictions("rank").alias("to_date_hits"),
    ).withColumn("leak", F.expr("(final_hits - to_date_hits) / compared"))
