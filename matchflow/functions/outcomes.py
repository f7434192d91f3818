"""The three match outcomes and their class labels, points and odds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_TEAM = "HOME_TEAM"
AWAY_TEAM = "AWAY_TEAM"
DRAW = "DRAW"

# Class labels and per-class names, columns and display text, all in label order.
LABELS = DRAW_LABEL, AWAY_LABEL, HOME_LABEL = 0, 1, 2
CLASS_NAMES = ("draw", "away", "home")
CLASS_ODDS = ("d_odd", "a_odd", "h_odd")
CLASS_PROBABILITIES = ("p_draw", "p_away", "p_home")
CLASS_WEIGHTS = ("w_draw", "w_away", "w_home")
PREDICTION_TEXTS = ("Draw", "Away team wins", "Home team wins")

WIN_POINTS = 3
DRAW_POINTS = 1
LOSS_POINTS = 0


def match_winner(home_score: Column, away_score: Column) -> Column:
    """Return ``HOME_TEAM``, ``AWAY_TEAM`` or ``DRAW``, or null if either score is null."""
    return (
        F.when(home_score > away_score, HOME_TEAM)
        .when(home_score < away_score, AWAY_TEAM)
        .when(home_score == away_score, DRAW)
    )


def match_points(
    winner: Column,
    side: str,
    win_points: int = WIN_POINTS,
    draw_points: int = DRAW_POINTS,
) -> Column:
    """Return the points earned by ``side`` (``HOME_TEAM`` or ``AWAY_TEAM``) in a played match."""
    return (
        F.when(winner == side, win_points)
        .when(winner == DRAW, draw_points)
        .when(winner.isNotNull(), LOSS_POINTS)
    )


def swap_home_away(winner: Column) -> Column:
    """Swap ``HOME_TEAM`` and ``AWAY_TEAM``, leaving other values unchanged."""
    return (
        F.when(winner == HOME_TEAM, AWAY_TEAM)
        .when(winner == AWAY_TEAM, HOME_TEAM)
        .otherwise(winner)
    )


def encode_label(winner: Column) -> Column:
    """Encode the winner as a class label; anything but a home or away win maps to a draw."""
    return (
        F.when(winner == HOME_TEAM, HOME_LABEL)
        .when(winner == AWAY_TEAM, AWAY_LABEL)
        .otherwise(DRAW_LABEL)
    )


def select_by_label(label: Column, choices: Sequence[Column | str]) -> Column:
    """Select the value for ``label`` from three columns or string literals given in label order."""
    draw, away, home = choices
    return (
        F.when(label == HOME_LABEL, home)
        .when(label == AWAY_LABEL, away)
        .otherwise(draw)
    )


def decode_label(label: Column) -> Column:
    """Decode a class label into the prediction text returned by the scoring job."""
    return select_by_label(label, PREDICTION_TEXTS)


def odds_for_label(label: Column) -> Column:
    """Return the row's odds for the outcome with the given label."""
    return select_by_label(label, [F.col(odd) for odd in CLASS_ODDS])


def argmax_label(scores: Sequence[Column]) -> Column:
    """Return the argmax of three scores given in label order; ties go to the lowest label."""
    draw, away, home = scores
    return (
        F.when((draw >= away) & (draw >= home), DRAW_LABEL)
        .when(away >= home, AWAY_LABEL)
        .otherwise(HOME_LABEL)
    )


def indicator(column: str, value: str | None) -> Column:
    """Return 1.0 where the column equals ``value`` (null-safe), otherwise 0.0."""
    return F.equal_null(column, F.lit(value)).cast("double")
