"""Team form within a season: totals, rolling and weighted means, streaks and rest days.

Once a team's matches are numbered, every measure is derived from order-independent sums and
maxima over its history. The same aggregates therefore work both over a window, for the form
before each match, and in a group-by, for the form after the last match. They require one shuffle
and constant work per match, and any that the caller does not select are pruned from the query
plan.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import DRAW_POINTS, LOSS_POINTS, WIN_POINTS
from matchflow.operators.groups import Groups, with_window_aggregates
from matchflow.operators.partitioning import SkewEstimates, get_partition_id_cols
from matchflow.operators.standings import STAT_COLUMNS
from matchflow.schemas import TEAM_SEASON

RECENT_MATCHES = 3
WEIGHTED_SPAN = 3

_KEY_COLUMNS = ("match_id", "host", *TEAM_SEASON, "match_date")
RESULT_POINTS = {"wins": WIN_POINTS, "draws": DRAW_POINTS, "losses": LOSS_POINTS}
STREAKS = {
    "win_streak": WIN_POINTS,
    "loss_streak": LOSS_POINTS,
    "draw_streak": DRAW_POINTS,
}
RECENT_MEANS = tuple(f"l_{name}" for name in STAT_COLUMNS)
WEIGHTED_MEANS = tuple(f"l_wavg_{name}" for name in STAT_COLUMNS)
_SEASON_END_AGGREGATES = {f"final_{name}": f"sum({name})" for name in STAT_COLUMNS}
_SEASON_END_AGGREGATES["final_date"] = "max(last_date)"
_WHOLE_SEASON_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Cap weights well below a double's limit of about 2 ** 1023 to leave headroom for the values.
_MAX_WEIGHT_BITS = 900


@dataclass(frozen=True)
class _Measures:
    """SQL expressions by column name: per-match terms, their aggregates and the derived results."""

    terms: dict[str, str]
    aggregates: dict[str, str]
    results: dict[str, str]

    def __or__(self, other: "_Measures") -> "_Measures":
        return _Measures(
            self.terms | other.terms,
            self.aggregates | other.aggregates,
            self.results | other.results,
        )


def _totals() -> _Measures:
    stat_exprs = {name: name for name in STAT_COLUMNS}
    stat_exprs |= {
        name: f"int(points = {points})" for name, points in RESULT_POINTS.items()
    }
    terms = stat_exprs | {
        f"home_{name}": f"if(host = 'home', {expr}, 0)"
        for name, expr in stat_exprs.items()
    }
    results = {name: f"coalesce({name}, 0)" for name in terms}
    results |= {
        f"away_{name}": f"coalesce({name} - home_{name}, 0)" for name in stat_exprs
    }
    return _Measures(terms, {name: f"sum({name})" for name in terms}, results)


def _rest_and_streaks() -> _Measures:
    """Build rest day and streak measures. A streak counts matches since it was last broken."""
    terms = {"played": "match_no", "last_date": "if(match_no > 0, match_date, NULL)"}
    results = {
        "played": "coalesce(played, 0)",
        "last_date": "last_date",
        "days_ls_match": "datediff(match_date, last_date)",
    }
    for name, points in STREAKS.items():
        terms[f"{name}_broken"] = f"if(points = {points}, 0, match_no)"
        results[name] = f"coalesce(played - {name}_broken, 0)"
    return _Measures(terms, {name: f"max({name})" for name in terms}, results)


def _latest(slot_conditions: dict[str, str], value_exprs: dict[str, str]) -> _Measures:
    """Build measures for the number and values of the latest match meeting each slot condition."""
    terms = {
        slot: f"if({condition}, match_no, NULL)"
        for slot, condition in slot_conditions.items()
    }
    aggregates = {slot: f"max({slot})" for slot in slot_conditions}
    for slot in slot_conditions:
        terms |= {f"{slot}_{name}": expr for name, expr in value_exprs.items()}
        aggregates |= {
            f"{slot}_{name}": f"max_by({slot}_{name}, {slot})" for name in value_exprs
        }
    return _Measures(terms, aggregates, {})


def _recent_means(window_size: int) -> _Measures:
    """Build rolling means from the latest match for each value of ``match_no % window_size``."""
    slot_conditions = {
        f"recent{i}": f"match_no % {window_size} = {i}" for i in range(window_size)
    }
    count = f"least(coalesce(played, 0), {window_size})"
    results = {"recent_matches": f"int({count})"}
    for name in STAT_COLUMNS:
        total = " + ".join(f"coalesce({slot}_{name}, 0L)" for slot in slot_conditions)
        results |= {
            f"recent_{name}": total,
            f"l_{name}": f"({total}) / greatest({count}, 1)",
        }
    return _latest(slot_conditions, {name: name for name in STAT_COLUMNS}) | _Measures(
        {}, {}, results
    )


def _weighted_means(decay: float) -> _Measures:
    """Build exponentially weighted moving averages (EWMA) from the last three blocks.

    Each block's contribution decays with the matches played since; see :func:`_with_ewma_terms`.
    """
    slot_conditions = {f"block{i}": f"block % 3 = {i}" for i in range(3)}
    results = {
        f"l_wavg_{name}": " + ".join(
            f"coalesce({slot}_{name} * pow({decay!r}D, played - {slot}), 0)"
            for slot in slot_conditions
        )
        for name in STAT_COLUMNS
    }
    return _latest(
        slot_conditions, {name: f"{name}_share" for name in STAT_COLUMNS}
    ) | _Measures({}, {}, results)


def _with_ewma_terms(team_seasons: Groups, decay: float) -> Groups:
    """Express the EWMA recurrence ``mean = decay * mean + (1 - decay) * value`` as running sums.

    Instead of decaying all earlier values at each match, later values get increasing weights.
    To avoid overflow, the weights reset in each block of several hundred matches, which yields
    that block's contribution to the mean. Blocks before the last three have decayed by at least
    two full blocks, so their contribution underflows a double.
    """
    block_size = max(1, int(_MAX_WEIGHT_BITS / -math.log2(decay)))
    weighted = team_seasons.with_columns(
        {
            # Fixtures belong to no block, so salt their block key to avoid skew.
            "block": f"coalesce(match_no div {block_size}, -1 - pmod(match_id, {2**30}))",
            "growth": f"pow({decay!r}D, -(match_no % {block_size}))",
        }
    )
    weight_expr = f"growth * if(match_no = 1, 1, {1 - decay!r}D)"
    contributions = {
        f"{name}_share": f"1 / growth * sum({name} * {weight_expr})"
        for name in STAT_COLUMNS
    }
    partition_cols = [*team_seasons.partition, "block"]
    return weighted.map(
        lambda df: with_window_aggregates(
            df, contributions, partition_cols, ["match_no"]
        )
    )


def _build_form_terms(
    match_log: DataFrame,
    window_size: int,
    span: float,
    per_season: DataFrame | None = None,
    crowded: SkewEstimates | None = None,
) -> tuple[Groups, _Measures]:
    """Return the grouped log with ``match_no`` and terms (null for fixtures), and the measures."""
    if window_size < 1 or span <= 1:
        raise ValueError("Form needs at least one recent match and a span above 1.")
    decay = 1 - 2 / (span + 1)
    measures = (
        _totals()
        | _rest_and_streaks()
        | _recent_means(window_size)
        | _weighted_means(decay)
    )
    match_stats = match_log.selectExpr(
        *_KEY_COLUMNS,
        *get_partition_id_cols(match_log),
        "unix_date(match_date) AS day",
        "nvl2(points, 1, NULL) AS match_no",
        *(f"nvl2(points, {name}, NULL) AS {name}" for name in STAT_COLUMNS),
    )
    team_seasons = Groups.of(
        match_stats, TEAM_SEASON, like=crowded or match_log
    ).ordered_by("day", "match_id")
    if per_season is not None:
        team_seasons = team_seasons.join(per_season)
    numbered = team_seasons.running({"match_no": "sum(match_no)"}).with_columns(
        {"match_no": "nvl2(points, match_no, NULL)"}
    )
    return _with_ewma_terms(numbered, decay).with_columns(measures.terms), measures


def form_before_match(
    match_log: DataFrame,
    window_size: int = RECENT_MATCHES,
    span: float = WEIGHTED_SPAN,
    per_season: DataFrame | None = None,
    crowded: SkewEstimates | None = None,
) -> DataFrame:
    """Compute the team's form for each log row from strictly earlier dates in the season.

    The log may contain fixtures, which have null points: they receive form values but do not
    contribute to them. In addition to the key columns and ``match_no``, the row's sequence number
    among the team's played matches, the output contains:

    - ``played``, and ``points``, ``goals``, ``goals_sf``, ``wins``, ``draws`` and ``losses``,
      each also prefixed ``home_`` and ``away_``;
    - ``recent_matches``, their sums ``recent_*`` and their means ``l_*``;
    - ``l_wavg_*``, means over the whole history, exponentially weighted with the given span;
    - ``win_streak``, ``loss_streak`` and ``draw_streak``;
    - ``last_date`` and ``days_ls_match``, the only measures that are null without history;
    - the columns of ``per_season``, keyed by team and season and joined in the same shuffle;
    - ``final_*``, the season-end totals and date, if the log has partition ID columns.

    Pass skew estimates for the log's team seasons as ``crowded`` to skip skew detection.
    """
    team_seasons, measures = _build_form_terms(
        match_log, window_size, span, per_season, crowded
    )
    extra_cols = [] if per_season is None else per_season.drop(*TEAM_SEASON).columns
    if get_partition_id_cols(match_log):
        partition_cols = team_seasons.partition
        team_seasons = team_seasons.map(
            lambda df: with_window_aggregates(
                df, _SEASON_END_AGGREGATES, partition_cols, ["day"], _WHOLE_SEASON_FRAME
            )
        )
        extra_cols = dict.fromkeys(
            [*extra_cols, *_SEASON_END_AGGREGATES, *get_partition_id_cols(match_log)]
        )
    result_exprs = (f"{expr} AS {name}" for name, expr in measures.results.items())
    history = team_seasons.over_earlier_days("day", measures.aggregates).rows
    return history.selectExpr(*_KEY_COLUMNS, "match_no", *extra_cols, *result_exprs)


def current_form(
    match_log: DataFrame, window_size: int = RECENT_MATCHES, span: float = WEIGHTED_SPAN
) -> DataFrame:
    """Compute the form after all played matches, with one row per team and season."""
    team_seasons, measures = _build_form_terms(
        match_log.filter("points IS NOT NULL"), window_size, span
    )
    history = team_seasons.rows.groupBy(*TEAM_SEASON).agg(
        F.max("match_date").alias("match_date"),
        *(
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in measures.aggregates.items()
        ),
    )
    result_exprs = (f"{expr} AS {name}" for name, expr in measures.results.items())
    return history.selectExpr(*TEAM_SEASON, *result_exprs).drop("days_ls_match")


def with_recent_form_as_coded(
    form: DataFrame, window_size: int = RECENT_MATCHES
) -> DataFrame:
    """Replace the rolling means with the values expected by models trained on as-coded features.

    Points are divided by ``window_size`` even if fewer matches were played. The goal columns use
    season totals as the numerator, and count goals scored away as conceded.
    """
    return form.withColumns(
        {
            "l_points": F.expr(f"recent_points / {window_size}"),
            "l_goals": F.expr(f"goals / {window_size}"),
            "l_goals_sf": F.expr(f"(home_goals_sf + away_goals) / {window_size}"),
        }
    )
