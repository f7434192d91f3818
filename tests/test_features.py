import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchflow.functions.text import mentions_teams
from matchflow.jobs.features import build_as_coded_features
from matchflow.operators.form import form_before_match
from matchflow.operators.matches import (
    get_played_matches,
    get_team_history,
    team_match_log,
)
from matchflow.operators.standings import build_league_table
from matchflow.schemas import MATCH_RESULTS, SIDE_FEATURES
from matchflow.sources.tables import read_table, create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows

SEASON_START = dt.date(2019, 8, 1)
WORKED_EXAMPLE = """\
match_id,season,date,match_name,result,h_odd,d_odd,a_odd
1,2019/2020,10 Aug 2019,Ash - Birch,2:0,1.80,3.50,4.50
2,2019/2020,10 Aug 2019,Cedar - Dale,1:1,2.40,3.20,3.00
3,2019/2020,17 Aug 2019,Cedar - Ash,1:3,3.60,3.40,2.00
4,2019/2020,18 Aug 2019,Birch - Dale,0:0,2.50,3.10,2.90
5,2019/2020,24 Aug 2019,Dale - Ash,2:2,4.20,3.60,1.85
6,2019/2020,25 Aug 2019,Birch - Cedar,0:1,2.60,3.20,2.75
7,2019/2020,31 Aug 2019,Birch - Ash,1:0,5.00,3.80,1.70
8,2019/2020,14 Sep 2019,Ash - Cedar,1:0,-,-,-
9,2020/2021,12 Sep 2020,Ash - Elm,10:2,1.30,5.50,9.00
10,2020/2021,12 Sep 2020,Cedar - Birch,1:1,2.20,3.30,3.30
11,2020/2021,19 Sep 2020,Elm - Ash,0:1,7.00,4.50,1.45
"""


def test_as_coded_features_match_worked_example(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(WORKED_EXAMPLE)
    features_df = build_as_coded_features(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "out")
    )
    rows = {row.match_id: row for row in features_df.collect()}
    expected = {
        (1, "ht"): [1, None, None] + [0] * 15,
        (8, "ht"): [
            1,
            None,
            14,
            7,
            4 / 3,
            1,
            7,
            7 / 3,
            1.125,
            4,
            5 / 3,
            1.125,
            2,
            1,
            1,
            0,
            1,
            0,
        ],
        (8, "at"): [
            2,
            None,
            20,
            4,
            4 / 3,
            1.75,
            3,
            1,
            1,
            4,
            5 / 3,
            1,
            1,
            1,
            1,
            1,
            0,
            0,
        ],
        (10, "ht"): [4, 2, None] + [0] * 15,
        (11, "ht"): [2, None, 7, 3, 1, 3, 2, 2 / 3, 2, 10, 2 / 3, 10, 1, 0, 0, 1, 0, 0],
    }
    for (match_id, side), values in expected.items():
        assert [
            rows[match_id][f"{side}_{name}"] for name in SIDE_FEATURES
        ] == pytest.approx(values)
    assert rows[9].winner == "AWAY_TEAM"
    previous_winners = {
        match_id: row.ls_winner for match_id, row in rows.items() if row.ls_winner
    }
    assert previous_winners == {
        7: "HOME_TEAM",
        8: "AWAY_TEAM",
        10: "AWAY_TEAM",
        11: "AWAY_TEAM",
    }
    written_tables = {path.parent.name for path in tmp_path.glob("out/*/_SUCCESS")}
    assert written_tables == {"clean", "rejects", "schedule_conflicts", "features"}


@pytest.mark.parametrize("recent, span", [(3, 3), (5, 1.2)])
def test_form_matches_reference_for_very_long_season(
    spark, whole_or_sliced, recent, span
):
    rng = random.Random(4)
    goals = [rng.choice([0, 1, 2, 999]) for _ in range(1_500)] + [3] * 1_200 + [0, 0, 1]
    matches = [
        (
            i,
            "open",
            2019,
            SEASON_START + dt.timedelta(i // 2),
            "Ash",
            f"T{i}",
            scored,
            1,
        )
        + (None,) * 3
        for i, scored in enumerate(goals)
    ]
    match_log = team_match_log(
        get_played_matches(create_small_dataframe(spark, matches, MATCH_RESULTS))
    )
    form = form_before_match(match_log, recent, span).filter("team = 'Ash'")

    expected_form = [(0.0, 0.0, 0)]
    ewma = float(goals[0])
    streak = 0
    for count, scored in enumerate(goals, 1):
        ewma += (scored - ewma) * 2 / (span + 1)
        streak = streak + 1 if scored > 1 else 0
        recent_goals = goals[max(0, count - recent) : count]
        expected_form.append((ewma, sum(recent_goals) / len(recent_goals), streak))
    assert_same_rows(
        form.select("match_id", "l_wavg_goals", "l_goals", "win_streak"),
        [(i, *expected_form[i - i % 2]) for i in range(len(goals))],
    )


def test_ewma_retains_old_values_to_double_precision(spark):
    goals = [5] * 899 + [0] * 1_000
    matches = [
        (i, "open", 2019, SEASON_START + dt.timedelta(i), "Ash", f"T{i}", scored, 1)
        + (None,) * 3
        for i, scored in enumerate(goals)
    ]
    match_log = team_match_log(
        get_played_matches(create_small_dataframe(spark, matches, MATCH_RESULTS))
    )
    form = form_before_match(match_log).filter("team = 'Ash' AND match_id >= 899")
    expected = {i: 5 * 0.5 ** (i - 899) for i in range(899, len(goals))}
    actual = dict(collect_rows(form.select("match_id", "l_wavg_goals")))
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)


def test_team_and_league_table_lookups(spark):
    pairings = [("Ash", "Elm"), ("Elm", "Ash"), ("Ashford", "Elm"), ("Ash", "Oak")]
    rows = [
        (
            i,
            "north",
            2019,
            SEASON_START + dt.timedelta(i),
            *teams,
            1,
            0,
            None,
            None,
            None,
        )
        for i, teams in enumerate(pairings)
    ]
    matches = get_played_matches(create_small_dataframe(spark, rows, MATCH_RESULTS))
    history_args = (
        team_match_log(matches),
        "north",
        2019,
        "Ash",
        SEASON_START + dt.timedelta(3),
    )
    assert_same_rows(get_team_history(*history_args).select("match_id"), [(0,), (1,)])
    assert_same_rows(
        get_team_history(*history_args, host="away").select("match_id"), [(1,)]
    )
    league_table = build_league_table(team_match_log(matches), "north", 2019)
    assert [row.team for row in league_table.collect()] == [
        "Ash",
        "Ashford",
        "Elm",
        "Oak",
    ]
    filtered_df = matches.filter(mentions_teams(F.col("match_name"), "Ash", "Elm"))
    assert_same_rows(filtered_df.select("match_id"), [(0,), (1,), (2,)])
