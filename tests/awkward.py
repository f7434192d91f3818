"""Small synthetic tables dense with edge cases that are rare in real data."""

import datetime as dt
import json
import random

from matchflow.schemas import FEATURE_TABLE, REQUEST_NUMERIC_FIELDS, TEAM_FEATURES

NAN = float("nan")
TEAMS = [
    "Ash",
    "Ashford",
    "ash",
    "Ash ",
    "",
    'B"ir,ch',
    "Céd.r",
    "～Elm",
    "\U0001f600Elm",
]
LEAGUES = ["north", "North", "world/open"]
START = dt.datetime(2021, 4, 20, tzinfo=dt.timezone.utc)


def _random_odds(rng):
    return [
        rng.choice([None, NAN, 0.0, 2.0, 2.0, round(rng.uniform(1, 9), 2)])
        for _ in range(3)
    ]


def _random_match_state(rng):
    """Generate match fields, using few teams and dates so ties and schedule conflicts are common."""
    season = rng.choice([2016, 2018, 2019, 2020])
    date = dt.date(rng.choice([season, season, 2019]), 8, 1) + dt.timedelta(
        rng.randrange(9) * 3
    )
    scores = [rng.choice([0, 0, 1, 1, 1, 2, 2, 3, 10, None]) for _ in range(2)]
    return (
        rng.choice(LEAGUES),
        season,
        date,
        *rng.choices(TEAMS, k=2),
        *scores,
        *_random_odds(rng),
    )


def match_results(rng, count=420):
    return [
        (match_id, *_random_match_state(rng))
        for match_id in rng.sample(range(-5, count), count)
    ]


def result_updates(rng):
    rows = [
        (update_id, rng.randrange(380, 450), START + dt.timedelta(rng.randrange(3)))
        + _random_match_state(rng)
        for update_id in rng.sample(range(500), 120)
    ]
    return rows + rng.choices(rows, k=20)


def model_picks(rng):
    rows = [
        (
            pick_id,
            rng.randrange(300, 440),
            model_name,
            rng.choice([1, 2] if model_name == "no draws" else [0, 1, 2, 2, None, -1]),
            START + dt.timedelta(rng.randrange(2)),
        )
        for pick_id, model_name in enumerate(
            rng.choices(["alpha", "no draws", ""], k=500)
        )
    ]
    return [*rows, *rng.choices(rows, k=30), (999, 1, "never usable", None, START)]


def scraped_matches(rng):
    def sample_value(valid, invalid):
        return rng.choice(valid if rng.random() < 0.93 else [None, "", " ", *invalid])

    rows = []
    for match_id in range(500):
        day = rng.randrange(1, 9)
        odds = (
            ["1.80", "-", "-150", "+150", " 2 "],
            ["5/2", "1,85", "1.", ".5", "1e3", "2\n"],
        )
        rows.append(
            (
                match_id,
                rng.choice([*LEAGUES, ""]),
                sample_value(
                    ["2019/2020", "2019", " 2020/ ", "2020/a\nb"],
                    ["19/20", "2019-20", "٢٠١٩"],
                ),
                sample_value(
                    [
                        f"0{day} Aug 2019",
                        f"{day} aUG 2019 ",
                        f"2019-08-0{day}",
                        "29 Feb 2020",
                    ],
                    [
                        "31 Feb 2019",
                        "Today, 19 Apr",
                        "2019-8-5",
                        "5 Abc 2019",
                        "5 August 2019",
                    ],
                ),
                sample_value(
                    [" - ".join(rng.sample(TEAMS, 2))] * 5
                    + ["A\r\nB - - C\\", "null - #1\r"],
                    ["Ash - Ash", "A - B - C", "A-B", "A\xa0- B"],
                ),
                sample_value(
                    ["2:1", "0:0", " 1:3", "10:2", "1:1"],
                    ["postp.", "2-1", "2:1 ET", "1000:1"],
                ),
                *(sample_value(*odds) for _ in range(3)),
            )
        )
    return rows + rng.choices(rows, k=40)


def training_matches(rng, count=160):
    rows = []
    for match_id in range(count):
        row = dict.fromkeys(FEATURE_TABLE.names, "Ash")
        for name, dtype in TEAM_FEATURES.items():
            values = (
                [NAN, rng.random(), rng.random()]
                if dtype.typeName() == "double"
                else [0, 1, 3]
            )
            row[name] = rng.choice([None, *values, *values])
        row |= dict(zip(["h_odd", "d_odd", "a_odd"], _random_odds(rng)))
        row |= {
            "match_id": match_id,
            "league": rng.choice(LEAGUES),
            "season": rng.randrange(2017, 2021),
            "match_date": dt.date(2020, 1, 1),
            "winner": rng.choice(["HOME_TEAM", "AWAY_TEAM", "DRAW"] * 3 + ["draw"]),
            "home_score": rng.randrange(3),
            "away_score": rng.randrange(3),
            "h_match_points": rng.choice([0, 1, 3]),
            "a_match_points": rng.choice([0, 1, 3]),
            "ls_winner": rng.choice(
                ["HOME_TEAM", "AWAY_TEAM", "DRAW", None, "", "home_team"]
            ),
            # All null, one non-null value, constant, and constant except where at_l_goals is null.
            "ht_ls_rank": None,
            "at_ls_rank": 4 if match_id == 7 else None,
            "at_l_wavg_goals": 0.1,
            "ht_l_goals": 0.7 if match_id else 5.0,
            "at_l_goals": rng.random() if match_id else None,
        }
        rows.append(row)
    return rows


def score_requests(rng):
    def make_record():
        values = [
            rng.uniform(0, 9),
            rng.randrange(20),
            1e-7,
            "1.5",
            None,
            True,
            [1],
            {"h_odd": 2},
        ]
        fields = {
            name: rng.choice(values) for name in rng.sample(REQUEST_NUMERIC_FIELDS, 9)
        }
        fields["ls_winner"] = rng.choice(
            ["HOME_TEAM", "AWAY_TEAM", "DRAW", 'é"\\', -33, None, ""]
        )
        return fields | {"H_ODD": 3, "note": '"}],[{ \\'}

    bodies = [
        None,
        "",
        " \n",
        "{ }",
        "[\t]",
        "[{}]",
        "[1, 2]",
        '"{}"',
        "null",
        "7",
        "[{}, 1]",
    ]
    bodies += [
        "[{}, null]",
        "[[{}]]",
        "{'h_odd': 1}",
        '{"h_odd": 1',
        '{"h_odd": 1} x',
        "{}{}",
    ]
    bodies += [
        json.dumps(make_record(), indent=rng.choice([None, 2])) for _ in range(20)
    ]
    bodies += [
        json.dumps([make_record() for _ in range(rng.randrange(1, 5))])
        for _ in range(20)
    ]
    rows = [(request_id, START, body) for request_id, body in enumerate(bodies)]
    return rows + rng.choices(rows, k=10)


def model_weights(rng):
    features = [
        "intercept",
        *REQUEST_NUMERIC_FIELDS,
        "ls_winner_away_team",
        "ls_winner_home_team",
    ]
    rows = [
        (name, i, *(rng.gauss(0, 0.1) for _ in range(3)))
        for i, name in enumerate(features)
    ]
    return rng.sample(rows, len(rows))


def generate_tables(seed):
    generators = [
        match_results,
        result_updates,
        model_picks,
        scraped_matches,
        training_matches,
        score_requests,
        model_weights,
    ]
    return {
        generator.__name__: generator(random.Random(seed)) for generator in generators
    }
