"""Helpers for generating small match archives and inspecting shuffles in query plans."""

import contextlib
import datetime as dt
import io
import itertools
import re

from matchflow.sources.tables import write_parquet


def generate_round_robin_matches(**team_counts):
    """Generate archive rows for two double round-robin seasons per league."""
    matches = []
    for (league, num_teams), season in itertools.product(
        team_counts.items(), (2019, 2020)
    ):
        for home, away in itertools.permutations(range(num_teams), 2):
            match_id = len(matches)
            date = dt.date(season, 8, 1) + dt.timedelta(match_id * 7 % 23)
            match_fields = (
                f"Team {home}",
                f"Team {away}",
                match_id % 11,
                match_id % 3,
                2.0,
                3.0,
                4.0,
            )
            matches.append((match_id, league, season, date, *match_fields))
    return matches


def get_shuffled_columns(df):
    """Return the names of all columns shuffled in the DataFrame's physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def filter_form_columns(names):
    return {name for name in names if re.search("wavg|streak", name)}


def track_write_shuffles(monkeypatch, *modules):
    """Patch `write_parquet` in each module and return a set that accumulates shuffled columns."""
    shuffled_columns = set()

    def track_and_write(df, path, **options):
        shuffled_columns.update(get_shuffled_columns(df))
        return write_parquet(df, path, **options)

    for module in modules:
        monkeypatch.setattr(module, "write_parquet", track_and_write)
    return shuffled_columns
