"""Parse typed values from scraped text, returning null for unparseable input."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

TEAM_SEPARATOR = " - "
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR = r"(?!0000)\d{4}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def season_start(season: Column) -> Column:
    """Parse the start year of a season formatted as ``2019/2020`` or ``2019``."""
    text = F.trim(season)
    return F.when(
        _full_match(text, r"\d{4}(?:/.*)?"), F.substring(text, 1, 4).try_cast("int")
    )


def parse_match_date(match_date: Column) -> Column:
    """Parse a valid date formatted as ``05 Aug 2019``, ``5 AUG 2019`` or ``2019-08-05``."""
    text = F.trim(match_date)
    day = F.substring_index(text, " ", 1)
    month = text.substr(-8, 3)
    year = text.substr(-4, 4)
    month_num = F.find_in_set(F.lower(month), F.lit(_MONTHS))
    iso_date = F.when(
        _full_match(text, rf"\d\d? [A-Za-z]{{3}} {_YEAR}"),
        F.concat_ws("-", year, month_num, day),
    ).when(_full_match(text, rf"{_YEAR}-\d\d-\d\d"), text)
    return iso_date.try_cast("date")


def split_teams(match_name: Column) -> Column:
    """Split ``Home - Away`` into ``[home, away]`` if it has two distinct, non-empty names."""
    home = F.substring_index(match_name, TEAM_SEPARATOR, 1)
    away = F.substr(match_name, F.length(home) + (len(TEAM_SEPARATOR) + 1))
    is_valid = (
        (home != "") & (away != "") & (home != away) & ~away.contains(TEAM_SEPARATOR)
    )
    return F.when(is_valid, F.array(home, away))


def split_score(result: Column) -> Column:
    """Split a result such as ``2:1`` into ``[home, away]`` scores, as strings."""
    text = F.trim(result)
    scores = F.array(F.substring_index(text, ":", 1), F.substring_index(text, ":", -1))
    return F.when(_full_match(text, r"\d{1,3}:\d{1,3}"), scores)


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def clean_odd(odd: Column) -> Column:
    """Parse decimal odds. Every dash is replaced with a zero, so ``-`` (not offered) becomes 0."""
    text = F.replace(F.trim(odd), F.lit("-"), F.lit("0"))
    return F.when(_full_match(text, r"\+?\d+(?:\.\d+)?"), text.try_cast("double"))


def remove_no_break_spaces(text: Column) -> Column:
    """Remove the no-break spaces that listings use to pad names."""
    return F.replace(text, F.lit(NO_BREAK_SPACE))


def drop_last_chars(text: Column, num_chars: int) -> Column:
    """Drop the last ``num_chars`` characters, returning an empty string if none remain."""
    return F.regexp_replace(text, rf"(?s).{{1,{num_chars}}}\z", "")


def mentions_teams(match_name: Column, *teams: str) -> Column:
    """Return whether the match name contains every team name as a literal substring."""
    return reduce(and_, (match_name.contains(team) for team in teams), F.lit(True))
