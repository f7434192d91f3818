"""Maintain each team's current form from results that may arrive late or out of order.

A late result changes every order-dependent metric, so running aggregates cannot handle it.
Instead, each micro-batch stores its matches and recomputes the affected team seasons.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchflow.operators.form import STREAKS, WEIGHTED_MEANS, current_form
from matchflow.operators.matches import get_played_matches, team_match_log
from matchflow.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MATCH_RESULTS,
    STRING,
    TEAM_SEASON,
    build_schema,
)
from matchflow.sources.upsert_table import UpsertTable
from matchflow.streaming.runner import MicroBatchConfig

_FORM_SCHEMA = build_schema(
    league=STRING,
    season=INT,
    team=STRING,
    played=BIGINT,
    points=BIGINT,
    last_date=DATE,
    **dict.fromkeys(("l_points", *WEIGHTED_MEANS), DOUBLE),
    **dict.fromkeys(STREAKS, BIGINT),
)


def _open_form_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/form", _FORM_SCHEMA, TEAM_SEASON)


def _apply_matches(output_dir: str, log: DataFrame, batch_no: int) -> None:
    spark = log.sparkSession
    keys = [*TEAM_SEASON, "match_id"]
    team_matches = UpsertTable(
        spark, f"{output_dir}/team_matches", log.schema, keys, lookup=TEAM_SEASON
    )
    upserted = team_matches.upsert(log, batch_no)
    history = team_matches.read(
        upserted.select(*TEAM_SEASON).distinct(), before=batch_no
    )
    _open_form_table(spark, output_dir).upsert(
        current_form(upserted.unionByName(history)), batch_no
    )


def follow_form(
    spark: SparkSession,
    matches: str,
    output_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Maintain a table of each team's form per season as matches arrive."""
    log = team_match_log(get_played_matches(pace.read(spark, matches, MATCH_RESULTS)))
    return pace.start_batches(log, partial(_apply_matches, output_dir), output_dir)


def read_form(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the form table written by :func:`follow_form`."""
    return _open_form_table(spark, output_dir).read()
