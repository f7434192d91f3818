"""Incrementally update league standings from a stream of results, corrections and annulments.

Each micro-batch adds the contributions of its updates, retracts those of the versions they
replace, and re-ranks only the affected seasons. It reads snapshots of both stored tables from
before its own load, so replaying it after a restart produces the same rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchflow.jobs.updates import apply_updates, archive_copy
from matchflow.operators.matches import get_played_matches, team_match_log
from matchflow.operators.standings import (
    STAT_COLUMNS,
    rank_teams,
    season_standings,
    with_goal_difference,
)
from matchflow.schemas import (
    BIGINT,
    INT,
    LEAGUE_SEASON,
    RESULT_UPDATES,
    STRING,
    TEAM_SEASON,
    build_schema,
)
from matchflow.sources.maintained import merged_archive
from matchflow.sources.upsert_table import UpsertTable
from matchflow.sources.workspace import materialize, scratch_scope
from matchflow.streaming.runner import MicroBatchConfig

_SUM_COLUMNS = ("played", *STAT_COLUMNS)
_STANDINGS_SCHEMA = build_schema(
    league=STRING,
    season=INT,
    team=STRING,
    **dict.fromkeys((*_SUM_COLUMNS, "goals_df"), BIGINT),
    team_rank=INT,
)


def _open_standings_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output_dir}/standings", _STANDINGS_SCHEMA, TEAM_SEASON, LEAGUE_SEASON
    )


def _sum_by_team_season(df: DataFrame) -> DataFrame:
    return df.groupBy(*TEAM_SEASON).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _compute_signed_deltas(matches: DataFrame, sign: int) -> DataFrame:
    log = team_match_log(get_played_matches(matches)).withColumn("played", F.lit(1))
    return log.selectExpr(
        *TEAM_SEASON, *(f"{sign}L * {name} AS {name}" for name in _SUM_COLUMNS)
    )


def _apply_updates(output_dir: str, batch: DataFrame, batch_no: int) -> None:
    spark, load = batch.sparkSession, batch_no + 1
    matches = merged_archive(spark, f"{output_dir}/archive")
    accepted = apply_updates(matches, batch, load)
    replaced = matches.read(accepted.select("match_id"), before=load)
    deltas = materialize(
        _sum_by_team_season(
            _compute_signed_deltas(accepted, 1).union(
                _compute_signed_deltas(replaced, -1)
            )
        )
    )

    standings = _open_standings_table(spark, output_dir)
    affected_standings = standings.read(
        deltas.select(*LEAGUE_SEASON).distinct(), before=load
    )
    combined = affected_standings.select(*deltas.columns).union(deltas)
    totals = with_goal_difference(_sum_by_team_season(combined))
    # A team with no played matches left remains as an unranked tombstone, which readers skip.
    ranked = rank_teams(totals.filter("played > 0"), like=combined)
    standings.upsert(
        ranked.unionByName(totals.filter("played = 0"), allowMissingColumns=True), load
    )


def follow_results(
    spark: SparkSession,
    archive: str,
    updates: str,
    output_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Bootstrap league standings from the archive and maintain them as updates arrive.

    The ``archive`` table in the output folder is also kept up to date for other jobs to read.
    """
    matches = archive_copy(spark, archive, f"{output_dir}/archive")
    standings = _open_standings_table(spark, output_dir)
    if standings.next_load() == 0:
        with scratch_scope():
            standings.upsert(
                season_standings(
                    team_match_log(get_played_matches(matches.read_load(0)))
                )
            )
    stream = pace.read(spark, updates, RESULT_UPDATES)
    return pace.start_batches(stream, partial(_apply_updates, output_dir), output_dir)


def read_standings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the league standings written by :func:`follow_results`."""
    return _open_standings_table(spark, output_dir).read().filter("played > 0")
