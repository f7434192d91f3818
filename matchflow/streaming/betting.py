"""Incrementally update the bet ledger and per-model returns as picks and results arrive.

A ledger row depends only on the latest pick and the latest state of its match, so it is
rewritten when either changes and replays are idempotent. Totals are updated once per ledger
load, retracting the exact contribution of each replaced row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchflow.functions.numbers import MONEY
from matchflow.operators.betting import ledger_entries, returns
from matchflow.operators.evaluation import PICK_KEY, final_picks
from matchflow.schemas import (
    BIGINT,
    INT,
    MODEL_PICKS,
    ODDS,
    RESULT_UPDATES,
    STRING,
    UPDATE_ORDER,
    build_schema,
)
from matchflow.sources.filesystem import is_committed
from matchflow.sources.maintained import get_archive_fingerprint, read_versioned_archive
from matchflow.sources.tables import read_parquet, create_small_dataframe, write_parquet
from matchflow.sources.upsert_table import UpsertTable
from matchflow.sources.workspace import materialize, scratch_scope
from matchflow.streaming.runner import MicroBatchConfig

_RESULT_COLUMNS = ("match_id", "home_score", "away_score", *ODDS, *UPDATE_ORDER)
_RESULTS_SCHEMA = StructType([RESULT_UPDATES[name] for name in _RESULT_COLUMNS])
_SETTLEMENT_SCHEMA = build_schema(
    update_id=BIGINT, outcome=INT, status=STRING, payout=MONEY
)
_LEDGER_SCHEMA = StructType([*MODEL_PICKS, *_SETTLEMENT_SCHEMA])
_TOTALS_SCHEMA = build_schema(
    model_name=STRING, bets=BIGINT, bets_won=BIGINT, payout=MONEY
)
_STATE_SCHEMA = build_schema(state=STRING)


class _BettingTables:
    """The match results, ledger and totals tables in one output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.results = UpsertTable(
            spark, f"{folder}/results", _RESULTS_SCHEMA, ["match_id"]
        )
        self.ledger = UpsertTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, PICK_KEY, ["match_id"]
        )
        self.totals = UpsertTable(
            spark, f"{folder}/returns", _TOTALS_SCHEMA, ["model_name"]
        )
        self._archive_seen = f"{folder}/archive_seen"

    def record(self, changed_results: DataFrame, picks: DataFrame) -> None:
        """Upsert incoming picks and resettle all bets on matches whose results changed."""
        match_ids = materialize(
            picks.select("match_id")
            .union(changed_results.select("match_id"))
            .distinct()
        )
        stored_bets = materialize(self.ledger.read(match_ids))
        latest_picks = final_picks(
            stored_bets.select(*MODEL_PICKS.names).unionByName(picks)
        )
        results = (
            self.results.read(match_ids)
            .join(changed_results, "match_id", "left_anti")
            .unionByName(changed_results)
        )
        self.ledger.upsert(
            ledger_entries(latest_picks, results)
            .to(_LEDGER_SCHEMA)
            .subtract(stored_bets)
        )
        # Write results after the ledger so they still count as changed if the job fails in between.
        self.results.upsert(changed_results)
        for load in range(self.totals.next_load(), self.ledger.next_load()):
            self._add_up(load)

    def follow_archive(self, archive: str) -> None:
        """Sync changes from the archive, reading it only if its fingerprint has changed."""
        fingerprint = get_archive_fingerprint(self.spark, archive)
        if fingerprint == self._state_seen():
            return
        matches = read_versioned_archive(self.spark, archive).to(_RESULTS_SCHEMA)
        if self.results.next_load() == 0:
            self.results.upsert(matches)
        else:
            stored = self.results.read()
            # Matches deleted from the archive are kept with a null result.
            current = stored.select("match_id").join(matches, "match_id", "full")
            self.record(
                materialize(current.subtract(stored)),
                create_small_dataframe(self.spark, [], MODEL_PICKS),
            )
        write_parquet(
            create_small_dataframe(self.spark, [(fingerprint,)], _STATE_SCHEMA),
            self._archive_seen,
        )

    def _state_seen(self) -> str | None:
        if not is_committed(self.spark, self._archive_seen):
            return None
        return read_parquet(self.spark, self._archive_seen, _STATE_SCHEMA).first()[
            "state"
        ]

    def _add_up(self, load: int) -> None:
        upserted = self.ledger.read_load(load)
        replaced = self.ledger.read(upserted.select(*PICK_KEY), before=load)
        signed = upserted.withColumn("sign", F.lit(1)).union(
            replaced.withColumn("sign", F.lit(-1))
        )
        deltas = signed.filter("payout IS NOT NULL").selectExpr(
            "model_name", "sign", "if(status = 'won', sign, 0)", "sign * payout"
        )
        sums = (F.sum(name).alias(name) for name in ("bets", "bets_won", "payout"))
        previous_totals = self.totals.read(before=load)
        self.totals.upsert(
            previous_totals.union(deltas).groupBy("model_name").agg(*sums), load
        )


def follow_picks(
    spark: SparkSession,
    picks: str,
    archive: str,
    output_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Settle incoming picks against the archive, maintaining a ledger and per-model totals.

    A pick may arrive before its result. Archive changes are synced at startup and before each
    micro-batch.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        tables = _BettingTables(batch.sparkSession, output_dir)
        tables.follow_archive(archive)
        tables.record(create_small_dataframe(tables.spark, [], _RESULTS_SCHEMA), batch)

    with scratch_scope():
        _BettingTables(spark, output_dir).follow_archive(archive)
    return pace.start_batches(
        pace.read(spark, picks, MODEL_PICKS), process_batch, output_dir
    )


def follow_bets(
    spark: SparkSession,
    picks: str,
    updates: str,
    archive: str,
    output_dir: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamingQuery:
    """Bootstrap from the archive, then maintain a ledger and totals from picks and result updates.

    A bet stays open until its result arrives, and is resettled or reopened if the result changes.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        tables = _BettingTables(batch.sparkSession, output_dir)
        result_updates = batch.filter("update_id IS NOT NULL").to(_RESULTS_SCHEMA)
        accepted = materialize(tables.results.newer_rows(result_updates, UPDATE_ORDER))
        tables.record(accepted, batch.filter("pick_id IS NOT NULL").to(MODEL_PICKS))

    results = _BettingTables(spark, output_dir).results
    if results.next_load() == 0:
        results.upsert(read_versioned_archive(spark, archive))
    stream = pace.read(spark, picks, MODEL_PICKS).unionByName(
        pace.read(spark, updates, RESULT_UPDATES), allowMissingColumns=True
    )
    return pace.start_batches(stream, process_batch, output_dir)


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each model's latest pick per match and its settlement, as written by either job."""
    entries = _BettingTables(spark, output_dir).ledger.read()
    selected = entries.select(
        *PICK_KEY, "pick_id", "prediction", *_SETTLEMENT_SCHEMA.names
    )
    return selected.withColumn("payout", F.col("payout").cast("double"))


def read_returns(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the returns of every model with a settled bet from either job's output."""
    return returns(
        _BettingTables(spark, output_dir).totals.read().filter("bets > 0"), pct_places=2
    )
