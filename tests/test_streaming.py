"""Streaming tests with out-of-order input, multiple micro-batches, and replay after a restart."""

import random

import pyarrow as pa
import pytest

from matchflow.kernels.batches import is_first
from matchflow.plans import streams
from matchflow.plans.specs import render_sql
from matchflow.schemas import TABLES
from matchflow.streaming import betting, form, ingest, scoring
from matchflow.streaming.runner import MicroBatchConfig
from tests.awkward import START
from tests.helpers import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_parquet_file,
    write_tables,
)
from tests.pages import parse_pages


def replay_last_batch(output_dir):
    """Delete the last commit to simulate a crash after writing, so the batch reruns on restart."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.fixture
def feed(tmp_path):
    def run_stream(source_dir, table_name, start_query):
        rows = read_table_rows(source_dir, table_name)
        random.Random(6).shuffle(rows)
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        for i in (0, 1):
            write_parquet_file(
                input_dir / f"{i}.parquet", TABLES[table_name], rows[i::3]
            )
        start_query(
            str(input_dir), str(output_dir), MicroBatchConfig(files_per_batch=1)
        ).awaitTermination()
        replay_last_batch(output_dir)
        write_parquet_file(input_dir / "2.parquet", TABLES[table_name], rows[2::3])
        start_query(
            str(input_dir), str(output_dir), MicroBatchConfig(files_per_batch=1)
        ).awaitTermination()
        return str(output_dir)

    return run_stream


def test_deduplication_distinguishes_large_ids_when_nulls_are_present():
    ids = pa.array([2**60, None, 2**60 + 1, 2**60, None])
    assert is_first(ids).to_pylist() == [True, True, True, False, False]
    assert is_first(ids[:0]).to_pylist() == []


def test_page_ingestion(spark, small_dir, feed):
    expected = parse_pages(read_table_rows(small_dir, "result_pages"))
    output_dir = feed(
        small_dir, "result_pages", lambda *args: ingest.collect_matches(spark, *args)
    )
    assert_same_rows(spark.read.parquet(f"{output_dir}/matches"), expected)
    assert_same_rows(streams.stream_collect_matches(spark, small_dir), expected)


def test_cleaning(spark, awkward_dir, feed):
    output_dir = feed(
        awkward_dir, "scraped_matches", lambda *args: ingest.clean_matches(spark, *args)
    )
    clean_df, rejected_df = ingest.read_cleaned(spark, output_dir)
    assert_same_rows(clean_df, run_sql(render_sql("clean_matches"), awkward_dir))
    assert_same_rows(rejected_df, run_sql(render_sql("rejected_matches"), awkward_dir))


def test_team_form(spark, awkward_dir, feed):
    output_dir = feed(
        awkward_dir, "match_results", lambda *args: form.follow_form(spark, *args)
    )
    expected = run_sql(render_sql("stream_team_form"), awkward_dir)
    assert_same_rows(form.read_form(spark, output_dir), expected)


def test_betting_returns(spark, awkward_dir, feed):
    def start_query(input_dir, *args):
        return betting.follow_picks(
            spark, input_dir, f"{awkward_dir}/match_results.parquet", *args
        )

    returns_df = betting.read_returns(
        spark, feed(awkward_dir, "model_picks", start_query)
    )
    assert_same_rows(returns_df, run_sql(render_sql("betting_returns"), awkward_dir))


def test_returns_update_when_match_results_change_after_picks(spark, tmp_path):
    picks = [(i, i, "early", 2, START) for i in (1, 2, 3)]

    def run_and_check_returns(scores, new_picks=()):
        matches = [
            (match_id, "north", 2020, START.date(), "Ash", "Elm", *score, 2.0, 3.0, 4.0)
            for match_id, score in scores.items()
        ]
        base_dir = write_tables(tmp_path, match_results=matches, model_picks=picks)
        if new_picks:
            write_parquet_file(
                tmp_path / f"inbox/{len(picks)}.parquet",
                TABLES["model_picks"],
                new_picks,
            )
        paths = (
            f"{base_dir}/{name}" for name in ("inbox", "match_results.parquet", "out")
        )
        betting.follow_picks(spark, *paths).awaitTermination()
        returns_df = betting.read_returns(spark, f"{base_dir}/out")
        assert_same_rows(returns_df, run_sql(render_sql("betting_returns"), base_dir))

    run_and_check_returns({1: (0, 1), 2: (None, None), 3: (None, None)}, picks)
    picks.append((4, 2, "early", 0, START))
    run_and_check_returns({1: (0, 1), 2: (1, 0), 3: (2, 0)}, picks[-1:])
    replay_last_batch(tmp_path / "out")
    run_and_check_returns({2: (1, 1), 3: (2, 0)})


def test_ledger_handles_interleaved_picks_and_results(spark, awkward_dir, tmp_path):
    table_names = ("model_picks", "result_updates")
    output_dir = tmp_path / "output"
    for name in table_names:
        (tmp_path / name).mkdir()
    paths = [
        *(str(tmp_path / name) for name in table_names),
        f"{awkward_dir}/match_results.parquet",
    ]
    for batch_files in (
        [(table_names[0], 1)],
        [(table_names[1], 1)],
        [(table_names[0], 0), (table_names[1], 0)],
    ):
        for name, file_index in batch_files:
            rows = read_table_rows(awkward_dir, name)[file_index::2]
            write_parquet_file(
                tmp_path / name / f"{file_index}.parquet", TABLES[name], rows
            )
        betting.follow_bets(spark, *paths, str(output_dir)).awaitTermination()
        replay_last_batch(output_dir)
    expected = run_sql(render_sql("stream_bet_ledger"), awkward_dir)
    assert set(expected["status"].to_pylist()) == {"void", "open", "won", "lost"}
    assert_same_rows(betting.read_ledger(spark, str(output_dir)), expected)
    totals_sql = f"""
        SELECT model_name, count(*), count(*) FILTER (status = 'won'), sum(payout)
        FROM ({render_sql("stream_bet_ledger")}) WHERE payout IS NOT NULL GROUP BY model_name
    """
    returns_df = betting.read_returns(spark, str(output_dir))
    totals_df = returns_df.select("model_name", "bets", "bets_won", "payout")
    assert_same_rows(totals_df, run_sql(totals_sql, awkward_dir))


def test_scoring(spark, awkward_dir, feed):
    def start_query(input_dir, *args):
        model_path = f"{awkward_dir}/model_weights.parquet"
        return scoring.score_arriving_requests(spark, input_dir, model_path, *args)

    scored_df = spark.read.parquet(
        f"{feed(awkward_dir, 'score_requests', start_query)}/scored"
    )
    assert_same_rows(
        scored_df, run_sql(render_sql("score_requests_batch"), awkward_dir)
    )


def test_running_stream_ingests_new_files(spark, awkward_dir, tmp_path):
    rows = read_table_rows(awkward_dir, "scraped_matches")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = ingest.clean_matches(
        spark, str(input_dir), str(tmp_path), MicroBatchConfig(interval="1 second")
    )
    try:
        for i in (0, 1):
            write_parquet_file(
                tmp_path / "arriving", TABLES["scraped_matches"], rows[i::2]
            )
            (tmp_path / "arriving").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    clean_df, _ = ingest.read_cleaned(spark, str(tmp_path))
    assert_same_rows(clean_df, run_sql(render_sql("clean_matches"), awkward_dir))
