import random
from pathlib import Path

import pytest

from matchflow.jobs.clean import clean_matches
from matchflow.operators.keys import with_surrogate_id
from matchflow.schemas import BIGINT, INT, STRING, build_schema
from matchflow.sources import upsert_table, workspace
from matchflow.sources.tables import read_table, create_small_dataframe
from matchflow.sources.upsert_table import UpsertTable
from tests.helpers import assert_same_rows, collect_rows

KEYED_SCHEMA = build_schema(season=INT, key=STRING, version=BIGINT)


def generate_edge_case_texts():
    rng = random.Random(5)
    tokens = ['"', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#"]
    tokens += ["\xa0", "\ufeff", "\0", "null", "é"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3_000)]
    return list(zip([None, *texts, "x" * 50_000], [None, None, *texts]))


def test_cleans_seven_column_csv_with_crlf_line_endings(spark, tmp_path):
    lines = [
        "season,date,match_name,result,h_odd,d_odd,a_odd",
        "2019/2020,10 Aug 2019,Ash - Birch,2:0,1.80,-,",
        "2019/2020,10 Aug 2019,Ash - Birch,2:0,1.80,-,",
        "2019/2020,11 Aug 2019,Cedar - Dale,postp.,2.40,3.20,3.00",
    ]
    (tmp_path / "matches.csv").write_bytes("\r\n".join(lines).encode())
    clean_df = clean_matches(
        spark, str(tmp_path / "matches.csv"), str(tmp_path / "out")
    )
    expected = [("", "HOME_TEAM", 0, None)]
    assert (
        collect_rows(clean_df.select("league", "winner", "d_odd", "a_odd")) == expected
    )
    assert spark.read.parquet(str(tmp_path / "out/rejects")).first().reason == "result"


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("string(id) AS key")
    ids = dict(collect_rows(with_surrogate_id(df, ["key"], "id")))
    assert len(set(ids.values())) == 5_000 and min(ids.values()) >= 0
    assert (
        dict(collect_rows(with_surrogate_id(df.repartition(3), ["key"], "id"))) == ids
    )


def test_upsert_table_matches_reference_snapshots_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["season", "key"], ["season"], merge_every=2
    )
    rng, snapshots = random.Random(2), [{}]
    for load_id in range(6):
        updates = {(rng.randrange(2), rng.choice("abcd")): load_id for _ in range(3)}
        table.upsert(
            create_small_dataframe(
                spark, [(*key, load_id) for key in updates], KEYED_SCHEMA
            )
        )
        snapshots.append(snapshots[-1] | updates)
    for next_load_id, snapshot in enumerate(snapshots):
        assert_same_rows(
            table.read(before=next_load_id),
            [(*key, load_id) for key, load_id in snapshot.items()],
        )
    expected = [
        (*key, load_id) for key, load_id in snapshots[-1].items() if key[0] == 1
    ]
    assert_same_rows(
        table.read(create_small_dataframe(spark, [(1,)], "season int")), expected
    )


def count_scanned_rows(df, folder):
    """Collect `df` and return the total number of rows output by its file scans of `folder`."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    matching_scans = (scan for scan in scans if folder in scan.toString())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def test_key_lookup_skips_most_unrelated_buckets(spark, tmp_path, configure):
    table = UpsertTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.upsert(
        spark.range(800_000).selectExpr("0 season", "string(id) key", "id version")
    )
    # The write needs AQE to coalesce buckets, but AQE would hide the scan nodes inspected below.
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 1_000)
    result_df = table.read(create_small_dataframe(spark, [("77",)], "key string"))
    assert 0 < count_scanned_rows(result_df, str(tmp_path)) <= 40_000
    assert collect_rows(result_df) == [(0, "77", 77)]


def test_reading_a_million_loads_accesses_few_directories(spark, monkeypatch):
    checked_paths = []

    def fake_is_committed(_, folder):
        checked_paths.append(folder)
        return int(folder[-10:]) < 1_000_000

    monkeypatch.setattr(upsert_table, "is_committed", fake_is_committed)
    load_ranges = UpsertTable(spark, "table", KEYED_SCHEMA, ["key"])._parts(None)
    assert [first for first, _ in load_ranges] == [
        0,
        *(last + 1 for _, last in load_ranges[:-1]),
    ]
    assert (
        load_ranges[-1][1] == 999_999
        and len(load_ranges) < 40
        and len(checked_paths) < 80
    )


def test_uncommitted_load_is_ignored_and_committed_load_is_not_overwritten(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    for version in (1, 2):
        table.upsert(create_small_dataframe(spark, [(0, "a", version)], KEYED_SCHEMA))
    sorted(tmp_path.glob("*/_SUCCESS"))[-1].unlink()
    assert collect_rows(table.read()) == [(0, "a", 1)]
    for version in (3, 4):
        table.upsert(
            create_small_dataframe(spark, [(0, "a", version)], KEYED_SCHEMA), load=1
        )
    assert collect_rows(table.read()) == [(0, "a", 3)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in f for f in files
    )


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
