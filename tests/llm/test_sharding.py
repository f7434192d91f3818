from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from matchflow.llm.queries import SHARDS, document_shards
from matchflow.llm.sharding import (
    DEFAULT_TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_text_df, with_conflicting_columns


def test_slots_are_evenly_distributed_across_shards():
    slot_counts = Counter(build_lookup_table(100))
    assert slot_counts.keys() == set(range(100)) and set(slot_counts.values()) == {
        655,
        656,
    }


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {17})
    assert 17 not in after
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, table_size", [(0, 7), (8, 7), (4, 1_001), (4, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, table_size):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(shards, table_size)


def test_edge_case_rows_are_sharded_by_lookup_table(spark, as_if_large, tmp_path):
    corpus = with_conflicting_columns(
        create_text_df(spark, EDGE_CASE_ROWS), "slot", "shard"
    )
    written_df = write_shards(corpus, str(tmp_path / "shards"), 5)
    assert written_df.columns == [*corpus.drop("shard").columns, "shard"]
    shard_by_slot = build_lookup_table(5)
    hashed_rows = collect_rows(corpus.select("doc_id", "text", F.xxhash64("doc_id")))
    expected = [
        (*row, "extra", shard_by_slot[key_hash % DEFAULT_TABLE_SIZE])
        for *row, key_hash in hashed_rows
    ]
    assert_same_rows(written_df.select("doc_id", "text", "slot", "shard"), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(corpus, str(tmp_path / "shards"), 5)


def test_shard_assignment_is_balanced_and_avoids_shuffle(spark, as_if_large, capsys):
    sharded_df = assign_shards(spark.range(80_000), 8, key="id")
    sharded_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert all(
        9_500 < row_count < 10_500
        for _, row_count in collect_rows(sharded_df.groupBy("shard").count())
    )


def test_hot_key_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "id"
    )
    written_df = write_shards(skewed_df, str(tmp_path / "shards"), 16)
    assert (
        written_df.filter("doc_id = 0").select(F.input_file_name()).distinct().count()
        > 3
    )


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        write_shards(create_text_df(spark, []), str(tmp_path / "shards"), 3).count()
        == 0
    )


def test_query_preserves_all_documents(spark, data_dir):
    result = document_shards(spark, data_dir)
    expected = [tuple(row.values()) for row in read_table_rows(data_dir, "documents")]
    assert_same_rows(result.drop("shard"), expected)
    assert result.select("shard").distinct().count() == SHARDS
