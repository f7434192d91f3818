import re
from collections import Counter

import pytest

import corpus_pipeline
from matchflow.llm import queries
from matchflow.llm.tables import SCHEMAS
from matchflow.sources import workspace
from matchflow.sources.tables import create_small_dataframe, write_parquet
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    compute_redistributed_targets,
    with_conflicting_columns,
    split_words,
)

QUESTION = generate_text("question", 25)


def run_stages(spark, docs, folder):
    benchmark = create_small_dataframe(
        spark, [(1, QUESTION), (2, None)], SCHEMAS["benchmark"]
    )
    write_parquet(benchmark, f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(docs, "kept", "shard", "clean_text")
        docs = write_parquet(stage(spark, input_df, str(folder)), f"{folder}/{name}")
        assert docs.columns == corpus_pipeline.COLUMNS + ["shard"] * (
            name == "sharding"
        )
        yield collect_rows(docs)


def test_each_stage_handles_its_injected_records(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 400), ["a", "b", None][i % 3]) for i in range(60)
    ]
    # Synthetic low-quality text, duplicates and benchmark contamination.
    injected_rows = [
        (100, " | ".join(split_words(generate_text(100, 90))), "a"),
        (101, generate_text(101, 200) + "\nHome | About | Contact", "a"),
        (102, generate_text(7, 400), "a"),
        (103, generate_text(8, 400) + " More.", "b"),
        (104, f"{generate_text(104, 200)} {QUESTION} {generate_text(105, 50)}", "b"),
    ]
    edge_case_rows = [(doc_id, text, "c") for doc_id, text in EDGE_CASE_ROWS]
    rows = [*clean_rows, *injected_rows, *edge_case_rows]
    *filtered, mixed, sharded = run_stages(spark, documents(spark, rows), tmp_path)

    id_counts = [Counter(row[0] for row in stage) for stage in (rows, *filtered)]
    dropped = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert dropped == [
        *map(Counter, [[100, 901, 902, 903, 904, None], [102, 103, 906], [104]])
    ]
    assert (101, generate_text(101, 200)) in [row[:2] for row in filtered[0]]

    input_counts, mixed_counts = (
        Counter(r[3] for r in s for _ in split_words(r[1]))
        for s in (filtered[-1], mixed)
    )
    assert mixed_counts == pytest.approx(
        compute_redistributed_targets(input_counts), abs=0.5
    )
    assert all(n_chars == len(text) for _, text, _, _, n_chars in mixed)
    assert_same_rows([row[:-1] for row in sharded], mixed)


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert list(run_stages(spark, documents(spark, []), tmp_path)) == [[]] * 5


def test_pipeline_output_is_sharded_and_excludes_low_quality_documents(
    spark, small_dir
):
    result = corpus_pipeline.run(spark, small_dir)
    low_quality_df = spark.read.parquet(f"{small_dir}/labels.parquet").where(
        "quality = 0"
    )
    assert result.select("shard").distinct().count() > 30
    assert result.join(low_quality_df, "doc_id").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.personal_data,
        queries.document_shards,
    ],
)
def test_query_plan_avoids_python_udfs_rdds_and_cross_joins(
    spark, small_dir, monkeypatch, capsys, query
):
    def explain_and_write(df, path):
        df.explain()
        return write_parquet(df, path)

    monkeypatch.setattr(workspace, "write_parquet", explain_and_write)
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
