"""End-to-end CLI tests for the jobs. All texts and addresses are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from matchflow import cli
from matchflow.llm.jobs import JOBS
from matchflow.llm.tables import SCHEMAS
from matchflow.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import TEXT_SCHEMA, generate_text, split_words


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name, rows, schema=None):
        create_small_dataframe(spark, rows, schema or SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}"
        )
        return tmp_path / name

    return write_table


@pytest.fixture
def read(spark):
    return lambda path, *columns: collect_rows(
        spark.read.parquet(str(path)).selectExpr(*columns)
    )


def run(job, **options):
    argv = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([job, *argv], JOBS)


def test_each_job_consumes_upstream_output(stored, read, tmp_path):
    rows = [(i, f"{generate_text(i, 40)}\nRead more", "ab"[i % 2]) for i in range(8)]
    rows += [
        (8, generate_text(0, 40), "a"),
        (9, f"{generate_text(9, 40)} {generate_text('item', 6)}", "b"),
        (10, "x", "a"),
    ]
    raw = stored("raw", rows, f"{TEXT_SCHEMA}, source string")
    benchmark = stored("benchmark", [(1, generate_text("item", 30))])
    cleaned, deduplicated, decontaminated, blocks, shards = (
        tmp_path / name for name in "abcde"
    )
    run("clean", documents=raw, output=cleaned, min_words=30)
    run("deduplicate", documents=cleaned / "kept=true", output=deduplicated)
    run(
        "decontaminate",
        documents=deduplicated,
        benchmark=benchmark,
        output=decontaminated,
        span_words=6,
    )
    assert read(cleaned / "kept=false", "doc_id", "text") == [(10, "x")]
    assert_same_rows(
        read(decontaminated, "doc_id", "text"),
        [(i, generate_text(i, 40)) for i in range(8)],
    )

    (weights := tmp_path / "weights.json").write_text('{"a": 3, "b": 1}')
    run("mix", documents=decontaminated, weights=weights, output=blocks, block_words=16)
    assert Counter(read(blocks, "source", "size(words)")) == {
        ("a", 16): 15,
        ("b", 16): 5,
    }
    run("shard", documents=decontaminated, output=shards, shards=2, table_size=211)
    assert_same_rows(read(shards, "doc_id", "shard < 2"), [(i, True) for i in range(8)])


def test_saved_model_scores_unlabelled_documents(stored, read, tmp_path):
    rows = [
        (i, (" " if i % 2 else " | ").join(split_words(generate_text(i, 30))))
        for i in range(60)
    ]
    documents = stored("raw", rows, TEXT_SCHEMA)
    model = tmp_path / "model"
    scores = tmp_path / "scores"
    labels = stored("labels", [(i, i % 2, 0) for i in range(40)])
    run("train-quality", documents=documents, labels=labels, model=model)
    run("score-quality", documents=documents, model=model, output=scores)
    assert dict(read(scores, "doc_id", "score > 0.5")) == {
        i: i % 2 == 1 for i in range(60)
    }


def test_jobs_write_reports_and_refuse_to_overwrite_output(stored, read, tmp_path):
    documents = stored(
        "raw", [(1, "jo@example.org\nReleased under the MIT License.")], TEXT_SCHEMA
    )
    (vocabulary := tmp_path / "pieces.txt").write_text("the\nun\n##der")
    run("personal-data", documents=documents, output_dir=tmp_path)
    run("licenses", documents=documents, output=tmp_path / "licenses")
    run(
        "count-tokens",
        documents=documents,
        vocabulary=vocabulary,
        output=tmp_path / "tokens",
    )
    assert read(tmp_path / "spans", "inline(spans)") == [("email", 0, 14)]
    assert read(tmp_path / "licenses", "licenses") == [(["MIT"],)]
    assert read(tmp_path / "tokens", "*") == [(1, 6, 7, 4)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("clean", documents=documents, output=tmp_path / "tokens")


def test_warc_round_trip_returns_filtered_pages(stored, read, tmp_path):
    rows = [(i, f"https://example.org/{i}", generate_text(i % 2, 50)) for i in range(4)]
    run("write-warc", pages=stored("pages", rows), archive=tmp_path / "crawl")
    run(
        "read-warc",
        archive=tmp_path / "crawl",
        output=tmp_path / "back",
        where="page_id > 0",
    )
    assert_same_rows(read(tmp_path / "back", "*"), rows[1:])
