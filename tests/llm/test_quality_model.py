import zlib

import numpy as np
import pyarrow as pa
import pytest

from matchflow.llm.kernels import additive
from matchflow.llm.quality_model import (
    fit_quality_model,
    with_text_features,
    model_from_table,
    model_to_table,
    score_quality,
)
from matchflow.llm.queries import quality_scores
from matchflow.llm.tables import read_table
from matchflow.sources.tables import create_small_dataframe, write_parquet
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


def generate_labelled_corpus():
    # Every third text is deliberately corrupted for the test.
    for doc_id in range(240):
        text = generate_text(doc_id, 30 + doc_id)
        yield (
            (doc_id, text, 1)
            if doc_id % 3
            else (doc_id, text.replace(" ", "!! ").upper(), 0)
        )


@pytest.mark.parametrize("pairs, low, high", [(0, 0.0, 0.6), (1, 0.95, 1.0)])
def test_learning_interaction_requires_pairwise_term(pairs, low, high):
    features = np.random.default_rng(1).normal(size=(6_000, 4))
    targets = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    model = additive.fit(
        features[:5_000], targets[:5_000], bins=64, pairs=pairs, cycles=30, rate=0.1
    )
    probabilities = model.probabilities(pa.array(features[5_000:].tolist())).to_numpy()
    assert low < ((probabilities > 0.5) == targets[5_000:]).mean() <= high
    assert [term.features for term in model.terms[4:]] == [(1, 3)] * pairs


def test_scores_edge_case_rows_and_reloaded_model_matches(spark, tmp_path):
    rows = [
        (doc_id, text) for doc_id, text, _ in generate_labelled_corpus()
    ] + EDGE_CASE_ROWS
    label_rows = [
        (doc_id, label)
        for doc_id, _, label in generate_labelled_corpus()
        if doc_id < 180
    ]
    label_rows += [(1, 1), (None, 0), (901, None), (902, 7), (5_000, 0)]
    features_df = with_text_features(
        with_conflicting_columns(
            create_text_df(spark, rows), "features", "score", "label"
        )
    )
    model = fit_quality_model(features_df, labels(spark, label_rows))
    scores = collect_rows(score_quality(features_df, model).select("doc_id", "score"))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (dict(scores)[doc_id] > 0.5) == label
        for doc_id, _, label in generate_labelled_corpus()
    )
    assert dict(scores)[901] == dict(scores)[902]
    loaded_model = model_from_table(
        write_parquet(model_to_table(spark, model), str(tmp_path))
    )
    assert_same_rows(
        score_quality(features_df, loaded_model).select("doc_id", "score"), scores
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(additive, "fit", lambda features, *_: features.tolist())
    features_df = with_text_features(
        create_text_df(spark, [row[:2] for row in generate_labelled_corpus()])
    )
    labels_df = labels(spark, [row[::2] for row in generate_labelled_corpus()])
    sample = fit_quality_model(features_df, labels_df, max_training_rows=100)
    assert 70 < len(sample) <= 100
    assert (
        fit_quality_model(features_df.repartition(7), labels_df, max_training_rows=100)
        == sample
    )


def test_handles_empty_tables(spark):
    features_df = with_text_features(create_text_df(spark, [(1, "Some text.")]))
    model = fit_quality_model(features_df, labels(spark, []))
    assert collect_rows(score_quality(features_df, model).select("score")) == [(0.5,)]
    assert (
        score_quality(with_text_features(create_text_df(spark, [])), model).collect()
        == []
    )


def test_quality_scores_predict_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    result = collect_rows(quality_scores(spark, data_dir))
    assert len(result) == len(read_table_rows(data_dir, "documents"))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_holdout, _, _ in result
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in result)
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    correct = [
        quality[doc_id] == predicted
        for doc_id, is_holdout, _, predicted in result
        if is_holdout and doc_id in quality
    ]
    assert np.mean(correct) > 0.97

    flip_holdout_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_holdout_expr
    )
    write_parquet(labels_df, f"{tmp_path}/labels.parquet")
    write_parquet(
        read_table(spark, data_dir, "documents"), f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), result)
