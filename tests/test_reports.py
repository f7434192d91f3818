from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchflow.functions.numbers import MONEY, percentage
from matchflow.jobs.profile import profile_features
from matchflow.operators.correlation import correlation_matrix
from matchflow.plans import profiling
from matchflow.plans.inputs import load_training_table
from tests.helpers import collect_rows


def test_percentage_uses_half_even_rounding(spark):
    cents_df = spark.range(-20_000, 20_000)
    amount = (F.col("id").cast(MONEY) / 100).cast(MONEY)
    expected = [(n, float(round(Fraction(n, 600), 2))) for n in range(-20_000, 20_000)]
    assert (
        collect_rows(cents_df.select("id", percentage(amount, F.lit(600), places=2)))
        == expected
    )


def compute_expected_report(model_name, confusion_matrix):
    def safe_divide(numerator, denominator):
        return (
            Fraction(int(numerator), int(denominator)) if denominator else Fraction(0)
        )

    true_positives = confusion_matrix.diagonal()
    support = confusion_matrix.sum(axis=1)
    predicted = confusion_matrix.sum(axis=0)
    report_rows = {
        label: (
            [safe_divide(tp, p), safe_divide(tp, s), safe_divide(2 * tp, s + p)],
            int(s),
        )
        for label, tp, s, p in zip(
            ["draw", "away", "home"], true_positives, support, predicted
        )
        if s + p
    }
    scores, supports = map(np.array, zip(*report_rows.values()))
    total = int(support.sum())
    report_rows["macro"] = scores.sum(axis=0) / len(scores), total
    report_rows["weighted"] = supports.astype(object) @ scores / total, total
    accuracy = float(round(safe_divide(true_positives.sum(), total), 3))
    for label, (values, count) in report_rows.items():
        yield (
            model_name,
            label,
            *(float(round(value, 3)) for value in values),
            count,
            accuracy,
        )


def test_correlations_are_numerically_stable_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(0, 200, 1, 5).selectExpr(
        "1e9 + id AS a",
        "if(id < 50 OR id % 3 = 0, NULL, sin(id) + id / 50) AS b",
        "0.1D AS c",
    )
    non_null_pairs = np.array(collect_rows(df.dropna().selectExpr("a - 1e9", "b")))
    result = {
        row[:2]: row[2:]
        for row in collect_rows(correlation_matrix(df, ["a", "b", "c"]))
    }
    assert result == {
        ("a", "b"): (
            len(non_null_pairs),
            pytest.approx(np.corrcoef(non_null_pairs.T)[0, 1], rel=1e-7),
        ),
        ("a", "c"): (200, None),
        ("b", "c"): (len(non_null_pairs), None),
    }


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approximate_quartiles_are_within_rank_error(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pdf_by_league = dict(
        list(load_training_table(spark, folder).toArrow().to_pandas().groupby("league"))
    )
    result = collect_rows(profiling.feature_quartiles_approx(spark, folder))
    assert len(result) == 39 * len(pdf_by_league)
    for league, feature, count, *quartiles in result:
        values = pdf_by_league[league][feature].dropna().to_numpy()
        assert count == len(values)
        for probability, value in zip([0.25, 0.5, 0.75], quartiles):
            if not count:
                assert value is None
                continue
            assert value in values
            assert (values < value).sum() <= (probability + 0.001) * count + 1
            assert (values <= value).sum() >= (probability - 0.001) * count - 1


def test_profile_job_writes_all_reports(spark, small_dir, tmp_path):
    paths = (
        f"{small_dir}/{name}.parquet" for name in ("training_matches", "model_weights")
    )
    profile_features(spark, *paths, str(tmp_path))

    def count_distinct(report, *columns):
        return (
            spark.read.parquet(str(tmp_path / report))
            .select(*columns)
            .distinct()
            .count()
        )

    assert count_distinct("columns", "column_name") == 52
    assert count_distinct("preview", "match_id") == 5
    assert count_distinct("summary", "column_name") == 44
    assert count_distinct("summary", F.expr("mean = round(mean, 2)")) == 1
    assert count_distinct("class_shares", "column_name", "class_value") == 6
    assert count_distinct("correlations", "target", "feature_rank") == 117
    assert count_distinct("histograms", "feature") == 13
    assert count_distinct("pair_density", "feature_a", "feature_b") == 55
