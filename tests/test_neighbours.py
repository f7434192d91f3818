import numpy as np
import pytest

from matchflow.learning.design import design_matrix, split_and_scale
from matchflow.plans import learning
from tests.helpers import assert_same_rows
from tests.slow_models import (
    SERVED_INPUTS,
    load_design_matrix,
    brute_force_neighbours,
    min_max_scale,
)

POINTS_SCHEMA = (
    "league string, match_id bigint, label int, x double, y double, z double"
)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_per_league_knn_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    design = load_design_matrix(folder)
    train, expected = design[~design.is_test], []
    for league, league_test in design[design.is_test].groupby("league"):
        league_train = train[train.league == league]
        points = min_max_scale(league_train, train, SERVED_INPUTS)
        for match_id, query in zip(
            league_test.index, min_max_scale(league_test, train, SERVED_INPUTS)
        ):
            distances, ids = zip(
                *brute_force_neighbours(points, league_train.index, query)
            )
            prediction = int(np.bincount(league_train.label[list(ids)]).argmax())
            expected.append(
                (
                    match_id,
                    int(league_test.label[match_id]),
                    len(ids),
                    distances[-1],
                    prediction,
                )
            )
    assert_same_rows(learning.knn_classify(spark, folder), expected)


def test_approximate_knn_recall_is_at_least_90_percent(spark, large_dir):
    design = load_design_matrix(large_dir)
    train = design[~design.is_test]
    test = design[design.is_test]
    result = learning.knn_neighbours_approx(spark, large_dir).toArrow().to_pandas()
    result = result.sort_values(["match_id", "neighbour_no"])
    assert (result.groupby("match_id").neighbour_id.nunique() == 5).all()
    queries = min_max_scale(test, train, SERVED_INPUTS)
    points = min_max_scale(train, train, SERVED_INPUTS)
    diffs = points[train.index.get_indexer(result.neighbour_id)] - np.repeat(
        queries, 5, axis=0
    )
    np.testing.assert_allclose(result.distance, np.linalg.norm(diffs, axis=1))
    distances = result.distance.to_numpy().reshape(-1, 5)
    assert (np.diff(distances) >= 0).all()
    true_kth_distances = [
        np.partition(np.linalg.norm(points - query, axis=1), 4)[4]
        for query in queries[::8]
    ]
    assert (
        distances[::8] <= np.array(true_kth_distances)[:, None] + 1e-12
    ).mean() >= 0.9
