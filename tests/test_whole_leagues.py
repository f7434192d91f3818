"""Test that features are computed within each league's partition, unless the league is skewed."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from matchflow.jobs import features as feature_jobs
from matchflow.operators.partitioning import MAX_GROUP_ROWS_SETTING
from matchflow.plans import features
from tests.helpers import assert_meets_spec, write_tables
from tests.shuffles import (
    filter_form_columns,
    generate_round_robin_matches,
    get_shuffled_columns,
    track_write_shuffles,
)


@pytest.fixture
def folder(tmp_path, configure):
    """Write matches for one league with 224 team match log rows and 40 leagues with 24 each."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    small_leagues = {f"league {i}": 3 for i in range(40)}
    return write_tables(
        tmp_path, match_results=generate_round_robin_matches(open=8, **small_leagues)
    )


def test_feature_table_is_written_with_zstd_without_shuffling_form_columns(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        feature_jobs, "concurrently", lambda _, steps: [step() for step in steps]
    )
    shuffled_columns = track_write_shuffles(monkeypatch, feature_jobs)
    files = features.build_prematch_feature_table(spark, folder).inputFiles()
    assert shuffled_columns and not filter_form_columns(shuffled_columns)
    footers = (pq.read_metadata(urlparse(file).path) for file in files)
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}


def test_feature_table_matches_spec_with_skewed_and_non_skewed_leagues(
    spark, folder, configure
):
    configure(MAX_GROUP_ROWS_SETTING, 150)
    assert_meets_spec(spark, "build_prematch_feature_table", folder)


def test_feature_definition_gap_does_not_shuffle_form_columns(spark, folder, configure):
    shuffled_columns = get_shuffled_columns(
        features.feature_definition_gap(spark, folder)
    )
    assert shuffled_columns and not filter_form_columns(shuffled_columns)
    configure(MAX_GROUP_ROWS_SETTING, 150)
    assert_meets_spec(spark, "feature_definition_gap", folder)
