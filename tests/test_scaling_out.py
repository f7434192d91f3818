"""Tests for cluster performance: physical plan structure and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from matchflow.operators import groups
from matchflow.operators.extraction import extract_matches
from matchflow.operators.groups import Groups, left_join_lookup
from matchflow.operators.partitioning import MAX_GROUP_ROWS_SETTING, find_skewed_groups
from matchflow.schemas import RESULT_PAGES
from matchflow.session import concurrently
from matchflow.sources.filesystem import is_file
from matchflow.sources.tables import read_table, stream_parquet
from matchflow.sources.workspace import materialize, scratch_scope
from tests.helpers import find_query


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    configure(MAX_GROUP_ROWS_SETTING, 5_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS day"
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("team_match_log", 0),
        ("design_matrix", 0),
        ("validate_feature_table", 0),
        ("running_totals", 1),
        ("ewma_form", 1),
        ("current_streaks", 1),
        ("result_runs", 1),
        ("last_meeting", 1),
        ("latest_matches", 1),
        ("parse_request_records", 1),
        ("season_standings", 2),
    ],
)
def test_query_has_expected_shuffles_one_scan_and_no_python_udfs(
    spark, small_dir, plan_of, name, expected
):
    plan = plan_of(find_query(name)(spark, small_dir))
    assert count_shuffles(plan) == expected
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow", plan)


def test_unselected_measures_and_columns_are_pruned(spark, small_dir, plan_of):
    plan = plan_of(find_query("running_totals")(spark, small_dir))
    assert plan.count("Window [") == 1
    assert "h_odd" not in plan and "PushedFilters: [IsNotNull" in plan


def test_html_is_parsed_once_for_season_and_once_for_rows(spark, small_dir, plan_of):
    plan = plan_of(extract_matches(read_table(spark, small_dir, "result_pages")))
    assert plan.count("regexp_extract_all(html") == 2


def test_streaming_match_extraction_does_not_shuffle(spark, small_dir, plan_of):
    pages_df = stream_parquet(
        spark, f"{small_dir}/result_pages.parquet", RESULT_PAGES, 1
    )
    assert count_shuffles(plan_of(extract_matches(pages_df))) == 0


def test_slices_respect_row_limit_with_few_shuffle_partitions(skewed, configure):
    configure("spark.sql.shuffle.partitions", 2)
    slice_sizes_df = (
        Groups.of(skewed, ["key"])
        .ordered_by("id")
        .crowded.groupBy(groups.SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 5_000


def test_skew_detection_returns_only_the_hot_key(skewed):
    (estimated_rows,) = find_skewed_groups(skewed, ["key"]).values()
    assert estimated_rows == pytest.approx(30_000, rel=0.2)


def test_skewed_group_gets_exact_row_numbers_across_partitions(skewed):
    numbered_df = Groups.of(skewed, ["key"]).ordered_by("id").numbered("place").rows
    correct_df = numbered_df.filter("key = -1 AND place = id / 3 + 1")
    assert correct_df.count() == 30_000
    assert max_partition_fraction(correct_df) < 0.2


def test_skewed_day_is_distributed_across_partitions(skewed):
    grouped = Groups.of(skewed, ["key"]).gathered().with_columns({"seen": "1"})
    result_df = grouped.over_earlier_days("day", {"seen": "sum(seen)"}).rows.filter(
        "seen IS NULL"
    )
    assert result_df.count() == 90_000
    assert max_partition_fraction(result_df) < 0.2


def test_skewed_join_is_balanced_when_lookup_is_too_large_to_broadcast(
    skewed, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(groups, "_BROADCAST_BYTES", 0)
    lookup_df = skewed.sparkSession.range(-1, 500).selectExpr(
        "id AS key", "2 * id AS twice"
    )
    joined_df = left_join_lookup(skewed, lookup_df, ["key"]).filter(
        "twice <=> if(key < 500, 2 * key, NULL)"
    )
    assert joined_df.count() == 90_000
    assert max_partition_fraction(joined_df) < 0.2


def test_scratch_scope_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df, (thread_df,) = materialize(outer_df), concurrently(
            spark, [lambda: materialize(outer_df)]
        )
        scoped_files = scoped_df.inputFiles() + thread_df.inputFiles()
        assert all(is_file(spark, file) for file in scoped_files)
    assert not any(is_file(spark, file) for file in scoped_files)
    assert outer_df.count() == 3
