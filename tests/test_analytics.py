"""Test workload options, query plans and analytics that have no exact SQL equivalent."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventlake.analytics import sketches, workload
from eventlake.operators.frames import with_hex_hashes
from eventlake.queries import insights
from eventlake.queries.statements import EXACT_FOLDER, load_statements
from eventlake.schemas import PUSH
from eventlake.sources.dataset import Dataset
from tests.brute_force import find_connected_components
from tests.samples import make_table_df, make_push_row
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_duckdb,
    get_sample_dir,
)

EXACT_STATEMENTS = load_statements(EXACT_FOLDER)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else get_sample_dir("sf0.1")


@pytest.fixture
def push(spark):
    return Dataset(spark, get_sample_dir("sf0.001")).push()


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_pushes_by_hour_sorts_by_hour_or_count(push):
    by_hour = workload.pushes_by_hour(push).collect()
    assert by_hour == sorted(by_hour)
    by_count = workload.pushes_by_hour(push, "count").collect()
    assert by_count == sorted(by_hour, key=lambda row: row.cnt)


def test_top_repos_breaks_ties_by_name_in_utf8_byte_order(spark):
    names = ["😀", "～", "é", "b", "a", "Z"]
    push_df = make_table_df(
        spark, "push", [make_push_row(1, repo_name=name) for name in names]
    )
    assert [row.repo_name for row in workload.top_repos(push_df).collect()] == names[
        :0:-1
    ]


def test_run_sql_exposes_push_schema_and_rejects_unknown_columns(push):
    with_month_df = push.withColumn("month", F.lit(1))
    assert (
        workload.run_sql(with_month_df, "SELECT * FROM push").schema
        == PUSH.table_schema
    )
    with pytest.raises(AnalysisException, match="no_such_column"):
        workload.run_sql(push, "SELECT no_such_column FROM push")


def test_preview_returns_requested_number_of_source_rows(push):
    preview_rows = collect_rows(workload.preview(push, 3))
    assert len(preview_rows) == 3 and set(preview_rows) <= set(
        collect_rows(with_hex_hashes(push))
    )


def test_workload_pushes_down_filters_prunes_columns_and_avoids_global_sort(
    spark, push
):
    assert "EqualTo(actor_login,ann)" in get_physical_plan(
        workload.count_by_actor(push, "ann")
    )
    assert "StringStartsWith(repo_name,ann)" in get_physical_plan(
        workload.count_by_owner(push, "ann")
    )
    plan = get_physical_plan(workload.top_before_hashes(push))
    assert "ReadSchema: struct<before:binary>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    monthly_plan = get_physical_plan(
        insights.top_repos_by_month(spark, get_sample_dir("sf0.001"))
    )
    assert "row_number(), 5, Partial" in monthly_plan


def test_communities_match_reference_connected_components(spark, many_tasks, data_dir):
    _, pairs = run_duckdb("SELECT DISTINCT repo_id, actor_id FROM push", data_dir)
    root_by_node = find_connected_components(
        ((0, repo), (1, actor)) for repo, actor in pairs
    )
    community_by_repo = {
        node[1]: root[1] for node, root in root_by_node.items() if node[0] == 0
    }
    sizes = dict.fromkeys(community_by_repo.values(), 0)
    for root in community_by_repo.values():
        sizes[root] += 1
    expected = [(repo, root, sizes[root]) for repo, root in community_by_repo.items()]
    assert_same_rows(insights.repo_communities(spark, data_dir), expected)


def test_active_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb(EXACT_STATEMENTS["active_counts"], data_dir)
    estimated = sorted(insights.approx_active_counts(spark, data_dir).collect())
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert is_close(actual.actors, expected[2]) and is_close(
            actual.repos, expected[3]
        )


def test_summaries_from_separate_loads_are_mergeable(push):
    monthly_df = sketches.monthly_summaries(push)
    single_load, double_load = (
        sketches.active_counts(summaries_df).filter("period = 'all'").first()
        for summaries_df in (monthly_df, monthly_df.union(monthly_df))
    )
    assert (double_load.pushes, double_load.actors) == (
        2 * single_load.pushes,
        single_load.actors,
    )


def test_rolling_actors_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb(EXACT_STATEMENTS["rolling_actors"], data_dir)
    estimated = sorted(insights.approx_rolling_actors(spark, data_dir).collect())
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2] and is_close(actual.actors_28d, expected[2])


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, sizes_by_month = run_duckdb(EXACT_STATEMENTS["sizes_by_month"], data_dir)
    estimated = sorted(insights.approx_size_quantiles(spark, data_dir).collect())
    for actual, (month, sizes) in zip(estimated, sizes_by_month, strict=True):
        assert (actual.month, actual.pushes) == (month, len(sizes))
        for name, quantile in sketches.SIZE_QUANTILES.items():
            assert actual[name] in sizes
            assert sum(size < actual[name] for size in sizes) <= (
                quantile + 0.002
            ) * len(sizes)
            assert sum(size <= actual[name] for size in sizes) >= (
                quantile - 0.002
            ) * len(sizes)


def test_size_quantiles_are_accurate_for_distinct_sizes_across_partitions(spark):
    range_df = spark.range(0, 500_000, numPartitions=40)
    push_df = range_df.select(
        F.timestamp_seconds(F.lit(0)), F.col("id") * 7919 % 500_000
    )
    actual = sketches.size_quantiles(push_df.toDF("created_at", "size")).first()
    for name, quantile in sketches.SIZE_QUANTILES.items():
        assert actual[name] / 500_000 == pytest.approx(quantile, abs=0.002)
