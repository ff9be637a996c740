"""Standard workload queries on the loaded push table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import workload
from eventlake.plans import compare
from eventlake.session import scratch_path, settings
from eventlake.sources.dataset import Dataset

WORKLOAD = workload.Workload(login="zuvreliq", owner="zuvreliq")

YEARLY_TOTALS = """
SELECT year(created_at) AS year,
       count(*) AS pushes,
       count(DISTINCT repo_id) AS repos,
       count(DISTINCT actor_id) AS actors,
       sum(distinct_size) AS commits
FROM push
GROUP BY 1
"""


def count_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pushes."""
    return workload.count_pushes(Dataset(spark, data_dir).push())


def count_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pushes for one actor login."""
    return workload.count_by_actor(Dataset(spark, data_dir).push(), WORKLOAD.login)


def count_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pushes to one owner's repositories, using both definitions of "owner"."""
    return workload.count_by_owner(Dataset(spark, data_dir).push(), WORKLOAD.owner)


def pushes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes by hour of day."""
    return workload.pushes_by_hour(Dataset(spark, data_dir).push())


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five repositories by push count."""
    return workload.top_repos(Dataset(spark, data_dir).push())


def top_repos_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five repositories by push count from June to September 2015."""
    return workload.top_repos_between(
        Dataset(spark, data_dir).push(), WORKLOAD.start, WORKLOAD.end
    )


def top_before_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent ``before`` commit hashes."""
    return workload.top_before_hashes(Dataset(spark, data_dir).push())


def query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven workload queries and return the combined results."""
    return workload.run_workload(Dataset(spark, data_dir).push(), WORKLOAD)


def compare_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven workload queries against each of five storage layouts."""
    push_df = Dataset(spark, data_dir).push()
    tables = compare.write_layouts(push_df, scratch_path(spark, "layouts"))
    return compare.compare_query_results(tables, WORKLOAD)


def layout_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disk usage of the push table in each of six storage layouts."""
    push_df = Dataset(spark, data_dir).push()
    layouts = (*compare.COMPARED_LAYOUTS, "columnar")
    tables = compare.write_layouts(push_df, scratch_path(spark, "layouts"), layouts)
    return compare.compare_storage_usage(tables)


def run_sql(
    spark: SparkSession, data_dir: str, statement: str = YEARLY_TOTALS
) -> DataFrame:
    """Run a SQL statement against ``push``. The default returns totals per UTC year."""
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        return workload.run_sql(Dataset(spark, data_dir).push(), statement)


def preview(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """Return up to ``limit`` arbitrary pushes."""
    return workload.preview(Dataset(spark, data_dir).push(), limit)
