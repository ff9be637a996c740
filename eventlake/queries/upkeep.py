"""Maintenance queries for a loaded push table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import instant
from eventlake.operators.frames import union_all, with_hex_hashes
from eventlake.operators.joins import join_lookup
from eventlake.plans import repair, retention, upkeep
from eventlake.queries.measures import row_count, time_span
from eventlake.queries.workload import WORKLOAD
from eventlake.schemas import PUSH
from eventlake.session import scratch_path
from eventlake.sources.dataset import Dataset
from eventlake.storage.indexes import read_indexes, write_indexes
from eventlake.storage.layouts import MONTHLY
from eventlake.storage.table import Table


def analyze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pushes to a table, analyze it, and return the stored statistics."""
    table = Table.from_rows(
        Dataset(spark, data_dir).push(), scratch_path(spark, "push")
    )
    return upkeep.analyze_table(table)


def estimate_query_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import pre-2017 pushes, then the rest; return cardinality estimates after each import."""
    push_df = Dataset(spark, data_dir).push()
    table = Table.create(spark, scratch_path(spark, "push"))
    is_pre_2017, estimates = F.col("created_at") < instant("2017-01-01"), []
    for run_id, predicate in enumerate((is_pre_2017, ~is_pre_2017), 1):
        table.append(push_df.filter(predicate))
        stats_df = upkeep.analyze_table(table)
        metrics = {
            "rows": stats_df.filter("column_name = 'id'").select("row_count"),
            "repo_names": stats_df.filter("column_name = 'repo_name'").select(
                "distinct_count"
            ),
            "before_hashes": stats_df.filter("column_name = 'before'").select(
                "distinct_count"
            ),
            "rows_in_range": upkeep.estimate_rows_between(
                table, WORKLOAD.start, WORKLOAD.end
            ),
        }
        estimates += [
            df.select(F.lit(run_id), F.lit(name), "*") for name, df in metrics.items()
        ]
    return union_all(df.toDF("after_import", "measure", "estimate") for df in estimates)


def expire_old_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire months before 2016, then 2017; return daily totals from summary and detail tables."""
    table = Table.from_rows(
        Dataset(spark, data_dir).push(), scratch_path(spark, "push"), MONTHLY
    )
    summary_path = scratch_path(spark, "summary")
    for cutoff in ("2016-01-01", "2017-01-01"):
        summary = retention.expire_old_months(table, summary_path, cutoff, free=True)
    totals_by_source = {
        "summary": summary.read(),
        "detail": retention.daily_totals(table.read()),
    }
    return union_all(
        totals.select(
            "day", "repo_id", F.lit(source).alias("kept_as"), "pushes", "commits"
        )
        for source, totals in totals_by_source.items()
    )


def scan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one index per month and summarize those matching the all-time and 2016 globs."""
    root = scratch_path(spark, "indexes")
    write_indexes(Dataset(spark, data_dir).push(), root)
    return union_all(
        read_indexes(spark, root, pattern)
        .groupBy(F.lit(pattern).alias("pattern"), "index_name")
        .agg(row_count(), *time_span())
        for pattern in ("push*", "push_2016.*")
    )


def merge_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the push files into a monthly push table and return each row with its outcome."""
    dataset = Dataset(spark, data_dir)
    table = Table.from_rows(dataset.push(), scratch_path(spark, "push"), MONTHLY)
    outcomes = repair.merge_pushes(table, dataset.flat_files(), latest_by=["line_id"])
    merged_df = join_lookup(
        table.read().select(*PUSH.columns), outcomes, ["id"], "left"
    )
    return with_hex_hashes(merged_df.fillna("kept", "outcome"))


def dedup_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy deduplicated by event id and return each row with its source row count."""
    push_df = Dataset(spark, data_dir).push()
    return with_hex_hashes(repair.dedup_pushes(push_df, scratch_path(spark, "push")))


def reconcile_files_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pushes per day found only in the flat files, only in the table, and in both."""
    dataset = Dataset(spark, data_dir)
    return repair.reconcile(dataset.push(), dataset.flat_files())
