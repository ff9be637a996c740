"""Queries that load the flat files into each storage layout and report what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.analytics.workload import look_up
from eventlake.functions.text import base_name
from eventlake.functions.times import partition_name, utc_day
from eventlake.operators.frames import union_all, with_hex_hashes
from eventlake.operators.records import parse_records, split_records
from eventlake.plans import load
from eventlake.plans.upkeep import compact_table
from eventlake.queries.measures import row_count, time_span
from eventlake.queries.workload import WORKLOAD
from eventlake.schemas import PUSH
from eventlake.session import scratch_path
from eventlake.sources import flat_files
from eventlake.sources.calendar import Period
from eventlake.sources.dataset import Dataset
from eventlake.storage import layouts
from eventlake.storage.table import Table

FOUR_YEARS = ["2015-01", "2018-12"]
LOOKUP_REPO = "zuvreliq/drakoth"


def scan_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 2018 flat files and whether a push import would load or skip each one."""
    return flat_files.scan_dataset(
        spark, Dataset(spark, data_dir).flat_files(), "2018-"
    )


def validate_push_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the push file lines that would fail a load, with their rejection reasons."""
    lines = flat_files.read_lines_by_kind(Dataset(spark, data_dir).flat_files())
    _, rejected_df = split_records(parse_records(lines))
    return rejected_df


def load_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all push files, re-import the 2018 files, and return all stored rows."""
    table = _load_table(spark, data_dir, layouts.PLAIN)
    load.import_files(table, Dataset(spark, data_dir).flat_files(), "2018-")
    return with_hex_hashes(table.read())


def load_columnar(spark: SparkSession, data_dir: str, codec: str = "zstd") -> DataFrame:
    """Load a compressed columnar table and return all rows."""
    layout = layouts.find_layout(layouts.COLUMNAR, codec=codec)
    return with_hex_hashes(_load_table(spark, data_dir, layout).read())


def load_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and summarize the 48 monthly partitions from 2015 to 2018, including empty ones."""
    table = _load_table(
        spark, data_dir, layouts.find_layout(layouts.MONTHLY, months=FOUR_YEARS)
    )
    # Sizes may use all 64 bits, so a partial sum could overflow even when the total fits.
    total_size = (
        F.sum(F.col("size").cast("decimal(19)")).cast("bigint").alias("total_size")
    )
    stats_df = (
        table.read()
        .groupBy("partition_name")
        .agg(row_count(), total_size, *time_span())
    )
    months = Period(2015, 2018, day=1).days(spark)
    declared_partitions = months.select(partition_name("day").alias("partition_name"))
    return declared_partitions.join(stats_df, "partition_name", "left").fillna(0)


def load_by_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by the month in each file name; return partition stats and misplaced row counts."""
    table = _load_table(
        spark, data_dir, layouts.find_layout(layouts.FILE_MONTH, months=FOUR_YEARS)
    )
    df = table.read().withColumnRenamed(table.layout.partition_by, "partition_name")
    misplaced_count = F.count_if(
        partition_name(utc_day("created_at")) != F.col("partition_name")
    )
    return df.groupBy("partition_name").agg(
        row_count(), misplaced_count.alias("misplaced_rows"), *time_span()
    )


def load_range_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a data-skipping table and run lookups by time, repository, actor and all three."""
    df = _load_table(spark, data_dir, layouts.RANGE_SKIPPING).read()
    lookups = {
        "time": {"period": (WORKLOAD.start, WORKLOAD.end)},
        "repo": {"repo_name": LOOKUP_REPO},
        "actor": {"actor_login": WORKLOAD.login},
    }
    lookups["all"] = {**lookups["time"], **lookups["repo"], **lookups["actor"]}
    return union_all(
        look_up(df, **conditions).agg(
            F.lit(name).alias("lookup"),
            F.count("*").alias("cnt"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        for name, conditions in lookups.items()
    )


def load_time_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table in seven-day chunks and return each chunk's row count and time range."""
    table = _load_table(spark, data_dir, layouts.TIME_CHUNKS)
    chunk_seconds = table.layout.chunk_seconds
    chunks = table.read().groupBy(
        F.timestamp_seconds(F.col("chunk") * chunk_seconds).alias("chunk_start"),
        F.timestamp_seconds((F.col("chunk") + 1) * chunk_seconds).alias("chunk_end"),
    )
    return chunks.agg(row_count(), *time_span())


def load_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact a table sorted within monthly partitions, and return all rows."""
    table = _load_table(spark, data_dir, layouts.CLUSTERED)
    compact_table(table)
    return with_hex_hashes(table.read().select("month_key", *PUSH.columns))


def load_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a sorted table, skipping malformed lines; return all rows with their month-end date."""
    table = _load_table(spark, data_dir, layouts.MONTH_END, lenient=True)
    compact_table(table)
    return with_hex_hashes(table.read())


def load_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the push and issue tables and return the main columns of their union."""
    root = scratch_path(spark, "events")
    load.load_event_tables(spark, Dataset(spark, data_dir).flat_files(), root)
    push_df, issue_df = (
        Table.open(spark, f"{root}/{name}").read().withColumn("table_name", F.lit(name))
        for name in load.EVENT_TABLES
    )
    common_columns = ["table_name", "id", "repo_id", "created_at"]
    issue_columns = ["action", "issue_id", "issue_title", "issue_updated_at", "labels"]
    events_df = push_df.unionByName(issue_df, allowMissingColumns=True)
    return with_hex_hashes(events_df.select(*common_columns, "head", *issue_columns))


def resume_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import files with pre-2017 names, resume with all files, and return push file statuses."""
    files = Dataset(spark, data_dir).flat_files()
    table = load.create_table(spark, scratch_path(spark, "push"), keep_file_path=True)
    pre_2017_files = files.narrow(lambda df: df.filter(base_name("file_path") < "2017"))
    load.import_files(table, pre_2017_files, resume=True)
    load.import_files(table, files, resume=True)

    file_reports = load.get_latest_file_reports(table).filter(
        F.col("status") != load.SKIPPED
    )
    row_counts = table.read().groupBy("file_path").count()
    return file_reports.join(row_counts, "file_path", "left").select(
        "file_path",
        "status",
        F.when(F.col("status") == load.LOADED, F.col("run")).alias("loaded_in_run"),
        "bad_lines",
        F.coalesce("count", F.lit(0)).alias("rows_in_table"),
    )


def _load_table(
    spark: SparkSession, data_dir: str, layout: layouts.Layout, **options
) -> Table:
    table = load.create_table(spark, scratch_path(spark, layout.name), layout)
    load.import_files(table, Dataset(spark, data_dir).flat_files(), **options)
    return table
