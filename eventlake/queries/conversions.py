"""Queries that convert the archives and report on the stored output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.analytics import audits
from eventlake.analytics.workload import run_workload, top_repos
from eventlake.operators.frames import with_hex_hashes
from eventlake.plans import convert, publish, route
from eventlake.plans.load import create_table, rebuild_table
from eventlake.queries.measures import row_count
from eventlake.queries.workload import WORKLOAD
from eventlake.schemas import PUSH
from eventlake.session import scratch_path
from eventlake.sources import archives, remote
from eventlake.sources.calendar import ALL_TIME, Period
from eventlake.sources.dataset import Dataset
from eventlake.sources.line_files import LineTable
from eventlake.storage.flat_output import FlatOutput
from eventlake.storage.indexes import read_indexes
from eventlake.streaming.ingest import stream_backfill
from eventlake.streaming.sources import stream_push_files


def scan_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which September archives exist for 2015 to 2018, with their line counts."""
    source = Dataset(spark, data_dir).archives(with_listing=True)
    return archives.scan_calendar(spark, source, Period(2015, 2018, month=9))


def convert_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert 2018-09-19 and return the kind, envelope and field count of every output row."""
    source = Dataset(spark, data_dir).archives()
    output = convert.convert_day(
        spark, "2018-09-19", source, scratch_path(spark, "day")
    )
    return output.envelopes().drop(*convert.DAY_KEYS)


def convert_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert 2018-09 and count the output rows and distinct repositories per day and kind."""
    source = Dataset(spark, data_dir).archives()
    output = convert.convert_month(
        spark, "2018-09", source, scratch_path(spark, "month")
    )
    return (
        output.envelopes()
        .groupBy(F.col("day").cast("date").alias("day"), "kind")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("repo_id").alias("repo_count"),
        )
    )


def convert_each_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archive separately, reconvert one, and return counts per output and kind."""
    source = Dataset(spark, data_dir).archives()
    out = scratch_path(spark, "files")
    convert.convert_each_file(spark, source, out)
    is_noon = F.col("file_name").rlike(r"\A2018-09-19-12(\.json)?(\.gz)?\z")
    (output,) = convert.convert_each_file(
        spark, source.narrow(lambda df: df.filter(is_noon)), out
    )
    by_output = output.envelopes().groupBy("output_name", "kind")
    return by_output.agg(row_count(), F.count_distinct("repo_id").alias("repo_count"))


def convert_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``rough_lines``, reconvert one day, stream the files and return the indexed rows."""
    source = LineTable("file_name", Dataset(spark, data_dir).table("rough_lines"))
    out = scratch_path(spark, "days")
    root = scratch_path(spark, "indexes")
    convert.convert_period(spark, ALL_TIME, source, out, kinds=[PUSH])
    convert.convert_day(spark, "2015-08-31", source, out, kinds=[PUSH])
    stream_backfill(stream_push_files(spark, out), root).awaitTermination()
    return with_hex_hashes(
        read_indexes(spark, root).select("index_name", *PUSH.columns)
    )


def publish_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete days of 2015 to 2018 and return each day's status and row count."""
    source = Dataset(spark, data_dir).archives(with_listing=True)
    out = scratch_path(spark, "days")
    report = publish.publish_complete_days(spark, source, out, Period(2015, 2018))
    return _with_daily_row_counts(
        report.drop("run", "pushes_written"), out, "pushes_written"
    )


def republish_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 2018-09 as of 2018-10-01, backfill late days and count pushes per published day."""
    source = Dataset(spark, data_dir).archives(with_listing=True)
    out = scratch_path(spark, "days")
    september = Period.of(2018, 9)
    publish.publish_complete_days(
        spark, source, out, september, arrived_before="2018-10-01"
    )
    publish.publish_complete_days(spark, source, out, september, resume=True)
    return _with_daily_row_counts(
        publish.published_days(FlatOutput(spark, out)), out, "pushes"
    )


def convert_remote_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest recorded response for each URL and return each outcome."""
    responses = remote.get_latest_responses(
        Dataset(spark, data_dir).table("archive_replies")
    )
    return convert.convert_responses(responses, scratch_path(spark, "remote"))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all archives into tables and count the stored rows per destination and event month."""
    source = Dataset(spark, data_dir).archives()
    routed = route.route_events(spark, source, scratch_path(spark, "routed"))
    by_destination = routed.groupBy(F.col("kind").alias("destination"), "month")
    return by_destination.agg(F.count("*").alias("row_count"))


def archives_to_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' pushes into a new table and find its five most-pushed repositories."""
    table = create_table(spark, scratch_path(spark, "push"))
    route.load_archives(table, Dataset(spark, data_dir).archives())
    return top_repos(table.read())


def convert_and_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert 2018-09 to gzip CSV, rebuild a table from those files, and run the workload on it."""
    source = Dataset(spark, data_dir).archives()
    out = scratch_path(spark, "month")
    convert.convert_month(spark, "2018-09", source, out, kinds=[PUSH])
    table = rebuild_table(
        spark, out, "clustered", "", scratch_path(spark, "push"), lenient=True
    )
    return run_workload(table, replace(WORKLOAD, start="2018-09-10", end="2018-09-17"))


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines and missing-timestamp, misfiled or duplicate events per archive day."""
    return audits.audit_archives(Dataset(spark, data_dir).archive_lines())


def _with_daily_row_counts(days: DataFrame, out: str, name: str) -> DataFrame:
    records = FlatOutput(days.sparkSession, out).records()
    counts = records.groupBy(F.col("day").cast("date").alias("day")).agg(
        F.count("*").alias(name)
    )
    return days.join(counts, "day", "left").fillna(0, name)
