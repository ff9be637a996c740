"""Convert archives by day, publishing only the days that are complete and valid."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import instant
from eventlake.operators.flatten import REJECTED
from eventlake.plans.convert import DAY_KEYS, daily_records
from eventlake.schemas import PUSH, Kind
from eventlake.sources.archives import ArchiveSource, open_archives
from eventlake.sources.calendar import ARCHIVES_PER_DAY, Period, archive_day
from eventlake.sources.line_files import LineFiles
from eventlake.storage.flat_output import FlatOutput

DAYS = "days"
PUBLISHED = "published"


def publish_complete_days(
    spark: SparkSession,
    source: ArchiveSource,
    out: str,
    period: Period | None = None,
    *,
    resume: bool = False,
    arrived_before: datetime | str | None = None,
    kinds: Sequence[Kind] = (PUSH,),
    gzip: bool = True,
) -> DataFrame:
    """Publish each day whose 24 archives all exist and contain only valid events.

    Publishing overwrites the day's previous output; a day that fails these checks changes no CSV
    file and affects no other day. ``period`` defaults to everything since 2015. With ``resume``,
    published days are not reread. ``arrived_before`` excludes files modified at or after that time.

    Stores and returns one row per ``day`` with ``archives_found``, ``invalid_lines``,
    ``pushes_written``, the ``run`` number and a ``status``: ``missing_archive``,
    ``invalid_line`` or ``published``.
    """
    period = period or Period.of()
    output = FlatOutput(spark, out)
    arrived = (
        None
        if arrived_before is None
        else F.col("modified_at") < instant(arrived_before)
    )
    archives, days = open_archives(spark, source, period).listed(arrived), period.days(
        spark
    )
    if resume and output.has(DAYS):
        # Small enough to broadcast: at most one row per calendar day.
        published = F.broadcast(
            published_days(output).select(F.col("day").alias("done"))
        )
        is_published = archive_day(F.col("file_name")) == F.col("done")
        archives = archives.narrow(
            lambda df: df.join(published, is_published, "left_anti")
        )
        days = days.join(published, F.col("day") == F.col("done"), "left_anti")

    def publish(files: LineFiles) -> DataFrame:
        with output.draft(daily_records(files.lines(), kinds), DAY_KEYS, gzip) as draft:
            run_id = output.notes["runs"] = output.notes.get("runs", 0) + 1
            records = draft.records(REJECTED).union(draft.records(PUSH.name))
            day_statuses = _compute_day_statuses(days, files.files(), records)
            output.add(DAYS, day_statuses.withColumn("run", F.lit(run_id)), ["run"])
            report = output.section(
                DAYS, lambda partition: partition["run"] == str(run_id)
            )

            # Safe to collect: the report has one row per calendar day.
            status_by_day = dict(
                report.select(F.col("day").cast("string"), "status").collect()
            )
            output.replace_rejects(
                draft, lambda partition: partition["day"] in status_by_day
            )
            output.publish(
                draft,
                lambda partition: status_by_day.get(partition["day"]) == PUBLISHED,
            )
        return report

    return archives.read(publish)


def published_days(output: FlatOutput) -> DataFrame:
    """Return each published ``day``, even if empty, and the ``first_run`` that published it."""
    published = output.section(DAYS).filter(F.col("status") == PUBLISHED)
    return published.groupBy("day").agg(F.min("run").alias("first_run"))


def _compute_day_statuses(
    days: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    archive_counts = files.groupBy(archive_day(F.col("file_name")).alias("day")).agg(
        F.size(F.collect_set("file_name")).alias("archives_found")
    )
    line_counts = records.groupBy("day").agg(
        F.count_if(F.col("kind") == REJECTED).alias("invalid_lines"),
        F.count_if(F.col("kind") == PUSH.name).alias("pushes"),
    )
    line_counts = line_counts.withColumn("day", F.col("day").cast("date"))
    status = (
        F.when(F.col("archives_found") < ARCHIVES_PER_DAY, "missing_archive")
        .when(F.col("invalid_lines") > 0, "invalid_line")
        .otherwise(PUBLISHED)
    )
    counts = (
        days.join(archive_counts, "day", "left")
        .join(line_counts, "day", "left")
        .fillna(0)
    )
    return counts.select(
        "day",
        "archives_found",
        "invalid_lines",
        status.alias("status"),
        F.when(status == PUBLISHED, F.col("pushes"))
        .otherwise(0)
        .alias("pushes_written"),
    )
