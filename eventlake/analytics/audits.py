"""Data quality audits of the raw input, used to choose a load strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import DAY_SECONDS, HOUR_SECONDS, utc_day
from eventlake.operators.events import event_time, parse_events
from eventlake.operators.records import parse_records
from eventlake.sources.calendar import archive_day

# Inclusive upper bound of each delay bucket, in seconds.
DELAY_BUCKETS = {
    "within_minute": 60,
    "within_hour": HOUR_SECONDS,
    "within_day": DAY_SECONDS,
}


def audit_archives(lines: DataFrame) -> DataFrame:
    """Compute data quality metrics for each ``day`` of hourly archives.

    Reports the total ``line_count``, ``invalid_lines``, and counts of valid events that have no
    timestamp (``untimed``), occurred on a different day (``other_day``), or duplicate an id from
    that day's archives or earlier ones (``repeats``). Partitioning by file name would misplace
    ``other_day`` events, and a plain append would load ``repeats`` as duplicates.
    """
    dated_lines = lines.withColumn("day", archive_day(F.col("file_name"))).dropna(
        subset="day"
    )
    is_valid = F.col("reason").isNull()
    events = parse_events(dated_lines).select(
        "day",
        is_valid.alias("valid"),
        F.when(is_valid, F.col("event.id").cast("string")).alias("id"),
        F.when(is_valid, utc_day(event_time())).alias("event_day"),
    )
    counts = events.groupBy("id", "day").agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
        F.count_if(F.col("valid") & F.col("event_day").isNull()).alias("untimed"),
        F.count_if(F.col("event_day") != F.col("day")).alias("other_day"),
    )
    # After aggregation, each id has at most one row per day, so duplicates cannot skew the window.
    is_first_day = F.col("day") == F.min("day").over(Window.partitionBy("id"))
    duplicate_count = F.when(
        F.col("id").isNotNull(), F.col("line_count") - is_first_day.cast("int")
    )
    counts = counts.withColumn("repeats", duplicate_count.otherwise(0))
    return counts.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in counts.columns[2:]]
    )


def audit_feed_delays(lines: DataFrame) -> DataFrame:
    """Count feed lines per arrival ``day``, bucketed by the delay from event time to arrival.

    Each line is counted once: under ``bad_lines``, ``early``, the first matching bucket in
    ``DELAY_BUCKETS``, or ``later``. Use this to assess the impact of a stream's ``max_delay``.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("created_at")
    bucket = F.when(F.col("reason").isNotNull(), "bad_lines").when(
        delay_micros < 0, "early"
    )
    for name, max_seconds in DELAY_BUCKETS.items():
        bucket = bucket.when(delay_micros <= max_seconds * 1_000_000, name)
    bucketed = parse_records(lines).select(
        utc_day("received_at").alias("day"), bucket.otherwise("later").alias("verdict")
    )
    names = ("bad_lines", "early", *DELAY_BUCKETS, "later")
    return bucketed.groupBy("day").agg(
        *[F.count_if(F.col("verdict") == n).alias(n) for n in names]
    )
