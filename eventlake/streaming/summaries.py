"""Summary tables updated incrementally from a stream of push lines.

None of these jobs uses a watermark. A watermark drops rows based on previously seen event times, so
one future-dated line would cause valid ones to be lost. Lateness is instead computed from each
line's own timestamps, so results do not depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.times import (
    hour_start,
    month_text,
    time_bucket,
    utc_day,
    utc_month,
)
from eventlake.operators.frames import top_per_group
from eventlake.operators.records import nullify_valid_lines, parse_records
from eventlake.session import cached
from eventlake.storage.layouts import PLAIN, Layout
from eventlake.storage.table import Table
from eventlake.streaming.sinks import quarantine_rejects, update_table

MAX_DELAY = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)

_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, pushes bigint, commits bigint, month string"
)
_RANKING_SCHEMA = "month string, place int, repo_name string, cnt bigint"
_REPO_HEADS_SCHEMA = (
    "repo_id bigint, pushed_at timestamp, id bigint, file_path string, line_id bigint, "
    "repo_name string, actor_login string, head binary, pushes bigint, month string"
)
_SESSIONS_SCHEMA = (
    "actor_id bigint, session_start timestamp, session_end timestamp, pushes bigint, "
    "commits bigint, end_day date"
)


def stream_hourly_counts(
    lines: DataFrame,
    path: str,
    every: str | None = None,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Maintain counts of ``pushes`` and new ``commits`` per event-time hour (``hour_start``).

    Invalid lines, and those received more than ``max_delay`` after their event, go to ``rejects``.
    """
    _create_table(lines, path, Layout("hourly_counts", "month"), _HOURLY_COUNTS_SCHEMA)

    def sum_by_hour(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("pushes", "commits")]
        hourly_df = df.groupBy("hour_start").agg(*sums)
        return hourly_df.withColumn("month", month_text(utc_day("hour_start")))

    def update_counts(table: Table, batch_df: DataFrame) -> None:
        with cached(batch_df):
            pushes_df = quarantine_rejects(table, batch_df).select(
                hour_start("created_at").alias("hour_start"),
                F.lit(1).alias("pushes"),
                F.col("distinct_size").alias("commits"),
            )
            months = table.partitions_of(sum_by_hour(pushes_df))
            table.replace(
                sum_by_hour(table.read(months).drop("month").unionByName(pushes_df)),
                months,
            )

    return update_table(
        _parse_on_time_records(lines, max_delay), path, update_counts, every
    )


def stream_top_repos(
    lines: DataFrame, path: str, every: str | None = None, k: int = 5
) -> StreamingQuery:
    """Maintain the top ``k`` repository names by push count for each event ``month``.

    Spark's state store holds the counts and emits those updated by each batch. Counts only
    increase, so the updates and the previous ranking are enough to compute the new one. Invalid
    lines pass through the aggregation as separate groups and go to ``rejects``.
    """
    _create_table(lines, path, PLAIN, _RANKING_SCHEMA)
    is_valid = F.col("reason").isNull()
    grouped = parse_records(lines).groupBy(
        F.when(is_valid, utc_month("created_at")).alias("month"),
        F.when(is_valid, F.col("repo_name")).alias("repo_name"),
        F.when(~is_valid, F.struct(*lines.columns, "reason")).alias("reject"),
    )

    def update_ranking(table: Table, batch_df: DataFrame) -> None:
        with cached(batch_df):
            valid_df = quarantine_rejects(table, batch_df.select("*", "reject.*"))
            updates_df = valid_df.select(month_text("month"), "repo_name", "count")
            candidates_df = (
                table.read().select("month", "repo_name", "cnt").union(updates_df)
            )
            latest_df = candidates_df.groupBy("month", "repo_name").agg(
                F.max("cnt").alias("cnt")
            )
            table.replace(
                top_per_group(latest_df, "month", [F.desc("cnt"), "repo_name"], k)
            )

    return update_table(
        grouped.count(), path, update_ranking, every, output_mode="update"
    )


def stream_repo_heads(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per repository, with its latest push and its number of ``pushes``.

    Pushes are ordered by event time, id, ``file_path`` (if present) and ``line_id``, so a late push
    never overwrites a newer one. Every batch is upserted. The table is partitioned by the month of
    the latest push, and only months that lose or gain a repository are rewritten. Invalid lines go
    to ``rejects``.
    """
    _create_table(lines, path, Layout("repo_heads", "month"), _REPO_HEADS_SCHEMA)
    if "file_path" not in lines.columns:
        lines = lines.withColumn("file_path", F.lit(None).cast("string"))

    def upsert_heads(table: Table, batch_df: DataFrame) -> None:
        with cached(batch_df):
            pushes_df = quarantine_rejects(table, batch_df).withColumnRenamed(
                "created_at", "pushed_at"
            )
            updates_df = _latest_heads(pushes_df.withColumn("pushes", F.lit(1)))
            repo_ids_df = pushes_df.select("repo_id").distinct()
            with cached(
                table.read().join(repo_ids_df, "repo_id", "left_semi")
            ) as existing_df:
                _replace_rows(
                    table,
                    existing_df,
                    _latest_heads(updates_df.unionByName(existing_df)),
                    ["repo_id"],
                )

    return update_table(
        nullify_valid_lines(parse_records(lines)), path, upsert_heads, every
    )


def read_repo_heads(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``stream_repo_heads``, without the tie-breaker columns."""
    heads_df = Table.open(spark, path).read()
    return heads_df.select(
        "repo_id", "repo_name", "actor_login", "head", "pushed_at", "pushes"
    )


def stream_actor_sessions(
    lines: DataFrame,
    path: str,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Maintain each actor's sessions, including open ones. Inactivity over ``gap`` ends a session.

    The table is partitioned by session end date. A batch rewrites only the partitions of sessions
    that it starts, extends or merges. Invalid lines and those over ``max_delay`` go to ``rejects``.
    """
    _create_table(lines, path, Layout("sessions", "end_day"), _SESSIONS_SCHEMA)
    gap_seconds = int(gap.total_seconds())

    def update_sessions(table: Table, batch_df: DataFrame) -> None:
        with cached(batch_df):
            pushes_df = quarantine_rejects(table, batch_df)
            lookback_start = F.timestamp_seconds(
                F.unix_seconds(F.min("created_at")) - gap_seconds
            )
            (first_day,) = pushes_df.agg(utc_day(lookback_start).cast("string")).first()
            if first_day is None:
                return
            days = {day for day in table.writes_per_partition() if day >= first_day}
            bursts_df = _aggregate_bursts(pushes_df, gap_seconds)
            with cached(
                _find_sessions_within_gap(table.read(days), bursts_df, gap_seconds)
            ) as existing_df:
                merged_df = _merge_sessions(
                    bursts_df.unionByName(existing_df.drop("end_day")), gap_seconds
                )
                _replace_rows(
                    table, existing_df, merged_df, ["actor_id", "session_start"]
                )

    return update_table(
        _parse_on_time_records(lines, max_delay), path, update_sessions, every
    )


def _create_table(lines: DataFrame, path: str, layout: Layout, schema: str) -> None:
    Table.create(lines.sparkSession, path, layout, StructType.fromDDL(schema))


def _parse_on_time_records(lines: DataFrame, max_delay: timedelta) -> DataFrame:
    delay_micros = F.unix_micros("received_at") - F.unix_micros("created_at")
    late_reason = F.when(
        delay_micros > max_delay // timedelta(microseconds=1), "too_late"
    )
    parsed_df = parse_records(lines).withColumn(
        "reason", F.coalesce("reason", late_reason)
    )
    return nullify_valid_lines(parsed_df)


def _replace_rows(
    table: Table, old_df: DataFrame, new_df: DataFrame, join_keys: list[str]
) -> None:
    """Replace the rows in ``old_df`` with ``new_df``, rewriting only the affected partitions."""
    column = table.layout.partition_by
    with cached(new_df):
        partitions = table.partitions_of(
            old_df.select(column).union(new_df.select(column))
        )
        unchanged_df = table.read(partitions).join(
            old_df.select(join_keys), join_keys, "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(new_df.select(*table.columns)), partitions
        )


def _latest_heads(heads_df: DataFrame) -> DataFrame:
    order_by = [
        "pushed_at",
        "id",
        "file_path",
        "line_id",
        "repo_name",
        "actor_login",
        "head",
    ]
    repos_df = heads_df.groupBy("repo_id").agg(
        F.max(F.struct(*order_by)).alias("latest"), F.sum("pushes").alias("pushes")
    )
    month = month_text(utc_day("latest.pushed_at")).alias("month")
    return repos_df.select("repo_id", "latest.*", "pushes", month)


def _find_sessions_within_gap(
    sessions_df: DataFrame, bursts_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions within ``gap_seconds`` of a burst by the same actor.

    Each actor has at most one session and one burst per gap interval.
    """
    ranges_df = bursts_df.select(
        F.col("actor_id").alias("actor"),
        (F.unix_seconds("session_start") - gap_seconds).alias("first"),
        (F.unix_seconds("session_end") + gap_seconds).alias("last"),
    )
    start = F.unix_seconds("session_start")
    end = F.unix_seconds("session_end")
    overlaps = (start <= F.col("last")) & (end >= F.col("first"))
    return sessions_df.join(
        ranges_df, (F.col("actor_id") == F.col("actor")) & overlaps, "left_semi"
    )


def _aggregate_bursts(pushes_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate pushes to one row per actor and ``gap_seconds`` bucket, limiting bot skew."""
    buckets = pushes_df.groupBy(
        "actor_id", time_bucket("created_at", gap_seconds).alias("slot")
    )
    return buckets.agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("pushes"),
        F.sum("distinct_size").alias("commits"),
    ).drop("slot")


def _merge_sessions(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each actor's intervals that overlap or are at most ``gap_seconds`` apart."""
    actor_window = Window.partitionBy("actor_id").orderBy(
        "session_start", "session_end"
    )
    preceding_window = actor_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_seconds = F.unix_seconds("session_start") - F.unix_seconds(
        F.max("session_end").over(preceding_window)
    )
    flagged_df = intervals_df.withColumn("opens", idle_seconds > gap_seconds)
    numbered_df = flagged_df.withColumn(
        "session", F.count_if("opens").over(actor_window)
    )
    sessions_df = numbered_df.groupBy("actor_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("pushes").alias("pushes"),
        F.sum("commits").alias("commits"),
    )
    return sessions_df.withColumn("end_day", utc_day("session_end"))
