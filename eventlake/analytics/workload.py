"""The seven standard queries on the push table, plus ad hoc SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import OWNER_MODES, repo_owner
from eventlake.functions.times import hour_of_day, instant
from eventlake.operators.frames import union_all, with_hex_hashes
from eventlake.schemas import PUSH
from eventlake.storage.layouts import MONTH_KEYS, Layout
from eventlake.storage.table import Table

TimestampLike = datetime | str


@dataclass(frozen=True)
class Workload:
    """Parameters for the seven standard queries. The time range is ``[start, end)``."""

    login: str
    owner: str
    start: TimestampLike = "2015-06-01"
    end: TimestampLike = "2015-10-01"
    k: int = 5


def count_pushes(push: DataFrame) -> DataFrame:
    """Return the total push count as a single row with column ``cnt``."""
    return push.agg(F.count("*").alias("cnt"))


def count_by_actor(push: DataFrame, login: str) -> DataFrame:
    """Return the push count for an exact ``login`` match as a single row with column ``cnt``."""
    return count_pushes(push.filter(F.col("actor_login") == login))


def count_by_owner(
    push: DataFrame, owner: str, modes: Sequence[str] = OWNER_MODES
) -> DataFrame:
    """Count pushes to an owner's repositories, with one row per ``repo_owner`` mode."""
    repo_name = F.col("repo_name")
    counts = F.array(
        *[F.count_if(repo_owner(repo_name, mode) == owner) for mode in modes]
    )
    counts_by_mode = F.map_from_arrays(F.lit(list(modes)), counts).alias("by_mode")
    # The owner is always a prefix of the name, and a prefix filter lets Parquet skip row groups.
    candidates = push.filter(repo_name.startswith(owner))
    return candidates.agg(counts_by_mode).select(
        F.explode("by_mode").alias("mode", "cnt")
    )


def pushes_by_hour(push: DataFrame, order: str = "hour") -> DataFrame:
    """Count pushes per non-empty hour of day, in ascending ``hour`` or ``count`` order."""
    sort_keys = {"hour": ["hour"], "count": ["cnt", "hour"]}
    if order not in sort_keys:
        raise ValueError(f"unknown order {order!r}; choose from {', '.join(sort_keys)}")
    return _count_by_hour(push).orderBy(*sort_keys[order])


def top_repos(push: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` repository names by push count, breaking ties by ascending name."""
    return _top_k_by_count(push, "repo_name", k)


def top_repos_between(
    push: DataFrame | Table, start: TimestampLike, end: TimestampLike, k: int = 5
) -> DataFrame:
    """Return ``top_repos`` for ``[start, end)``, pruning time partitions outside the range."""
    df, layout = _resolve_df_and_layout(push)
    return top_repos(df.filter(layout.time_range(instant(start), instant(end))), k)


def top_before_hashes(push: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent ``before`` hashes, hex-encoded only after the shuffle."""
    return with_hex_hashes(_top_k_by_count(push, "before", k))


def run_workload(push: DataFrame | Table, workload: Workload) -> DataFrame:
    """Return the results of all seven queries as rows of ``query_name``, ``label`` and ``cnt``.

    Each query uses its own column-pruned scan, so it benefits from the table layout independently.
    """
    df, layout = _resolve_df_and_layout(push)
    pushes_in_range = df.filter(
        layout.time_range(instant(workload.start), instant(workload.end))
    )
    results = {
        "count": (count_pushes(df), F.lit("")),
        "filter": (count_by_actor(df, workload.login), F.lit("")),
        "regexp": (count_by_owner(df, workload.owner, ["last"]), F.lit("")),
        "stat-small": (_count_by_hour(df), F.col("hour").cast("string")),
        "stat": (top_repos(df, workload.k), F.col("repo_name")),
        "stat-time-limit": (top_repos(pushes_in_range, workload.k), F.col("repo_name")),
        "stat-large": (top_before_hashes(df, workload.k), F.col("before")),
    }
    return union_all(
        result.select(F.lit(name).alias("query_name"), label.alias("label"), "cnt")
        for name, (result, label) in results.items()
    )


def look_up(
    push: DataFrame | Table,
    period: tuple[TimestampLike, TimestampLike] | None = None,
    repo_name: str | None = None,
    actor_login: str | None = None,
) -> DataFrame:
    """Return pushes matching all given filters. Every filter is pushed down to the Parquet scan."""
    df, layout = _resolve_df_and_layout(push)
    conditions: list[Column] = []
    if period is not None:
        conditions.append(layout.time_range(*map(instant, period)))
    if repo_name is not None:
        conditions.append(F.col("repo_name") == repo_name)
    if actor_login is not None:
        conditions.append(F.col("actor_login") == actor_login)
    for condition in conditions:
        df = df.filter(condition)
    return df


def run_sql(push: DataFrame, statement: str, **extra_views: DataFrame) -> DataFrame:
    """Run a Spark SQL statement with ``push`` and any ``extra_views`` registered as temp views.

    The ``push`` view exposes the ten typed columns. Spark errors from an invalid statement
    propagate unchanged. Time functions use the session time zone.
    """
    for name, df in {"push": push.select(*PUSH.columns), **extra_views}.items():
        df.createOrReplaceTempView(name)
    return push.sparkSession.sql(statement)


def preview(push: DataFrame, limit: int = 1) -> DataFrame:
    """Return up to ``limit`` arbitrary rows with hex hashes, opening only the files needed."""
    return with_hex_hashes(push.select(*PUSH.columns)).limit(limit)


def _resolve_df_and_layout(push: DataFrame | Table) -> tuple[DataFrame, Layout]:
    if isinstance(push, Table):
        return push.read(), push.layout
    # A plain DataFrame may still include the month partition column of its source files.
    partition_col = next((name for name in MONTH_KEYS if name in push.columns), None)
    return push, Layout("as found", partition_col)


def _count_by_hour(push: DataFrame) -> DataFrame:
    return push.groupBy(hour_of_day("created_at").alias("hour")).agg(
        F.count("*").alias("cnt")
    )


def _top_k_by_count(push: DataFrame, column: str, k: int) -> DataFrame:
    counts = push.groupBy(column).agg(F.count("*").alias("cnt"))
    return counts.orderBy(F.desc("cnt"), column).limit(k)
