"""Shared test assertions and helpers."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.dataset import TABLE_SCHEMAS
from eventlake.storage.table import ROWS, Table

# Simulate a cluster: spread even small inputs over many tasks and force shuffle joins.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_sample_dir(scale_factor: str) -> str:
    """The folder of the sample tables of one scale, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def run_duckdb(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement on a dataset's tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        rows = [_normalize_value(row) for row in result.fetchall()]
        return [column[0] for column in result.description], rows


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_normalize_value(row) for row in zip(*columns)]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> int:
    """Assert that the rows are equal as multisets and return the row count."""
    actual_counts, expected_counts = (
        Counter(
            collect_rows(data)
            if isinstance(data, DataFrame)
            else map(_normalize_value, data)
        )
        for data in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).items())[:3]
    missing = list((expected_counts - actual_counts).items())[:3]
    assert not extra and not missing, f"unexpected: {extra}\nmissing: {missing}"
    return actual_counts.total()


def assert_same_as_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names and rows match the DuckDB result and return the row count."""
    columns, rows = run_duckdb(statement, data_dir)
    assert df.columns == columns
    return assert_same_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_peak_task_memory(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Run ``job`` and return its peak per-task execution memory from an event log in ``log_dir``."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_bytes().splitlines())
    return max(
        e["Task Metrics"]["Peak Execution Memory"]
        for e in events
        if "Task Metrics" in e
    )


def data_files(table: Table) -> list[Path]:
    """List the Parquet files that hold a table's current rows."""
    directories = [
        Path(table.path, ROWS, directory) for directory in table.folders(ROWS)
    ]
    return sorted(
        file for directory in directories for file in directory.glob("*.parquet")
    )


def utc(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value
