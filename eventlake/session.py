"""Spark session setup, temporary config overrides and storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventlake.storage.files import ManagedFolder, escape_glob, make_temporary_folder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Imports and streaming jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let the cost-based optimizer use the row counts and column statistics of analyzed tables.
    "spark.sql.cbo.enabled": "true",
}

# Adaptive query execution coalesces small shuffle partitions but cannot split those of an
# aggregation, so start with a high partition count on a cluster.
CLUSTER_SHUFFLE_PARTITIONS = 8192
# Maximum number of cores to expect from dynamic allocation.
ELASTIC_CORES = 2048


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, none of which affect job results."""
    builder = SparkSession.builder.appName("eventlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        min_partitions = 1 if _is_local(spark) else CLUSTER_SHUFFLE_PARTITIONS
        spark.conf.set(
            "spark.sql.shuffle.partitions", max(min_partitions, get_parallelism(spark))
        )
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of task slots, allowing for scale-up under dynamic allocation."""
    current = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") != "true":
        return current
    return max(
        current, min(int(spark.conf.get("spark.sql.shuffle.partitions")), ELASTIC_CORES)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if previous_values[key] != values[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder that the session names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/eventlake/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and read them back.

    This truncates the lineage and gives Spark accurate size statistics. The files survive executor
    loss and are kept until the application ends.
    """
    spark = rows.sparkSession
    path = f"{make_temporary_folder(spark, scratch_path(spark, label))}/rows"
    rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet, like ``materialize``, but delete the files on exit."""
    spark = rows.sparkSession
    staging_dir = ManagedFolder(spark, f"{scratch_path(spark, label)}-")
    try:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(escape_glob(staging_dir.path))
    finally:
        staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a bounded micro-batch for reuse across sinks. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
