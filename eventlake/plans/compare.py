"""Write the same push events in several storage layouts to compare them for a workload."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.analytics.workload import Workload, run_workload
from eventlake.operators.frames import union_all
from eventlake.plans.upkeep import file_counts
from eventlake.schemas import PUSH
from eventlake.session import settings
from eventlake.storage.store import WRITE_SETTINGS
from eventlake.storage.table import Table

COMPARED_LAYOUTS = ("plain", "monthly", "clustered", "range_skipping", "time_chunks")


def write_layouts(
    pushes: DataFrame, root: str, layouts: Sequence[str] = COMPARED_LAYOUTS
) -> dict[str, Table]:
    """Write a table to ``<root>/<layout>`` for each layout. The writes run concurrently."""
    spark = pushes.sparkSession
    df = pushes.select(*PUSH.columns)

    def write(name: str) -> Table:
        return Table.from_rows(df, f"{root}/{name}", name)

    # Settings are session-wide, so they must stay in effect until all writes finish.
    with settings(spark, WRITE_SETTINGS), ThreadPoolExecutor(len(layouts)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write), name)
            for name in layouts
        ]
        return {name: future.result() for name, future in zip(layouts, futures)}


def compare_query_results(tables: Mapping[str, Table], workload: Workload) -> DataFrame:
    """Run the workload against each table and return the results, tagged by ``layout``."""
    return union_all(
        run_workload(table, workload).select(F.lit(name).alias("layout"), "*")
        for name, table in tables.items()
    )


def compare_storage_usage(tables: Mapping[str, Table]) -> DataFrame:
    """Return the number of ``partitions``, ``files`` and ``bytes`` on disk for each ``layout``."""
    return union_all(
        file_counts(table).agg(
            F.lit(name).alias("layout"),
            F.count("*").alias("partitions"),
            F.coalesce(F.sum("files"), F.lit(0)).alias("files"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        )
        for name, table in tables.items()
    )
