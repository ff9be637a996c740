"""Load JSON archives directly into Parquet tables, with no intermediate CSV step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventlake.functions.times import month_text, utc_day
from eventlake.operators.events import REJECT_COLUMNS
from eventlake.operators.flatten import REJECTED, route
from eventlake.operators.records import typed_events
from eventlake.plans.load import conform_to_table
from eventlake.schemas import DEFAULT_KINDS, KINDS, Kind
from eventlake.session import staged
from eventlake.sources.archives import ArchiveSource, open_archives
from eventlake.sources.calendar import Period
from eventlake.sources.line_files import LineFiles
from eventlake.storage.store import SPARSE_WRITE_SETTINGS, Store
from eventlake.storage.table import Table

EVENTS = "events"
ROUTED_PARTITIONS = ("kind", "month")
ROUTED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("event_time", TimestampType()),
        *{
            field.name: field for kind in KINDS.values() for field in kind.flat_schema
        }.values(),
        *(
            StructField(name, StringType())
            for name in ("file_name", "reason", "line", *ROUTED_PARTITIONS)
        ),
    ]
)


def route_events(
    spark: SparkSession,
    source: ArchiveSource,
    out: str,
    period: Period | None = None,
    kinds: Sequence[Kind] = DEFAULT_KINDS,
) -> DataFrame:
    """Rebuild ``out`` as one table per kind, partitioned by event month, and return its rows.

    A single scan and write populate every table, the quarantine (``kind=rejected``) and the
    envelopes of other event types (``kind=dropped``), so nothing is cached and every line is
    accounted for. Use ``routed_table`` to select a single table from the result.
    """
    store = Store(spark, out)

    def rebuild(files: LineFiles) -> None:
        routed = with_event_month(route(files.lines(), kinds)).hint(
            "rebalance", *ROUTED_PARTITIONS
        )
        with store.change():
            store.retire(EVENTS)
            store.add(
                EVENTS, routed, ROUTED_PARTITIONS, write_settings=SPARSE_WRITE_SETTINGS
            )

    open_archives(spark, source, period).read(rebuild)
    return store.section(EVENTS)


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """Read all rows that ``route_events`` wrote to ``out``."""
    return Store(spark, out).section(EVENTS)


def with_event_month(routed: DataFrame) -> DataFrame:
    """Add ``month``: ``YYYY-MM``, or ``unknown`` for rejects and unparseable timestamps."""
    month = F.coalesce(month_text(utc_day("event_time")), F.lit("unknown"))
    return routed.withColumn("month", month)


def routed_table(routed: DataFrame, kind: Kind) -> DataFrame:
    """Select one kind's flat columns, ``file_name`` and ``month``, reading only its partition."""
    return routed.filter(F.col("kind") == kind.name).select(
        *kind.columns, "file_name", "month"
    )


def routed_rejects(routed: DataFrame) -> DataFrame:
    """Return the quarantined lines with their source file and reject reason."""
    return routed.filter(F.col("kind") == REJECTED).select(*REJECT_COLUMNS)


def load_archives(
    table: Table, source: ArchiveSource, period: Period | None = None
) -> None:
    """Append the archives' pushes, cleaned and typed, to a push table.

    Invalid lines, and pushes that violate the table's column types or month range, are quarantined
    individually in the table's ``rejects``.
    """

    def load(files: LineFiles) -> None:
        typed = typed_events(files.lines()).withColumnRenamed("file_name", "file_path")
        with staged(
            conform_to_table(typed, table), "typed"
        ) as validated, table.change():
            table.append(validated.filter(F.col("reason").isNull()))
            table.quarantine(validated)

    open_archives(table.spark, source, period).read(load)
