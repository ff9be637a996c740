"""A Parquet table that stores its layout in its metadata."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import asdict
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.times import instant
from eventlake.operators.frames import empty_frame
from eventlake.operators.joins import join_lookup
from eventlake.schemas import PUSH
from eventlake.storage import catalog
from eventlake.storage.files import qualified_uri
from eventlake.storage.layouts import PLAIN, Layout, find_layout
from eventlake.storage.store import PartitionFilter, Store, parse_partition_path

ROWS = "rows"
REJECTS = "rejects"
STATISTICS = "statistics"
TIME_QUANTILES = "time_quantiles"

REJECT_SCHEMA = "line_id bigint, file_path string, received_at timestamp, reason string, line string"
MAX_LOOSE_REJECT_FOLDERS = 100


class Table(Store):
    """A table with a single layout, stored with its import reports, rejects and statistics.

    Partitions are identified by their string value, such as ``"201506"``.
    """

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        layout: Layout | str = PLAIN,
        schema: StructType = PUSH.table_schema,
    ) -> Table:
        """Open the table at ``path``, creating an empty one if it does not exist."""
        table = cls(spark, path)
        layout = find_layout(layout)
        if not table.has(ROWS):
            table.recreate(layout, schema)
        elif table.layout != layout:
            raise ValueError(f"{path} holds a table in another layout: {table.layout}")
        elif table.columns != schema.names:
            raise ValueError(
                f"{path} holds a table with other columns: {table.columns}"
            )
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table."""
        table = cls(spark, path)
        if not table.has(ROWS):
            raise FileNotFoundError(f"no table at {path}")
        return table

    @classmethod
    def from_rows(
        cls, rows: DataFrame, path: str, layout: Layout | str = PLAIN
    ) -> Table:
        """Create or replace the table at ``path`` with ``rows``."""
        table = cls(rows.sparkSession, path)
        with table.change():
            table.recreate(find_layout(layout), rows.schema)
            table.append(rows)
        return table

    @property
    def layout(self) -> Layout:
        return Layout(**self.notes["layout"])

    @property
    def columns(self) -> list[str]:
        """The declared columns, excluding any partition key derived by the layout."""
        return self.notes["columns"]

    def recreate(self, layout: Layout, schema: StructType) -> None:
        """Replace the table with an empty one that has the given layout and schema."""
        storage_schema = layout.with_partition(empty_frame(self.spark, schema)).schema
        with self.change():
            self.reset()
            self.notes.update(layout=asdict(layout), columns=schema.names)
            self.declare(ROWS, storage_schema)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the declared columns and the partition key from all or selected partitions.

        Full-table reads expose up-to-date statistics to the optimizer. This requires an entry in
        the session catalog; with a shared metastore, create it explicitly with ``register``.
        """
        is_in_memory = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        if (
            partitions is None
            and self.has(STATISTICS)
            and self.folders(ROWS)
            and is_in_memory
        ):
            name = f"eventlake_{parse_partition_path(self.folders(STATISTICS)[0])['write']}"
            if not self.spark.catalog.tableExists(name):
                self.register(name)
            return self.spark.table(name).select(*self.schema(ROWS).names)
        return self.section(ROWS, self._among(partitions))

    def register(self, name: str) -> None:
        """Register the current snapshot in the catalog as a new external table.

        If the table has been analysed, also compute catalog statistics, which takes one scan.
        """
        folders = {
            folder: parse_partition_path(folder) for folder in self.folders(ROWS)
        }
        if not folders:
            raise FileNotFoundError(f"{self.path} has no rows to register")
        base_path = unquote(qualified_uri(self.spark, f"{self.path}/{ROWS}"))
        catalog.register_table(self.spark, name, base_path, self.schema(ROWS), folders)
        if self.has(STATISTICS):
            catalog.compute_statistics(self.spark, name)

    def between(self, start: datetime | str, end: datetime | str) -> DataFrame:
        """Read the rows with ``start <= created_at < end``, using partition pruning."""
        return self.read().filter(self.layout.time_range(instant(start), instant(end)))

    def rejects(self) -> DataFrame:
        """Return the lines quarantined by imports or streams, with their reject reason."""
        return self.section(REJECTS)

    def statistics(self) -> DataFrame | None:
        """Return the column statistics, or ``None`` if missing or invalidated by a data change."""
        return self.section(STATISTICS) if self.has(STATISTICS) else None

    def writes_per_partition(self) -> Counter[str]:
        """Count the writes that make up each partition in the current snapshot."""
        column = self.layout.partition_by
        return Counter(
            parse_partition_path(folder).get(column, "")
            for folder in self.folders(ROWS)
        )

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partition values of ``rows``, or ``None`` (whole table) if unpartitioned."""
        column = self.layout.partition_by
        if column is None:
            return None
        partition_key = (
            F.col(column) if column in rows.columns else self.layout.key(column)
        )
        return {
            str(value) for (value,) in rows.select(partition_key).distinct().collect()
        }

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        rows = self.layout.with_partition(rows.select(*self.columns))
        self.append_distributed(self.layout.distribute(rows))

    def append_distributed(self, rows: DataFrame) -> None:
        """Append rows that already have the partition key and are repartitioned for writing."""
        layout = self.layout
        options = {"compression": layout.codec, **layout.parquet_options}
        with self.change():
            self.add(ROWS, layout.sort(rows), layout.partition_columns, **options)
            self.retire_statistics()

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite all or selected partitions with ``rows``, which may derive from this table."""
        with self.change():
            self.retire_partitions(partitions)
            self.append(rows)

    def retire_partitions(self, partitions: Collection[str] | None = None) -> None:
        """Drop all or selected partitions from the current snapshot."""
        with self.change():
            self.retire(ROWS, self._among(partitions))
            self.retire_statistics()

    def retire_statistics(self) -> None:
        """Invalidate all statistics. Called whenever the table's rows change."""
        with self.change():
            self.retire(STATISTICS)
            self.retire(TIME_QUANTILES)

    def quarantine(self, lines: DataFrame, only_new: bool = False) -> None:
        """Append lines with a non-null ``reason`` to the table's ``rejects``.

        ``only_new`` skips lines that an earlier job already quarantined from the same file.
        """
        schema = StructType.fromDDL(REJECT_SCHEMA)
        rejects_df = lines.filter(F.col("reason").isNotNull()).to(schema)
        if only_new and self.folders(REJECTS):
            digest = F.sha2(F.coalesce("line", "reason"), 256).alias("digest")
            existing_df = self.rejects().select("file_path", digest).distinct()
            rejects_df = join_lookup(
                rejects_df.select("*", digest),
                existing_df,
                existing_df.columns,
                "left_anti",
            )
            rejects_df = rejects_df.to(schema)
        with self.change():
            self.declare(REJECTS, schema)
            if rejects_df.isEmpty():
                return
            # Streams add one directory per micro-batch, so periodically compact the recent ones.
            compacted_count = self.notes.get("merged_reject_folders", 0)
            uncompacted = {
                parse_partition_path(folder)["write"]
                for folder in self.folders(REJECTS)[compacted_count:]
            }
            if len(uncompacted) >= MAX_LOOSE_REJECT_FOLDERS:
                rejects_df = rejects_df.union(
                    self.section(REJECTS, lambda p: p["write"] in uncompacted)
                )
                self.retire(REJECTS, lambda p: p["write"] in uncompacted)
                self.notes["merged_reject_folders"] = compacted_count + 1
            self.add(REJECTS, rejects_df.hint("rebalance"))

    def _among(self, partitions: Collection[str] | None) -> PartitionFilter:
        column = self.layout.partition_by
        return (
            lambda spec: partitions is None
            or column is None
            or spec[column] in partitions
        )
