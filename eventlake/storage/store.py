"""A versioned output directory with atomic commits, on both object stores and HDFS.

Each Spark write goes to its own directory, and a small JSON manifest lists the directories in the
current snapshot::

    rows/write=3f9a01c2/month_key=201506/part-00000.parquet
    imports/write=77b0e4d1/part-00000.parquet
    _current/00000002.json

Writing the manifest commits a transaction. Until then readers see the previous snapshot, and an
interrupted job leaves only unreferenced directories. Nothing is ever overwritten. Data is deleted
only by an explicit call to ``free_unused``, and only if the same application wrote it.
"""

from __future__ import annotations

import copy
import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from eventlake.operators.frames import empty_frame
from eventlake.session import get_parallelism, settings
from eventlake.storage import files

Partition = dict[str, str]
PartitionFilter = Callable[[Partition], bool]

TARGET_FILE_BYTES = 128 << 20

WRITE_SETTINGS = {
    # The default, INT96, has no row group min/max statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Shuffle data is about twice the size of the resulting files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * TARGET_FILE_BYTES),
    # Opening files dominates small writes to many partitions, so spread those over all cores too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}

# Each task sorts its rows by output partition before writing. Tasks are sized in compressed bytes,
# where nulls take almost no space, so mostly null rows need about six times as much in the sort.
SPARSE_WRITE_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"

# Directories committed by this application, as (section, write, partition), keyed by store path.
_managed_folders: dict[str, set[tuple[str, files.ManagedFolder, str]]] = defaultdict(
    set
)


def parse_partition_path(folder: str) -> Partition:
    """Parse the ``column=value`` segments of a directory path into a dict."""
    return dict(
        segment.split("=", 1) for segment in folder.split("/") if "=" in segment
    )


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that run partition discovery with one task per core, not per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }


class Store:
    """Named datasets (sections) and metadata (notes) that are committed atomically.

    An instance sees the snapshot from when it was opened, plus its own changes. Only one writer is
    supported at a time; if two overlap, the second to commit fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._changing = False
        self._state = {"version": 0, "sections": {}, "notes": {}}
        self._written: set[tuple[str, files.ManagedFolder, str]] = set()
        self.refresh()

    @property
    def notes(self) -> dict:
        """JSON metadata stored in the manifest. Modify it inside a ``change`` block."""
        return self._state["notes"]

    def has(self, section: str) -> bool:
        return section in self._state["sections"]

    def refresh(self) -> None:
        """Load the latest snapshot, including commits made by other jobs.

        Versions are contiguous, so an exponential search finds the latest without listing files.
        """
        version, step = self._state["version"], 1
        while files.exists(self.spark, self._pointer(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += (
                step if files.exists(self.spark, self._pointer(version + step)) else 0
            )
        if version != self._state["version"]:
            self._state = json.loads(
                files.read_text(self.spark, self._pointer(version))
            )

    @contextmanager
    def change(self) -> Iterator[None]:
        """Open a transaction that commits on exit and rolls back on error. Blocks may be nested."""
        if self._changing:
            yield
            return
        previous_state, self._changing = copy.deepcopy(self._state), True
        try:
            yield
            if self._state != previous_state:
                self._state["version"] += 1
                manifest_path = self._pointer(self._state["version"])
                files.create_text(
                    self.spark, manifest_path, json.dumps(self._state, indent=1)
                )
                _managed_folders[self.path] |= self._written
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._changing, self._written = False, set()

    def add(
        self,
        section: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        replacing: PartitionFilter | None = None,
        write_settings: Mapping[str, str] = WRITE_SETTINGS,
        **options: str,
    ) -> None:
        """Write ``rows`` to a new directory in a section, dropping partitions that it replaces."""
        target = files.ManagedFolder(self.spark, f"{self.path}/{section}/write=")
        columns = [*partition_by]
        with self.change(), settings(rows.sparkSession, write_settings):
            self.declare(section, rows.schema)
            rows.write.format(file_format).options(**options).partitionBy(
                *columns
            ).save(target.path)
            if replacing:
                self.retire(section, replacing)
            partitions = (
                files.partition_folders(self.spark, target.path, columns)
                if columns
                else [""]
            )
            self._written |= {(section, target, partition) for partition in partitions}
            self.include(
                section, [_folder_name(target, partition) for partition in partitions]
            )

    def include(self, section: str, folders: Sequence[str]) -> None:
        """Add existing directories under a declared section to the current snapshot."""
        with self.change():
            self._state["sections"][section]["folders"] += folders

    def declare(self, section: str, schema: StructType) -> None:
        """Create a section if it does not exist, so that it can be read even while empty."""
        with self.change():
            empty_section = {"schema": schema.toNullable().json(), "folders": []}
            metadata = self._state["sections"].setdefault(section, empty_section)
            if set(self.schema(section).names) != set(schema.names):
                raise ValueError(
                    f"{self.path}/{section} holds other columns: {metadata['schema']}"
                )

    def retire(self, section: str, where: PartitionFilter | None = None) -> None:
        """Drop the matching partitions, or the whole section, from the current snapshot."""
        if not self.has(section):
            return
        with self.change():
            if where is None:
                del self._state["sections"][section]
            else:
                remaining_folders = self.folders(
                    section, lambda partition: not where(partition)
                )
                self._state["sections"][section]["folders"] = remaining_folders

    def reset(self) -> None:
        """Drop all sections and metadata from the current snapshot."""
        with self.change():
            self._state.update(sections={}, notes={})

    def schema(self, section: str) -> StructType:
        if not self.has(section):
            raise FileNotFoundError(f"nothing is published under {self.path}/{section}")
        return StructType.fromJson(
            json.loads(self._state["sections"][section]["schema"])
        )

    def folders(self, section: str, where: PartitionFilter | None = None) -> list[str]:
        """Return a section's current directories, relative to the section root."""
        folders = (
            self._state["sections"][section]["folders"] if self.has(section) else []
        )
        return [
            folder
            for folder in folders
            if where is None or where(parse_partition_path(folder))
        ]

    def section(
        self,
        section: str,
        where: PartitionFilter | None = None,
        file_format: str = "parquet",
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a section from the current snapshot, optionally filtering by partition."""
        schema = schema or self.schema(section)
        base_path = f"{self.path}/{section}"
        folders = self.folders(section, where)
        if not folders:
            return empty_frame(self.spark, schema)
        paths = [files.escape_glob(f"{base_path}/{folder}") for folder in folders]
        extra_columns = [
            name
            for name in parse_partition_path(folders[0])
            if name not in schema.names
        ]
        read_schema = StructType(
            [*schema, *(StructField(name, StringType()) for name in extra_columns)]
        )
        reader = self.spark.read.format(file_format).schema(read_schema)
        with settings(self.spark, listing_settings(self.spark)):
            return (
                reader.option("basePath", base_path).load(paths).select(*schema.names)
            )

    def listing(self, section: str, partition_by: Sequence[str]) -> DataFrame:
        """Return each current file's ``length`` and string partition values without opening it."""
        partition_fields = [StructField(name, StringType()) for name in partition_by]
        schema = StructType([*StructType.fromDDL(FILE_COLUMNS), *partition_fields])
        files_df = self.section(section, file_format="binaryFile", schema=schema)
        return files_df.select("length", *partition_by)

    def unused_writes(self) -> list[str]:
        """List the write and partition directories that the current snapshot does not reference."""
        unused = []
        for section in set(files.list_names(self.spark, self.path)) - {"_current"}:
            base_path, referenced = f"{self.path}/{section}", defaultdict(set)
            for write_dir, _, partition in (
                folder.partition("/") for folder in self.folders(section)
            ):
                referenced[write_dir].add(partition)
            for write_dir in files.list_names(self.spark, base_path):
                if write_dir.startswith("write=") and write_dir not in referenced:
                    unused.append(f"{base_path}/{write_dir}")
                elif write_dir.startswith("write=") and (
                    columns := [*parse_partition_path(min(referenced[write_dir]))]
                ):
                    partitions = files.partition_folders(
                        self.spark, f"{base_path}/{write_dir}", columns
                    )
                    unused += [
                        f"{base_path}/{write_dir}/{part}"
                        for part in set(partitions) - referenced[write_dir]
                    ]
        return sorted(unused)

    def free_unused(self) -> int:
        """Delete unreferenced directories that this application wrote to the store.

        Readers of older snapshots will then fail. Data from other applications is never deleted;
        ``unused_writes`` lists it for a retention job. Returns the number of directories deleted.
        """
        if self._changing:
            raise RuntimeError("space can be freed only after a change is published")
        managed = set(_managed_folders[self.path])
        self.refresh()
        sections = self._state["sections"]
        referenced = {
            (name, folder) for name in sections for folder in self.folders(name)
        }
        unused = {
            entry
            for entry in managed
            if (entry[0], _folder_name(*entry[1:])) not in referenced
        }
        in_use = {write_dir for _, write_dir, _ in managed - unused}
        for write_dir, part in {
            (write_dir, part if write_dir in in_use else "")
            for _, write_dir, part in unused
        }:
            write_dir.remove(part)
        _managed_folders[self.path] -= unused
        return len(unused)

    def _pointer(self, version: int) -> str:
        return f"{self.path}/_current/{version:010d}.json"


def _folder_name(write_dir: files.ManagedFolder, partition: str) -> str:
    return f"{write_dir.path.rpartition('/')[2]}/{partition}".rstrip("/")
