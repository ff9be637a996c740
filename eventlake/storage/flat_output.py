"""Store converted events as headerless UTF-8 CSV files with predictable names::

    csv/month=2018-09/day=2018-09-19/kind=pushevent/2018-09-19_pushevent.csv.gz
    csv/month=2018-09/day=2018-09-19/kind=pushevent/2018-09-19.part2_pushevent.csv.gz

A single Spark write stages all records and rejected lines. Each day or batch is then published
with one directory rename. Replaced files are not deleted: they are archived under ``_replaced``
with a ``_replaced`` suffix, so globbing by file extension returns each row exactly once.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlake.functions.csv_text import field_count, split_fields
from eventlake.operators.events import REJECT_COLUMNS
from eventlake.operators.flatten import DROPPED, REJECTED
from eventlake.operators.frames import empty_frame
from eventlake.schemas import ENVELOPE_FIELDS, KINDS
from eventlake.session import settings
from eventlake.sources.line_files import decode_uri_path
from eventlake.storage import files
from eventlake.storage.store import (
    WRITE_SETTINGS,
    PartitionFilter,
    Store,
    listing_settings,
    parse_partition_path,
)
from eventlake.storage.table import REJECTS

CSV = "csv"
REPLACED = "_replaced"

_MAX_CONCURRENT_MOVES = 16
_REJECT_SCHEMA = "line_id bigint, file_name string, reason string, line string"

# Records are already serialized, so the writer must not quote or trim them. They never contain
# tabs, so a tab delimiter makes the writer treat each record as a single column.
_RAW_TEXT_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\r\n",
}


@dataclass(frozen=True)
class StagedOutput:
    """Staged, unpublished records. ``parts`` maps ``key=.../kind=...`` paths to part file names."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    parts: Mapping[str, list[str]]

    @property
    def schema(self) -> StructType:
        return _text_schema("record", *self.keys, "kind")

    def records(self, kind: str) -> DataFrame:
        """Read the records of one kind without opening any other files."""
        folders = [
            folder
            for folder in self.parts
            if parse_partition_path(folder)["kind"] == kind
        ]
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with settings(self.spark, listing_settings(self.spark)):
            return reader.text(
                [files.escape_glob(f"{self.path}/{name}") for name in folders]
            )

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their source file, reason and partition keys."""
        reject = F.from_json("record", _REJECT_SCHEMA, {"maxStringLen": str(2**31 - 1)})
        return self.records(REJECTED).select(F.inline(F.array(reject)), *self.keys)

    def units(self) -> dict[str, list[str]]:
        """Map the path of each day or batch partition with records to the kinds it contains."""
        kinds_by_partition = defaultdict(list)
        for partition, _, kind in (
            folder.rpartition("/kind=") for folder in self.parts
        ):
            if kind != REJECTED:
                kinds_by_partition[partition].append(kind)
        return dict(kinds_by_partition)

    def final_names(
        self, partition: str, kind: str, stem: str
    ) -> Iterator[tuple[str, str]]:
        """Yield the published name and staging path of each part file for a partition and kind."""
        folder = f"{partition}/kind={kind}"
        for part_number, name in enumerate(self.parts[folder], 1):
            part_suffix = f".part{part_number}" if part_number > 1 else ""
            yield f"{stem}{part_suffix}_{kind}{name[name.index('.csv') :]}", f"{self.path}/{folder}/{name}"


class FlatOutput(Store):
    """CSV output partitioned by day or batch, along with the rejected lines."""

    @contextmanager
    def draft(
        self, records_df: DataFrame, keys: Sequence[str], gzip: bool = True
    ) -> Iterator[StagedOutput]:
        """Stage the output of ``csv_records`` so the ``with`` block can publish all or part of it.

        Kinds with no rows produce no file; large ones are split into several part files.
        """
        partition_columns = [*keys, "kind"]
        record = F.coalesce("record", F.to_json(F.struct(*REJECT_COLUMNS))).alias(
            "record"
        )
        output_df = records_df.filter(F.col("kind") != DROPPED).select(
            record, *partition_columns
        )
        writer = (
            output_df.hint("rebalance", *partition_columns)
            .write.partitionBy(*partition_columns)
            .options(**_RAW_TEXT_OPTIONS)
        )
        staging_dir = files.ManagedFolder(self.spark, f"{self.path}/_draft-")
        try:
            with settings(records_df.sparkSession, WRITE_SETTINGS):
                writer.csv(staging_dir.path, compression="gzip" if gzip else "none")
            parts = defaultdict(list)
            for path in files.glob_relative_paths(
                self.spark, staging_dir.path, "*=*/" * len(partition_columns) + "part-*"
            ):
                parts[path.rpartition("/")[0]].append(path.rpartition("/")[2])
            with self.change():
                yield StagedOutput(self.spark, staging_dir.path, keys, dict(parts))
        finally:
            staging_dir.remove()

    def publish(self, staged: StagedOutput, partition_filter: PartitionFilter) -> None:
        """Replace all matching day or batch partitions with the matching staged partitions.

        Each partition appears atomically. If the job is interrupted, rerunning publishes the rest.
        """
        self.declare(CSV, staged.schema)
        new_partitions = {
            path: kinds
            for path, kinds in staged.units().items()
            if partition_filter(parse_partition_path(path))
        }
        existing = files.partition_folders(
            self.spark, f"{self.path}/{CSV}", [*staged.keys]
        )
        stale_partitions = {
            path for path in existing if partition_filter(parse_partition_path(path))
        }
        archive_dir = self._new_shelf()

        def replace_partition(partition: str) -> None:
            parent_dir, _, dir_name = f"{self.path}/{CSV}/{partition}".rpartition("/")
            if partition in stale_partitions:
                files.move_into(
                    self.spark, archive_dir, {dir_name: f"{parent_dir}/{dir_name}"}
                )
                old_files = files.glob_relative_paths(
                    self.spark, f"{archive_dir}/{dir_name}", "kind=*/*"
                )
                renames = {
                    f"{part}{REPLACED}": f"{archive_dir}/{dir_name}/{part}"
                    for part in old_files
                }
                files.move_into(self.spark, f"{archive_dir}/{dir_name}", renames)
            if partition in new_partitions:
                renames = {
                    f"kind={kind}/{name}": path
                    for kind in new_partitions[partition]
                    for name, path in staged.final_names(
                        partition, kind, dir_name.partition("=")[2]
                    )
                }
                files.move_into(self.spark, f"{staged.path}/{partition}", renames)
                files.move_into(
                    self.spark, parent_dir, {dir_name: f"{staged.path}/{partition}"}
                )

        _run_in_parallel(stale_partitions | new_partitions.keys(), replace_partition)
        self.retire(CSV, partition_filter)
        self.include(
            CSV,
            [
                f"{path}/kind={kind}"
                for path in new_partitions
                for kind in new_partitions[path]
            ],
        )

    def replace_rejects(
        self, staged: StagedOutput, partition_filter: PartitionFilter
    ) -> None:
        """Quarantine the staged rejected lines, overwriting the matching partitions."""
        self.add(REJECTS, staged.rejects(), staged.keys, replacing=partition_filter)

    def records(self) -> DataFrame:
        """Return every published ``record`` as text, with its partition columns."""
        return self.section(CSV, file_format="text")

    def envelopes(self) -> DataFrame:
        """Return each record's partition columns, six envelope columns and ``field_count``."""
        envelope_text = F.substring_index("record", ",", len(ENVELOPE_FIELDS))
        records_df = self.records()
        fields_df = records_df.withColumn(
            "fields", split_fields(envelope_text, len(ENVELOPE_FIELDS))
        )
        envelope_columns = [
            F.col("fields")[position].try_cast(field.flat_type).alias(field.name)
            for position, field in enumerate(ENVELOPE_FIELDS)
        ]
        field_count_col = field_count(F.col("record")).alias("field_count")
        return fields_df.select(
            *records_df.drop("record").columns, *envelope_columns, field_count_col
        )

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their source file and rejection reason."""
        return self.section(REJECTS)

    def paths(self, kind: str) -> list[str]:
        """Return the directories containing a kind's current files, for use by any CSV reader."""
        folders = self.folders(CSV, lambda partition: partition["kind"] == kind)
        return [f"{self.path}/{CSV}/{folder}" for folder in folders]

    def unused_writes(self) -> list[str]:
        archive_dirs = files.list_names(self.spark, f"{self.path}/{REPLACED}")
        return [
            *super().unused_writes(),
            *(f"{self.path}/{REPLACED}/{name}" for name in archive_dirs),
        ]

    def _new_shelf(self) -> str:
        return f"{self.path}/{REPLACED}/{uuid.uuid4().hex[:16]}"


class NamedOutputs(FlatOutput):
    """``<stem>_<kind>.csv.gz`` files stored directly in a directory that may hold other files."""

    def publish_stems(self, staged: StagedOutput, stems: Mapping[str, str]) -> None:
        """Replace all files for the given stems. ``stems`` maps staged partition paths to stems."""
        kinds_by_partition = staged.units()
        archive_dir = self._new_shelf()
        parts = {stem: {} for stem in stems.values()}
        for partition, stem in stems.items():
            for kind in kinds_by_partition.get(partition, ()):
                parts[stem].update(staged.final_names(partition, kind, stem))
        previous_outputs = self.notes.get("outputs", {})
        outputs = {**previous_outputs, **{stem: list(parts[stem]) for stem in parts}}
        _check_output_collisions(outputs.values())
        existing = set(files.list_names(self.spark, self.path))

        def replace_stem_files(stem: str) -> None:
            old_files = existing.intersection(
                [*previous_outputs.get(stem, ()), *outputs[stem]]
            )
            renames = {f"{name}{REPLACED}": f"{self.path}/{name}" for name in old_files}
            files.move_into(self.spark, archive_dir, renames)
            files.move_into(self.spark, self.path, parts[stem])

        _run_in_parallel(parts, replace_stem_files)
        self.notes["outputs"] = outputs

    def records(self) -> DataFrame:
        """Return each published ``record``, its ``kind`` and ``output_name`` (the first part's name)."""
        name_pairs = [
            (name, stem + name[name.index("_", len(stem)) :])
            for stem, names in self.notes.get("outputs", {}).items()
            for name in names
        ]
        if not name_pairs:
            return empty_frame(
                self.spark, _text_schema("record", "output_name", "kind")
            )
        with settings(self.spark, listing_settings(self.spark)):
            text_df = self.spark.read.text(
                [files.escape_glob(f"{self.path}/{name}") for name, _ in name_pairs]
            )
        records_df = text_df.select(
            decode_uri_path(F.col("_metadata.file_name")).alias("name"), "value"
        )
        name_lookup = pa.table([*map(list, zip(*name_pairs))], ["name", "output_name"])
        records_df = records_df.join(self.spark.createDataFrame(name_lookup), "name")
        kind = F.regexp_extract(
            "output_name", rf"_({'|'.join(KINDS)})\.csv(\.gz)?\z", 1
        )
        return records_df.select(
            F.col("value").alias("record"), "output_name", kind.alias("kind")
        )

    def paths(self, kind: str) -> list[str]:
        names = (
            name for names in self.notes.get("outputs", {}).values() for name in names
        )
        matching_names = (
            name for name in names if name.removesuffix(".gz").endswith(f"_{kind}.csv")
        )
        return [f"{self.path}/{name}" for name in matching_names]


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _check_output_collisions(outputs: Iterable[list[str]]) -> None:
    counts = Counter(name for names in outputs for name in names)
    if duplicates := [name for name, count in counts.items() if count > 1]:
        raise FileExistsError(f"two inputs would both write {duplicates[0]}")


def _run_in_parallel(items: Collection[str], action: Callable[[str], None]) -> None:
    """Apply ``action`` to each item in a thread pool, since file moves are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(action, items))
