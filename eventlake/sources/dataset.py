"""A folder of Parquet tables representing the raw files, the live feed and the loaded table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import PUSH
from eventlake.sources.line_files import LineTable
from eventlake.storage.files import escape_glob
from eventlake.streaming.sources import BATCH_BYTES

TABLE_SCHEMAS = {
    "push": PUSH.table_schema,
    "archive_lines": "line_id bigint, file_name string, line string",
    "rough_lines": "line_id bigint, file_name string, line string",
    "archive_files": "file_name string, modified_at timestamp",
    "archive_replies": (
        "reply_id bigint, fetched_at timestamp, url string, http_status int, body binary"
    ),
    "flat_lines": "line_id bigint, file_path string, line string",
    "push_feed": "line_id bigint, received_at timestamp, line string",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        path = escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    def stream(self, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream a table in micro-batches of up to ``max_bytes``, but always at least one file."""
        if escape_glob(self.folder) != self.folder:
            # With wildcards in the path, Spark would read each file of an N-file batch N times.
            raise ValueError(
                f"cannot stream a table whose path has wildcards: {self.folder}"
            )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(pattern)

    def push(self) -> DataFrame:
        return self.table("push")

    def archive_lines(self) -> DataFrame:
        return self.archives().lines()

    def archives(self, with_listing: bool = False) -> LineTable:
        listing = self.table("archive_files") if with_listing else None
        return LineTable("file_name", self.table("archive_lines"), listing)

    def flat_files(self) -> LineTable:
        return LineTable("file_path", self.table("flat_lines"))
