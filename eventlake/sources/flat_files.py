"""Read headerless CSV files named ``YYYY-MM-DD_<kind>.csv.gz``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import PUSH, Kind
from eventlake.sources.line_files import LineFiles, LineFolder, LineTable
from eventlake.storage.flat_output import CSV, FlatOutput

FlatSource = str | LineFiles

CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST"}


def open_flat_files(
    spark: SparkSession, source: FlatSource, pattern: str = ""
) -> LineFiles:
    """Recursively open the ``.csv.gz`` files whose relative path matches the regex ``pattern``.

    ``source`` is a directory tree, a conversion's output folder, or an existing ``LineFiles``.
    """
    if isinstance(source, str):
        output = FlatOutput(spark, source)
        if output.has(CSV):
            source = _converted_files(output)
        else:
            source = LineFolder.open(spark, source, "file_path")
    path = F.col("file_path")
    path_filter = path.rlike(r"(?i)\.csv\.gz\z")
    if pattern:
        path_filter &= path.rlike(pattern)
    return source.narrow(lambda df: df.filter(path_filter))


def holds(kind: Kind) -> Column:
    """Return a case-sensitive predicate for ``file_path`` ending in the kind's file suffix."""
    return F.col("file_path").endswith(kind.file_suffix)


def read_lines_by_kind(files: LineFiles, kind: Kind = PUSH) -> DataFrame:
    """Read the lines from all files of the given kind."""
    return files.narrow(lambda df: df.filter(holds(kind))).lines()


def scan_dataset(
    spark: SparkSession, source: FlatSource, pattern: str = "", kind: Kind = PUSH
) -> DataFrame:
    """List each matching file with its line count and its action (import or skip) for ``kind``."""
    line_counts = open_flat_files(spark, source, pattern).derive(
        lambda files: files.line_counts()
    )
    action = F.when(holds(kind), "import").otherwise("skip")
    return line_counts.select("file_path", action.alias("action"), "line_count")


def read_flat_csv(spark: SparkSession, paths: str | list[str], kind: Kind) -> DataFrame:
    """Read CSV files using the kind's flat schema. A malformed line fails the job."""
    df = spark.read.schema(kind.flat_schema).options(**CSV_OPTIONS).csv(paths)
    return df.select(*kind.columns).fillna("")


def _converted_files(output: FlatOutput) -> LineTable:
    """Group the part files per day (or batch) and kind as one logical file with a standard name."""
    partition_columns = [
        name for name in output.schema(CSV).names if name not in ("record", "kind")
    ]
    file_name = F.concat(partition_columns[-1], F.lit("_"), "kind", F.lit(".csv.gz"))
    path = F.concat_ws("/", *partition_columns, file_name).alias("file_path")
    lines = output.records().select(path, F.col("record").alias("line"))
    listing = output.listing(CSV, [*partition_columns, "kind"]).select(path).distinct()
    return LineTable("file_path", lines, listing)
