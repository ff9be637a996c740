"""Load flat CSV files into typed tables: create, import and optimize."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlake.functions.text import base_name
from eventlake.functions.times import partition_name, utc_month
from eventlake.operators.frames import union_all
from eventlake.operators.joins import join_lookup
from eventlake.operators.records import (
    LINE_REJECT_REASONS,
    nullify_valid_lines,
    parse_records,
)
from eventlake.plans.upkeep import optimize_table
from eventlake.schemas import ISSUE, KINDS, PUSH, Kind
from eventlake.session import staged
from eventlake.sources.flat_files import (
    FlatSource,
    holds,
    read_lines_by_kind,
    open_flat_files,
)
from eventlake.sources.line_files import LineFiles
from eventlake.storage.layouts import FILE_MONTH, PLAIN, Layout, find_layout
from eventlake.storage.table import Table

IMPORTS = "imports"
LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"

EVENT_TABLES = {"push_event": PUSH, "issue_event": ISSUE}
LENIENT_COLUMNS = ("size", "distinct_size")
# Number of source rows that each row of a deduplicated table represents.
COPIES = "copies"

_REJECT_REASONS = (*LINE_REJECT_REASONS, "bad_file_month", "out_of_range")


def create_table(
    spark: SparkSession,
    path: str,
    layout: Layout | str = PLAIN,
    kind: Kind = PUSH,
    keep_file_path: bool = False,
) -> Table:
    """Open or create the table at ``path``, optionally with a ``file_path`` column."""
    schema = kind.table_schema
    if keep_file_path:
        schema.add("file_path", StringType())
    return Table.create(
        spark, path, layout, _stored_schema(schema, find_layout(layout))
    )


def import_files(
    table: Table,
    source: FlatSource,
    pattern: str = "",
    *,
    lenient: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Append the files of the table's kind whose path matches the regular expression ``pattern``.

    A file with any invalid line is rejected entirely; other files still load. With ``lenient``,
    only the invalid lines are rejected, and empty sizes load as null. In both modes, invalid lines
    are quarantined in the table's ``rejects``. Reimporting a file duplicates its rows unless
    ``resume`` is set, which skips previously loaded files. The rows and the report are committed
    atomically, so an interrupted run neither loses nor duplicates a file.

    Stores and returns one row per ``file_path`` with its ``status`` (``loaded``, ``refused`` or,
    for other kinds, ``skipped``), ``line_count``, ``bad_lines``, a ``reason`` if any line is
    invalid, and the ``run`` number.
    """
    files = open_flat_files(table.spark, source, pattern)
    if resume and table.has(IMPORTS):
        loaded = table.section(IMPORTS).filter(F.col("status") == LOADED)
        files = files.narrow(
            lambda df: join_lookup(df, loaded, ["file_path"], "left_anti")
        )
    return files.read(
        lambda readable_files: _run_import(table, readable_files, lenient, resume)
    )


def _run_import(
    table: Table, files: LineFiles, lenient: bool, resume: bool
) -> DataFrame:
    """Import files, staging rows on shared storage as a file's status depends on all its lines."""
    kind = _infer_kind(table)
    validated = validate_lines(
        read_lines_by_kind(files, kind), table, LENIENT_COLUMNS if lenient else ()
    )
    with staged(validated, "typed") as lines, table.change():
        run_id = table.notes["imports"] = table.notes.get("imports", 0) + 1
        file_statuses = _compute_file_statuses(files.files(), lines, kind, lenient)
        table.add(IMPORTS, file_statuses.withColumn("run", F.lit(run_id)), ["run"])
        report = table.section(
            IMPORTS, lambda partition: partition["run"] == str(run_id)
        )

        valid_rows = lines.filter(F.col("reason").isNull())
        if not lenient:
            rejected_files = report.filter(F.col("status") == REFUSED)
            valid_rows = join_lookup(
                valid_rows, rejected_files, ["file_path"], "left_anti"
            )
        table.append(valid_rows)
        table.quarantine(lines, only_new=resume)
    return report


def validate_lines(
    lines: DataFrame, table: Table, nullable: tuple[str, ...] = ()
) -> DataFrame:
    """Parse lines into the table's columns, with a ``reason`` and the raw ``line`` if invalid."""
    return conform_to_table(parse_records(lines, _infer_kind(table), nullable), table)


def conform_to_table(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's derived columns, and set a ``reason`` on rows that violate its layout.

    The reason is ``out_of_range`` if the month is outside the layout's ``months``, or
    ``bad_file_month`` if the month should come from the file name but cannot be parsed from it.
    """
    layout = table.layout
    if COPIES in table.columns:
        df = df.withColumn(COPIES, F.lit(1).cast("bigint"))
    month = utc_month("created_at")
    reasons = [F.col("reason")]
    if layout.partition_by == FILE_MONTH.partition_by:
        month = _file_month(F.col("file_path"))
        reasons.append(F.when(month.isNull(), "bad_file_month"))
        df = df.withColumn(layout.partition_by, partition_name(month))
    if layout.months:
        first_month, last_month = (
            F.lit(f"{bound}-01").cast("date") for bound in layout.months
        )
        reasons.append(F.when(~month.between(first_month, last_month), "out_of_range"))
    return nullify_valid_lines(df.withColumn("reason", F.coalesce(*reasons)))


def get_latest_file_reports(table: Table) -> DataFrame:
    """Return the latest report for each file across all imports into the table."""
    reports = table.section(IMPORTS)
    columns = [name for name in reports.columns if name != "file_path"]
    latest = reports.groupBy("file_path").agg(
        F.max_by(F.struct(*columns), "run").alias("latest")
    )
    return latest.select("file_path", "latest.*")


def rebuild_table(
    spark: SparkSession,
    source: FlatSource,
    layout: Layout | str,
    pattern: str,
    destination: str,
    *,
    lenient: bool = False,
) -> Table:
    """Drop and recreate the push table at ``destination``, then import files and optimize it.

    Readers see the previous table until the rebuild is committed.
    """
    layout = find_layout(layout)
    table = Table(spark, destination)
    with table.change():
        table.recreate(layout, _stored_schema(PUSH.table_schema, layout))
        import_files(table, source, pattern, lenient=lenient)
        optimize_table(table)
    return table


def load_event_tables(
    spark: SparkSession,
    source: FlatSource,
    root: str,
    pattern: str = "",
    tables: Mapping[str, Kind] = EVENT_TABLES,
) -> DataFrame:
    """Append each file to the table of its kind, ``<root>/<name>``, and skip all other kinds.

    Returns a report like that of ``import_files``, with a ``table_name`` for each file not skipped.
    """
    files = open_flat_files(spark, source, pattern)
    reports = union_all(
        import_files(
            create_table(spark, f"{root}/{name}", kind=kind), files
        ).withColumn("table_name", F.when(F.col("status") != SKIPPED, name))
        for name, kind in tables.items()
    )
    report_struct = F.struct(
        "table_name", "status", "line_count", "bad_lines", "reason"
    )
    file_reports = reports.groupBy("file_path").agg(
        F.max(report_struct).alias("report")
    )
    return file_reports.select("file_path", "report.*")


def _infer_kind(table: Table) -> Kind:
    metadata_columns = ("file_path", FILE_MONTH.partition_by, COPIES)
    data_columns = [name for name in table.columns if name not in metadata_columns]
    for kind in KINDS.values():
        if kind.columns == data_columns:
            return kind
    raise ValueError(f"{table.path} does not hold the columns of any flat kind")


def _stored_schema(schema: StructType, layout: Layout) -> StructType:
    """Add the partition column if it comes from the file name, as it cannot be derived later."""
    if layout.partition_by == FILE_MONTH.partition_by:
        return StructType([*schema, StructField(layout.partition_by, StringType())])
    return schema


def _file_month(path: Column) -> Column:
    return F.regexp_extract(base_name(path), r"\A\d{4}-\d\d", 0).try_cast("date")


def _compute_file_statuses(
    files: DataFrame, lines: DataFrame, kind: Kind, lenient: bool
) -> DataFrame:
    # Encode reasons as integer ranks, because min() over strings would make Spark sort every line.
    reasons = F.array(*map(F.lit, _REJECT_REASONS))
    rank = F.array_position(reasons, F.col("reason")).cast("int").alias("rank")
    counts = (
        lines.select("file_path", "line_id", rank)
        .unionByName(files.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count("line_id").alias("line_count"),
            F.count("rank").alias("bad_lines"),
            F.try_element_at(reasons, F.min("rank")).alias("reason"),
        )
    )
    is_rejected = (
        F.col("reason") == "unreadable_file" if lenient else F.col("bad_lines") > 0
    )
    status = F.when(~holds(kind), SKIPPED).when(is_rejected, REFUSED).otherwise(LOADED)
    return counts.select(
        "file_path", status.alias("status"), "line_count", "bad_lines", "reason"
    )
