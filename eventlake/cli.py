"""Command-line interface with one subcommand per job. Results are printed or saved as Parquet."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import workload
from eventlake.functions.times import DAY_SECONDS
from eventlake.operators.events import InvalidInput, validate_events
from eventlake.operators.frames import with_hex_hashes
from eventlake.operators.records import parse_records, split_records
from eventlake.plans import (
    compare,
    convert,
    load,
    publish,
    repair,
    retention,
    route,
    upkeep,
)
from eventlake.queries.catalog import all_queries
from eventlake.schemas import KINDS
from eventlake.session import build_session
from eventlake.sources import archives, flat_files
from eventlake.sources.calendar import Period
from eventlake.storage.indexes import read_indexes
from eventlake.storage.layouts import LAYOUTS, Layout, find_layout
from eventlake.storage.store import Store
from eventlake.storage.table import REJECTS, Table
from eventlake.streaming import ingest, summaries
from eventlake.streaming.sources import BATCH_BYTES, stream_archives, stream_push_files

Command = Callable[[SparkSession, Namespace], DataFrame | None]

CLEANUP_INTERVAL_SECONDS = 3600

FEED_JOBS = {
    "monthly": ingest.stream_to_monthly,
    "dedup": ingest.stream_dedup,
    "hourly-counts": summaries.stream_hourly_counts,
    "top-repos": summaries.stream_top_repos,
    "repo-heads": summaries.stream_repo_heads,
    "sessions": summaries.stream_actor_sessions,
}

ARGUMENTS = {
    "archives": {
        "help": "folder of hourly JSON archives, or the base address of a host"
    },
    "files": {
        "help": "folder tree of flat CSV files, or the output folder of a conversion"
    },
    "out": {"help": "output folder"},
    "table": {"help": "folder of a push table"},
    "period": {"type": Period.parse, "help": "YYYY-MM-DD, YYYY-MM or YYYY"},
    "batch": {"help": "name of the output; a rerun replaces it"},
    "urls": {"nargs": "+", "help": "archive addresses"},
    "paths": {"nargs": "+", "help": "files of JSON lines, gzipped or plain"},
    "summary": {"help": "folder of the table of daily totals"},
    "horizon": {"help": "YYYY-MM-01; earlier months expire"},
    "start": {"help": "first time of the range"},
    "end": {"help": "first time after the range"},
    "statement": {"help": "Spark SQL that calls the table push"},
    "job": {"choices": FEED_JOBS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of Parquet tables; see the README"},
    "--year": {"type": int, "help": "default: every year since 2015"},
    "--month": {"type": int, "help": "default: every month"},
    "--day": {"type": int, "help": "default: every day"},
    "--out": {"help": "output folder; default: beside each input"},
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "stored bytes per batch",
    },
    "--free": {
        "action": "store_true",
        "help": "delete what this run wrote and then replaced",
    },
    "--host": {"help": "base address to download from if the archive folder is empty"},
    "--local-folder": {
        "help": "folder that answers instead of the addresses unless it is empty"
    },
    "--batch": {
        "default": "download",
        "help": "name of the output; a rerun replaces it",
    },
    "--kinds": {"nargs": "+", "choices": KINDS, "help": "flat kinds to write"},
    "--no-gzip": {"dest": "gzip", "action": "store_false", "help": "write plain CSV"},
    "--strict": {
        "action": "store_true",
        "help": "fail on faulty input; quarantine nothing",
    },
    "--resume": {
        "action": "store_true",
        "help": "pass over what earlier runs completed",
    },
    "--filter": {
        "default": "",
        "help": "regular expression that file paths must contain",
    },
    "--lenient": {
        "action": "store_true",
        "help": "skip bad lines instead of refusing their file",
    },
    "--layout": {"choices": LAYOUTS, "default": "plain"},
    "--codec": {
        "help": "Parquet compression, such as zstd or gzip; default: the layout's"
    },
    "--chunk-days": {"type": int, "default": 7, "help": "width of a time chunk"},
    "--months": {
        "nargs": 2,
        "default": [],
        "metavar": "YYYY-MM",
        "help": "range to accept",
    },
    "--indexes": {"metavar": "WILDCARD", "help": "read monthly indexes, such as push*"},
    "--also": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "TABLE"),
        "help": "more tables",
    },
    "--login": {"required": True, "help": "actor to count"},
    "--owner": {"help": "repository owner to count; default: the login"},
    "--between": {
        "nargs": 2,
        "default": [],
        "metavar": "TIME",
        "help": "half-open time range",
    },
    "--limit": {"type": int, "default": 1},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch each '1 minute', say",
    },
    "--show": {"type": int, "default": 100, "metavar": "ROWS", "help": "rows to print"},
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to this new Parquet folder",
    },
}
CALENDAR_ARGS = ("--year", "--month", "--day")
LAYOUT_ARGS = ("--layout", "--codec", "--chunk-days", "--months")
WORKLOAD_ARGS = ("--login", "--owner", "--between")

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(prog="eventlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--show", "--save"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    try:
        result = args.run(spark or build_session(), args)
    except (InvalidInput, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        with_hex_hashes(result).show(args.show, truncate=False)


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand that accepts the given arguments from ``ARGUMENTS``."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("top-repos", "archives", "table", *LAYOUT_ARGS)
def _top_repos(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load push events from all archives into a table and show the top repos by push count."""
    table = load.create_table(spark, args.table, _layout_from_args(args))
    route.load_archives(table, args.archives)
    return workload.top_repos(table.read())


@command("calendar", "archives", *CALENDAR_ARGS)
def _calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the expected hourly archives for a period and whether each exists."""
    return archives.scan_calendar(
        spark, args.archives, _period_from_args(args)
    ).orderBy("hour_start")


@command("validate", "archives", "--strict")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the archive lines that are not valid events."""
    source = archives.open_archives(spark, args.archives)
    return source.derive(lambda files: validate_events(files.lines(), args.strict)[1])


@command(
    "convert", "period", "archives", "out", "--host", "--kinds", "--no-gzip", "--strict"
)
def _convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a day, month or year of archives to flat CSV files and count rejected records."""
    source = archives.resolve_source(spark, args.archives, args.host or args.archives)
    output = convert.convert_period(
        spark,
        args.period,
        source,
        args.out,
        strict=args.strict,
        **_csv_options_from_args(args),
    )
    return output.rejects().groupBy("day", "reason").count().orderBy("day", "reason")


@command("convert-files", "archives", "out", "batch", "--kinds", "--no-gzip")
def _convert_files(spark: SparkSession, args: Namespace) -> None:
    """Convert JSON Lines from a file, directory or glob to CSV, regardless of file naming."""
    convert.convert_files(
        spark, args.archives, args.out, args.batch, **_csv_options_from_args(args)
    )


@command("convert-each", "paths", "--out", "--kinds", "--no-gzip")
def _convert_each(spark: SparkSession, args: Namespace) -> None:
    """Convert each JSON Lines file to CSV files named after the input."""
    convert.convert_each_file(
        spark, args.paths, args.out, **_csv_options_from_args(args)
    )


@command(
    "publish", "archives", "out", *CALENDAR_ARGS, "--resume", "--kinds", "--no-gzip"
)
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert days with all 24 hourly archives present and valid, and report each day's status."""
    report = publish.publish_complete_days(
        spark,
        args.archives,
        args.out,
        _period_from_args(args),
        resume=args.resume,
        **_csv_options_from_args(args),
    )
    return report.orderBy("day")


@command("fetch", "out", "urls", "--local-folder", "--batch", "--kinds", "--no-gzip")
def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download and convert archives from URLs."""
    return convert.convert_addresses(
        spark,
        args.urls,
        args.out,
        local_folder=args.local_folder,
        batch=args.batch,
        **_csv_options_from_args(args),
    )


@command("route", "archives", "out")
def _route(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all archives directly to one Parquet table per event kind."""
    return route.route_events(spark, args.archives, args.out).groupBy("kind").count()


@command("scan", "files", "--filter")
def _scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the flat files that a push import would load or skip."""
    return flat_files.scan_dataset(spark, args.files, args.filter)


@command("check", "files", "--filter")
def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the lines in push files that would fail validation on load."""
    source = flat_files.open_flat_files(spark, args.files, args.filter)
    return source.derive(
        lambda files: split_records(
            parse_records(flat_files.read_lines_by_kind(files))
        )[1]
    )


@command("create", "table", *LAYOUT_ARGS)
def _create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty push table if it does not exist."""
    load.create_table(spark, args.table, _layout_from_args(args))


@command("import", "files", "table", "--filter", "--lenient", "--resume")
def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append push files to a table and report each file's status."""
    table = Table.open(spark, args.table)
    return load.import_files(
        table, args.files, args.filter, lenient=args.lenient, resume=args.resume
    )


@command("finish", "table")
def _finish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's small files and compute its statistics."""
    return upkeep.optimize_table(Table.open(spark, args.table))


@command("statistics", "table")
def _statistics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a table's column statistics, recomputing them only if missing or stale."""
    table = Table.open(spark, args.table)
    stored_stats = table.statistics()
    return upkeep.analyze_table(table) if stored_stats is None else stored_stats


@command("estimate", "table", "start", "end")
def _estimate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate the row count for a time range using only an optimized table's statistics."""
    return upkeep.estimate_rows_between(
        Table.open(spark, args.table), args.start, args.end
    )


@command("expire", "table", "summary", "horizon")
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Roll up expired monthly partitions to daily totals. `unused` then lists their directories."""
    retention.expire_old_months(
        Table.open(spark, args.table), args.summary, args.horizon
    )


@command("rebuild", "files", "table", "--filter", "--lenient", *LAYOUT_ARGS)
def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild a table from scratch: create, import and optimize."""
    table = load.rebuild_table(
        spark,
        args.files,
        _layout_from_args(args),
        args.filter,
        args.table,
        lenient=args.lenient,
    )
    return load.get_latest_file_reports(table)


@command("import-events", "files", "out", "--filter")
def _import_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append push and issue files to the push_event and issue_event tables."""
    return load.load_event_tables(spark, args.files, args.out, args.filter)


@command("merge", "files", "table", "--filter")
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert push files into a table by event id."""
    outcomes = repair.merge_pushes(
        Table.open(spark, args.table), args.files, args.filter
    )
    return outcomes.groupBy("outcome").count()


@command("dedup", "table", "out", *LAYOUT_ARGS)
def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of a table deduplicated by event id."""
    repair.dedup_pushes(
        Table.open(spark, args.table).read(), args.out, _layout_from_args(args)
    )


@command("reconcile", "files", "table", "--filter")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show daily counts of pushes found only in the files, only in the table, or in both."""
    push_df = Table.open(spark, args.table).read()
    return repair.reconcile(push_df, args.files, args.filter).orderBy("day")


@command("workload", "table", "--indexes", *WORKLOAD_ARGS)
def _workload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the seven standard queries."""
    source = (
        _read_push_table(spark, args) if args.indexes else Table.open(spark, args.table)
    )
    return workload.run_workload(source, _workload_from_args(args))


@command("compare", "table", "out", "--indexes", *WORKLOAD_ARGS)
def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a table in five layouts and run the standard queries on each."""
    tables = compare.write_layouts(_read_push_table(spark, args), args.out)
    return compare.compare_query_results(tables, _workload_from_args(args))


@command("sql", "table", "statement", "--indexes", "--also")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query."""
    extra_tables = {
        name: Table.open(spark, path).read() for name, path in args.also or ()
    }
    return workload.run_sql(
        _read_push_table(spark, args), args.statement, **extra_tables
    )


@command("preview", "table", "--limit", "--indexes")
def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a few rows to confirm that a table is readable."""
    return workload.preview(_read_push_table(spark, args), args.limit)


@command("stream", "job", "files", "out", "--every", "--batch-bytes", "--free")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output as push files arrive in a directory."""
    lines = stream_push_files(spark, args.files, max_bytes=args.batch_bytes)
    query = FEED_JOBS[args.job](lines, args.out, args.every)
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(CLEANUP_INTERVAL_SECONDS)
        if args.free:
            Store(spark, args.out).free_unused()


@command("backfill", "files", "out", "--batch-bytes")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill monthly indexes from push files, resuming where the previous run stopped."""
    lines = stream_push_files(spark, args.files, max_bytes=args.batch_bytes)
    ingest.stream_backfill(lines, args.out).awaitTermination()


@command("stream-archives", "archives", "out", "--every", "--batch-bytes")
def _stream_archives(spark: SparkSession, args: Namespace) -> None:
    """Flatten hourly archives as they arrive in a directory."""
    lines = stream_archives(spark, args.archives, args.batch_bytes)
    ingest.stream_convert_archives(lines, args.out, args.every).awaitTermination()


@command("query", "name", "data_dir")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    return all_queries()[args.name](spark, args.data_dir)


@command("rejects", "out")
def _rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the quarantined lines for a table or conversion."""
    return Store(spark, args.out).section(REJECTS)


@command("unused", "out")
def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the directories that a table or output no longer references."""
    for directory in Store(spark, args.out).unused_writes():
        print(directory)


def _period_from_args(args: Namespace) -> Period:
    return Period.of(args.year, args.month, args.day)


def _csv_options_from_args(args: Namespace) -> dict:
    kind_options = {"kinds": [KINDS[name] for name in args.kinds]} if args.kinds else {}
    return {"gzip": args.gzip, **kind_options}


def _layout_from_args(args: Namespace) -> Layout:
    return find_layout(
        args.layout,
        codec=args.codec or LAYOUTS[args.layout].codec,
        chunk_seconds=args.chunk_days * DAY_SECONDS,
        months=args.months,
    )


def _workload_from_args(args: Namespace) -> workload.Workload:
    return workload.Workload(args.login, args.owner or args.login, *args.between)


def _read_push_table(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.indexes:
        return read_indexes(spark, args.table, args.indexes)
    return Table.open(spark, args.table).read()
