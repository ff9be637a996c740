"""Upsert, deduplicate and reconcile a push table after repeated or overlapping imports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import utc_day
from eventlake.operators.joins import join_lookup
from eventlake.operators.records import parse_records, split_records
from eventlake.plans.load import COPIES, validate_lines
from eventlake.schemas import PUSH
from eventlake.session import materialize, staged
from eventlake.sources.flat_files import FlatSource, read_lines_by_kind, open_flat_files
from eventlake.sources.line_files import LineFiles
from eventlake.storage.layouts import PLAIN, Layout
from eventlake.storage.table import Table

LAST_MERGE = "last_merge"


def merge_pushes(
    table: Table,
    source: FlatSource,
    pattern: str = "",
    latest_by: Sequence[str] = ("file_path", "line_id"),
) -> DataFrame:
    """Idempotently upsert push files by event id.

    For each id, the latest valid line by ``latest_by`` replaces all existing rows with that id.
    Invalid lines are quarantined individually. Only the partitions that lose or gain a row are
    rewritten, and all are committed atomically.

    Stores and returns each merged ``id`` with its ``outcome``: ``replaced`` or ``inserted``.
    """
    files = open_flat_files(table.spark, source, pattern)
    return files.read(lambda readable_files: _merge(table, readable_files, latest_by))


def _merge(table: Table, files: LineFiles, latest_by: Sequence[str]) -> DataFrame:
    with staged(
        validate_lines(read_lines_by_kind(files), table), "typed"
    ) as lines, table.change():
        table.quarantine(lines, only_new=True)
        latest_row = F.max_by(F.struct(*table.columns), F.struct(*latest_by)).alias(
            "winner"
        )
        latest = lines.filter(F.col("reason").isNull()).groupBy("id").agg(latest_row)
        upserts = materialize(
            table.layout.with_partition(latest.select("winner.*")), "winners"
        )

        # Read only ids and partition columns to find the matching rows.
        keys = ["id", *table.layout.partition_columns]
        matched = join_lookup(
            table.read().select(*keys), upserts, ["id"], "left_semi"
        ).distinct()
        matched = materialize(matched, "hits")
        affected_partitions = table.partitions_of(
            matched.unionByName(upserts.select(*keys))
        )
        unchanged = join_lookup(
            table.read(affected_partitions), matched, ["id"], "left_anti"
        )
        table.replace(unchanged.unionByName(upserts), affected_partitions)

        replaced = matched.select("id", F.lit("replaced").alias("outcome")).distinct()
        table.retire(LAST_MERGE)
        table.add(
            LAST_MERGE,
            upserts.select("id").join(replaced, "id", "left").fillna("inserted"),
        )
    return table.section(LAST_MERGE)


def deduplicate_by_id(pushes: DataFrame) -> DataFrame:
    """The least row of each id, by time and then by the other columns, and its ``copies``.

    A null size counts as greater than any number. The choice is an aggregate, so tasks shrink even
    a huge group of copies to one row before the shuffle.
    """
    sort_keys = [
        "created_at",
        "actor_id",
        "actor_login",
        "repo_id",
        "repo_name",
        "head",
        "before",
    ]
    for size_column in ("size", "distinct_size"):
        sort_keys += [
            F.col(size_column).isNull().alias(f"no_{size_column}"),
            size_column,
        ]
    first_row = F.min(F.struct(*sort_keys)).alias("least")
    copies = F.count("*").alias(COPIES)
    deduplicated = pushes.groupBy("id").agg(first_row, copies)
    return deduplicated.select("id", "least.*", COPIES).select(*PUSH.columns, COPIES)


def dedup_pushes(
    pushes: DataFrame, destination: str, layout: Layout | str = PLAIN
) -> DataFrame:
    """Write the result of ``deduplicate_by_id`` as a push table at ``destination``.

    Returns the stored rows, each with the original row count for its id in ``copies``.
    """
    table = Table.from_rows(deduplicate_by_id(pushes), destination, layout)
    return table.read().select(*table.columns)


def reconcile(pushes: DataFrame, source: FlatSource, pattern: str = "") -> DataFrame:
    """Per event ``day``, count the ids ``only_in_files``, ``only_in_table`` and ``in_both``."""

    def tag_source(df: DataFrame, in_files: bool) -> DataFrame:
        return df.select(
            "id", utc_day("created_at").alias("day"), F.lit(in_files).alias("filed")
        )

    def read_valid_keys(files: LineFiles) -> DataFrame:
        return tag_source(
            split_records(parse_records(read_lines_by_kind(files)))[0], True
        )

    file_keys = open_flat_files(pushes.sparkSession, source, pattern).derive(
        read_valid_keys
    )
    grouped = file_keys.unionByName(tag_source(pushes, False)).groupBy("day", "id")
    presence = grouped.agg(
        F.max("filed").alias("in_files"), (~F.min("filed")).alias("in_table")
    )
    return presence.groupBy("day").agg(
        F.count_if(~F.col("in_table")).alias("only_in_files"),
        F.count_if(~F.col("in_files")).alias("only_in_table"),
        F.count_if(F.col("in_files") & F.col("in_table")).alias("in_both"),
    )
