"""Flatten nested events into CSV-safe rows. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.csv_text import format_csv_record
from eventlake.functions.json_shapes import to_exact_json
from eventlake.functions.text import join_labels, sanitize_text
from eventlake.operators.events import event_time, parse_events, valid_events
from eventlake.schemas import (
    COMMIT,
    DEFAULT_KINDS,
    ENVELOPE_FIELDS,
    Field,
    FieldType,
    Kind,
)

REJECTED = "rejected"
DROPPED = "dropped"


def flat_value(source: str, field: Field) -> Column:
    """Extract ``field`` from struct column ``source`` as sanitized, non-null text or a number."""
    value = F.col(f"{source}.{field.path}")
    match field.form:
        case FieldType.NUMBER:
            return value
        case FieldType.COUNT:
            return F.coalesce(value, F.lit(0))
        case FieldType.FLAG:
            return value.cast("int")
        case FieldType.OBJECT:
            return F.coalesce(
                to_exact_json(value, F.col("line"), f"$.{field.path}"), F.lit("")
            )
        case FieldType.LABELS:
            return sanitize_text(join_labels(value["name"]))
        case FieldType.ID:
            return sanitize_text(value.cast("string"))
    return sanitize_text(value)


def flatten(
    lines: DataFrame, kind: Kind, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the flat rows for ``kind``, built from the valid events of its event type."""
    events = valid_events(lines, kind.event_type)
    if not kind.each:
        return events.select(*keep, *_flat_columns("event", kind.fields))
    entry = F.explode(f"event.{kind.each}").alias("entry")
    exploded = events.select(*keep, *_flat_columns("event", ENVELOPE_FIELDS), entry)
    return exploded.select("*", *_flat_columns("entry", kind.details)).drop("entry")


def route(lines: DataFrame, kinds: Sequence[Kind] = DEFAULT_KINDS) -> DataFrame:
    """Flatten all ``kinds`` in a single pass, tagging every line with its destination.

    Each line produces one row, and a push adds one row per commit. ``kind`` is the row's target
    table, ``rejected`` for an invalid line (with its ``reason`` and raw ``line``) or ``dropped``
    for a valid event of another type. The output has the other input columns, ``event_time``
    and the columns of all kinds; columns that do not apply to a row's kind are null.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    classified = parse_events(lines).withColumn("kind", _destination_kind(tuple(kinds)))
    flattened = classified.select(
        *passthrough_columns,
        "kind",
        "reason",
        F.when(F.col("kind") == REJECTED, F.col("line")).alias("line"),
        F.when(F.col("kind") != REJECTED, event_time()).alias("event_time"),
        *_flat_columns("event", ENVELOPE_FIELDS),
        *_detail_columns(tuple(kinds)),
    )
    return _explode_commits(flattened, kinds) if COMMIT in kinds else flattened


def csv_records(lines: DataFrame, kinds: Sequence[Kind] = DEFAULT_KINDS) -> DataFrame:
    """Apply ``route`` and serialize each row to a CSV ``record``, null if rejected or dropped."""
    record = _csv_record_by_kind(tuple(kinds)).alias("record")
    return route(lines, kinds).select(*lines.columns, "kind", "reason", record)


def _explode_commits(df: DataFrame, kinds: Sequence[Kind]) -> DataFrame:
    """Explode ``commit_list`` into one row per commit, preceded by the parent row."""
    entries = F.array_prepend("commit_list", F.lit(None))
    exploded = df.select("*", F.explode_outer(entries).alias("entry"))
    is_parent = F.col("entry").isNull()
    parents = [
        kind for kind in kinds if kind.event_type == COMMIT.event_type and not kind.each
    ]
    masked = {
        f.name: F.when(is_parent, F.col(f.name))
        for kind in parents
        for f in kind.details
    }
    kind = F.when(is_parent, F.col("kind")).otherwise(COMMIT.name)
    return (
        exploded.withColumns({"kind": kind, **masked})
        .select("*", *_flat_columns("entry", COMMIT.details))
        .drop("commit_list", "entry")
    )


# The expressions below are cached because building them takes hundreds of JVM calls.


@cache
def _flat_columns(source: str, fields: tuple[Field, ...]) -> tuple[Column, ...]:
    return tuple(flat_value(source, field).alias(field.name) for field in fields)


@cache
def _destination_kind(kinds: tuple[Kind, ...]) -> Column:
    destination = F.when(F.col("reason").isNotNull(), REJECTED)
    for kind in kinds:
        if not kind.each:
            destination = destination.when(
                F.col("event.type") == kind.event_type, kind.name
            )
    return destination.otherwise(DROPPED)


@cache
def _detail_columns(kinds: tuple[Kind, ...]) -> tuple[Column, ...]:
    kind_names_by_field: dict[Field, list[str]] = {}
    for kind in kinds:
        for field in () if kind.each else kind.details:
            kind_names_by_field.setdefault(field, []).append(kind.name)
    columns = [
        F.when(F.col("kind").isin(kind_names), flat_value("event", field)).alias(
            field.name
        )
        for field, kind_names in kind_names_by_field.items()
    ]
    if COMMIT in kinds:
        is_push = F.col("reason").isNull() & (F.col("event.type") == COMMIT.event_type)
        columns.append(
            F.when(is_push, F.col(f"event.{COMMIT.each}")).alias("commit_list")
        )
    return tuple(columns)


@cache
def _csv_record_by_kind(kinds: tuple[Kind, ...]) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == k.name, format_csv_record(k.fields)) for k in kinds]
    )
