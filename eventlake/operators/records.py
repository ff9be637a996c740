"""Cast flat rows to the table schema and assign reject reasons to invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.csv_text import split_fields
from eventlake.functions.text import decode_hash, whole_number
from eventlake.functions.times import parse_event_time
from eventlake.operators.events import parse_events, readable_line
from eventlake.operators.flatten import flat_value
from eventlake.operators.frames import expand_struct_once
from eventlake.schemas import PUSH, Field, FieldType, Kind

# Reject reasons in order of precedence, mapped to the field types they apply to.
TYPE_ERROR_FORMS = {
    "bad_number": (FieldType.ID, FieldType.NUMBER, FieldType.COUNT, FieldType.FLAG),
    "bad_time": (FieldType.TIME,),
    "bad_hash": (FieldType.HASH,),
}
LINE_REJECT_REASONS = (
    "unreadable_file",
    "bad_encoding",
    "bad_fields",
    *TYPE_ERROR_FORMS,
)


def parse_records(
    lines: DataFrame, kind: Kind = PUSH, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line`` by position into the typed columns of ``kind`` and add a reject ``reason``.

    Fields may be quoted or unquoted, and are never trimmed. Columns listed in ``optional`` may be
    empty, which yields null. The reason is null for a valid line, otherwise the first that applies:

    * ``unreadable_file``: the row represents a file that could not be decompressed;
    * ``bad_encoding``: the line is not UTF-8; it is kept with replacement characters;
    * ``bad_fields``: the field count is wrong, or a field contains a double quote;
    * ``bad_number``, ``bad_time``, ``bad_hash``: a field cannot be cast to its column's type.

    Supports both batch and streaming DataFrames.
    """
    if any(field.form is FieldType.OBJECT for field in kind.fields):
        raise ValueError(
            f"{kind.name} records hold quoted JSON; read them with read_flat_csv"
        )
    tokenized = lines.withColumn(
        "fields", split_fields(F.col("line"), len(kind.fields))
    )
    typed = expand_struct_once(
        tokenized.withColumn("typed", _typed_fields(kind)), "typed"
    )
    validated = typed.withColumn("reason", _line_reject_reason(kind, tuple(optional)))
    return validated.withColumn("line", readable_line()).drop("fields")


def split_records(parsed: DataFrame, kind: Kind = PUSH) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_records`` into typed rows and rejected lines."""
    is_valid = F.col("reason").isNull()
    return parsed.filter(is_valid).drop("line", "reason"), parsed.filter(
        ~is_valid
    ).drop(*kind.columns)


def nullify_valid_lines(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid rows. The raw text is large and only needed for rejects."""
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def typed_events(lines: DataFrame, kind: Kind = PUSH) -> DataFrame:
    """Like ``parse_records``, but for JSON archive lines. Text is sanitized as in CSV conversion.

    Invalid lines keep their original reject reason; valid events of other types are filtered out.
    """
    events = parse_events(lines)
    events = events.filter(
        F.col("reason").isNotNull() | (F.col("event.type") == kind.event_type)
    )

    def extract_typed_value(field: Field) -> Column:
        # Parse the raw value, since sanitizing can make a malformed timestamp look valid.
        if field.form in (FieldType.TIME, FieldType.HASH):
            return _cast_field(F.col(f"event.{field.path}"), field)
        value = flat_value("event", field)
        return (
            value if field.flat_type == field.table_type else _cast_field(value, field)
        )

    fields = F.struct(
        *[extract_typed_value(field).alias(field.name) for field in kind.fields]
    )
    typed = expand_struct_once(
        events.select(*lines.columns, "reason", fields.alias("typed")), "typed"
    )
    cast_failures = {field: F.col(field.name).isNull() for field in kind.fields}
    return typed.withColumn(
        "reason", F.coalesce("reason", _type_error_reason(cast_failures))
    )


def _cast_field(text: Column, field: Field) -> Column:
    if field.form is FieldType.TIME:
        return parse_event_time(text)
    if field.form is FieldType.HASH:
        return decode_hash(text)
    if field.form in TYPE_ERROR_FORMS["bad_number"]:
        return whole_number(text)
    return text


def _type_error_reason(cast_failures: Mapping[Field, Column]) -> Column:
    reasons = []
    for reason, field_types in TYPE_ERROR_FORMS.items():
        checks = [
            check for field, check in cast_failures.items() if field.form in field_types
        ]
        if checks:
            reasons.append(F.when(reduce(or_, checks), reason))
    return F.coalesce(*reasons)


@cache
def _typed_fields(kind: Kind) -> Column:
    fields = F.col("fields")
    return F.struct(
        *[_cast_field(fields[i], f).alias(f.name) for i, f in enumerate(kind.fields)]
    )


@cache
def _line_reject_reason(kind: Kind, optional: tuple[str, ...]) -> Column:
    cast_failures = {field: F.col(field.name).isNull() for field in kind.fields}
    for position, field in enumerate(kind.fields):
        if field.name in optional:
            cast_failures[field] &= F.col("fields")[position] != ""
    return (
        F.when(F.col("line").isNull(), "unreadable_file")
        .when(~F.is_valid_utf8("line"), "bad_encoding")
        .when(F.col("fields").isNull(), "bad_fields")
        .otherwise(_type_error_reason(cast_failures))
    )
