"""Parse archive lines and split them into valid events and rejects."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json_shapes as shapes
from eventlake.functions.times import parse_event_time
from eventlake.operators.frames import expand_struct_once
from eventlake.schemas import ENVELOPE_SHAPE, PAYLOAD_SHAPES

REJECT_COLUMNS = ("line_id", "file_name", "reason", "line")


class InvalidInput(ValueError):
    """Raised in strict mode when a line is invalid or an archive is missing."""


def event_time() -> Column:
    """Return the timestamp of the parsed ``event``, or null if it cannot be parsed."""
    return parse_event_time(F.col("event.created_at"))


def readable_line() -> Column:
    """Return ``line``, replacing invalid UTF-8 sequences if its ``reason`` is ``bad_encoding``."""
    line = F.col("line")
    return F.when(F.col("reason") == "bad_encoding", F.make_valid_utf8(line)).otherwise(
        line
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Add the parsed ``event`` struct and a reject ``reason``, which is null for valid events.

    Reject reasons, in order of precedence:

    * ``unreadable_file``: the row represents a file that could not be decompressed;
    * ``bad_encoding``: the line is not UTF-8; it is kept with replacement characters;
    * ``bad_json``: the line is not exactly one JSON object;
    * ``bad_envelope``: a key common to all events is missing or has the wrong type;
    * ``bad_payload``: a key required by the event type is missing or has the wrong type.

    ``event.id`` and a pull request's owners are variants; cast them to string to get their text.
    Supports both batch and streaming DataFrames.
    """
    return _parse_and_validate(lines, tuple(PAYLOAD_SHAPES))


def valid_events(lines: DataFrame, *types: str) -> DataFrame:
    """Return the valid events of the given types (all types by default), with their raw lines."""
    if not types:
        return parse_events(lines).filter(F.col("reason").isNull()).drop("reason")
    # Prefilter by substring, which is far cheaper than parsing. A matching line contains its
    # type name literally, unless the name is written with Unicode escapes.
    prefilters = [F.col("line").contains(text) for text in (*types, "\\u")]
    parsed = _parse_and_validate(lines.filter(reduce(or_, prefilters)), types)
    is_valid_match = F.col("reason").isNull() & F.col("event.type").isin(*types)
    return parsed.filter(is_valid_match).drop("reason")


def validate_events(
    lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid events and rejects. Rejects include the raw line and a reason."""
    parsed = parse_events(lines)
    rejects = parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    if strict:
        raise_on_rejects(rejects)
    return parsed.filter(F.col("reason").isNull()).drop("line", "reason"), rejects


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise ``InvalidInput`` with the file name and reason of one reject, if there are any."""
    first_reject = rejects.select("file_name", "reason").first()
    if first_reject:
        raise InvalidInput(
            f"invalid line in {first_reject.file_name}: {first_reject.reason}"
        )


def event_envelopes(events: DataFrame) -> DataFrame:
    """Select each event's envelope fields and source file name. Text is not sanitized."""
    return events.select(
        "file_name",
        F.col("event.id").cast("string").alias("id"),
        "event.type",
        F.col("event.actor.id").alias("actor_id"),
        F.col("event.actor.login").alias("actor_login"),
        F.col("event.repo.id").alias("repo_id"),
        F.col("event.repo.name").alias("repo_name"),
        event_time().alias("created_at"),
    )


def _parse_and_validate(lines: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Parse and validate the envelope of every line, and the payload of the given event types."""
    df = lines
    for step in _parse_steps(types):
        df = df.withColumn("parsed", step)
    return expand_struct_once(df, "parsed").withColumn("line", readable_line())


@cache
def _parse_steps(types: tuple[str, ...]) -> tuple[Column, ...]:
    """Build the successive expressions for column ``parsed``. Cached to avoid many JVM calls."""
    payloads = {name: PAYLOAD_SHAPES[name] for name in types if name in PAYLOAD_SHAPES}
    shape = {
        **ENVELOPE_SHAPE,
        "payload": reduce(shapes.merge_shapes, payloads.values(), {}),
    }
    line, parsed = F.col("line"), F.col("parsed")

    def check_payload(event_type: Column, conforms: Callable[[dict], Column]) -> Column:
        is_valid = F.when(event_type.isNull(), True)
        for name, payload_shape in payloads.items():
            is_valid = is_valid.when(event_type == name, conforms(payload_shape))
        return is_valid.otherwise(True)

    def validate(document: Column) -> Column:
        event_type = F.try_variant_get(document, "$.type", "string")
        payload_ok = check_payload(
            event_type, lambda s: shapes.conforms(document, s, "$.payload")
        )
        reason = (
            F.when(line.isNull(), "unreadable_file")
            .when(~F.is_valid_utf8(line), "bad_encoding")
            .when(~shapes.is_object(document), "bad_json")
            .when(~shapes.conforms(document, ENVELOPE_SHAPE), "bad_envelope")
            .when(~payload_ok, "bad_payload")
        )
        event = F.try_variant_get(document, "$", shapes.to_spark_type(shape))
        event = F.when(shapes.is_oversized(line), parsed).otherwise(event)
        return F.struct(event.alias("event"), reason.alias("reason"))

    is_definitely_valid = shapes.definitely_conforms(
        parsed, ENVELOPE_SHAPE
    ) & check_payload(
        parsed["type"], lambda s: shapes.definitely_conforms(parsed["payload"], s)
    )
    is_definitely_valid &= F.is_valid_utf8(line) & ~shapes.is_oversized(line)
    fast_path_result = F.struct(
        parsed.alias("event"), F.lit(None).cast("string").alias("reason")
    )
    return (
        shapes.fast_parse(line, shape),
        shapes.extract_parsed_struct(parsed, line, shape),
        F.when(is_definitely_valid, fast_path_result).otherwise(
            shapes.exact_parse(line, validate)
        ),
    )
