"""Parse JSON lines and validate them against a declared schema (see ``eventlake.schemas``).

``from_json`` is fast, but it cannot distinguish a missing key from a null value, and it coerces any
value into a string field. A ``VARIANT`` preserves both distinctions at several times the cost.
``fast_parse`` and ``definitely_conforms`` are therefore the fast path for unambiguous lines, and
``exact_parse`` and ``conforms`` are the fallback for the few that remain.

Both Spark parsers stop after the first value and ignore the rest. To detect trailing content, each
line is wrapped as ``[line, hash of line]`` and the second parsed element must match the hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schemas import DIGITS, OPEN_OBJECT, STRING

JsonSchema = str | list | dict

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxStringLen": str(2**31 - 1),
}
# The variant parser rejects longer strings, and the limit is not configurable.
_MAX_VARIANT_STRING_CHARS = 20_000_000
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""
_STRING_PREFIX_PATTERN = (
    rf'("{_JSON_CHAR_PATTERN}{{0,1000}}+){_JSON_CHAR_PATTERN}*+("?)'
)
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?(?:\d{19}|\d++[.eE])"
# Matches objects, arrays, booleans and numbers that from_json has coerced to strings.
# Expects a NUL delimiter on both sides of each value.
_AMBIGUOUS_STRING_PATTERN = r'\x00(?:[{\[]|(?:true|false|-?(?:0|[1-9]\d*+)(?:[.eE][-+\deE]*+)?|"?-?Infinity"?)\x00)'


def to_spark_type(schema: JsonSchema) -> str:
    """Convert a JSON schema to a Spark DDL type string."""
    if isinstance(schema, list):
        return f"array<{to_spark_type(schema[0])}>"
    if isinstance(schema, dict):
        fields = (
            f"`{name}`: {to_spark_type(field)}"
            for name, field, _ in _iter_fields(schema)
        )
        return f"struct<{', '.join(fields)}>"
    return "variant" if schema in (DIGITS, OPEN_OBJECT) else schema


def merge_shapes(left: JsonSchema, right: JsonSchema) -> JsonSchema:
    """Recursively merge the fields of two schemas."""
    if not isinstance(left, dict):
        return left
    return {
        **right,
        **{
            key: merge_shapes(field, right.get(key, field))
            for key, field in left.items()
        },
    }


def fast_parse(line: Column, schema: dict) -> Column:
    """Parse with ``from_json``. Store the result in a column for ``extract_parsed_struct``."""
    wrapped = F.concat(
        F.lit('{"pair":['), line, F.lit(',{"":'), _line_hash(line), F.lit("}]}")
    )
    wrapper_ddl = to_spark_type({"pair": [{**schema, "": STRING}], "fault": STRING})
    return F.from_json(wrapped, wrapper_ddl, _STRICT_JSON_OPTIONS)


def extract_parsed_struct(parsed: Column, line: Column, schema: dict) -> Column:
    """Return the line as a struct, or null unless it parsed cleanly as a single JSON object.

    Oversized lines (see ``is_oversized``) always return a best-effort result and must be validated
    with ``conforms``.
    """
    value = F.get(parsed["pair"], 0)
    sentinel = F.get(parsed["pair"], 1)
    is_fully_parsed = parsed["fault"].isNull() & (sentinel[""] == _line_hash(line))
    record = F.struct(*[value[name].alias(name) for name, _, _ in _iter_fields(schema)])
    return F.when(is_fully_parsed | is_oversized(line), record)


def definitely_conforms(value: Column, schema: JsonSchema) -> Column:
    """Check whether an ``extract_parsed_struct`` result is guaranteed to match the schema.

    True if no required field is null and no string could have been coerced from another type.
    False or null is inconclusive.
    """
    checks, string_cols = [], []
    _collect_conformance_checks(value, schema, False, checks, string_cols)
    if string_cols:
        joined = F.concat_ws("\0", F.lit(""), *string_cols, F.lit(""))
        checks.append(~joined.rlike(_AMBIGUOUS_STRING_PATTERN))
    return reduce(and_, checks)


def is_oversized(line: Column) -> Column:
    """Check whether a line may contain a string that exceeds the variant parser's limit."""
    return F.octet_length(line) > _MAX_VARIANT_STRING_CHARS


def exact_parse(line: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the line parsed as a variant (null unless it is exactly one JSON value).

    Oversized lines (see ``is_oversized``) keep their structure, but long strings are truncated.
    Read their values from ``extract_parsed_struct`` instead.
    """
    truncated = F.regexp_replace(line, _STRING_PREFIX_PATTERN, "$1$2")
    text = F.when(is_oversized(line), truncated).otherwise(line)
    wrapped = F.concat(F.lit("["), text, F.lit(","), _line_hash(line), F.lit("]"))

    def unwrap(pair: Column) -> Column:
        is_fully_parsed = F.try_variant_get(pair, "$[1]", "string") == _line_hash(line)
        return F.when(is_fully_parsed, F.try_variant_get(pair, "$[0]", "variant"))

    # Transforming a single-element array binds the value to a variable, so it is evaluated once.
    return F.transform(F.transform(F.array(F.try_parse_json(wrapped)), unwrap), func)[0]


def to_exact_json(value: Column, line: Column, path: str) -> Column:
    """Serialize a variant parsed from ``path`` in ``line`` to JSON, preserving numeric precision.

    Variants round long and fractional numbers. Lines that may contain them are reparsed with their
    numbers temporarily encoded as tagged strings.
    """
    tag = F.concat(F.lit('"'), _line_hash(line), F.lit(":"))
    wrapped = F.regexp_replace(
        line, _NEXT_NUMBER_PATTERN, F.concat(F.lit("$1"), tag, F.lit('$2"'))
    )
    tagged_json = F.get_json_object(wrapped, path)
    exact_json = F.regexp_replace(tagged_json, F.concat(tag, F.lit('([^"]*)"')), "$1")
    may_lose_precision = value.isNotNull() & line.rlike(_INEXACT_NUMBER_PATTERN)
    return F.coalesce(F.when(may_lose_precision, exact_json), value.cast("string"))


def is_object(document: Column, path: str = "$") -> Column:
    """Check whether a variant has a JSON object at ``path``."""
    return F.try_variant_get(document, path, "struct<>").isNotNull()


def conforms(document: Column, schema: JsonSchema, path: str = "$") -> Column:
    """Check whether the variant value at ``path`` matches the schema. Never returns null."""
    if schema == OPEN_OBJECT:
        return is_object(document, path)
    if isinstance(schema, str):
        actual = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
        return actual.isin(STRING if schema == DIGITS else schema, "VOID").eqNullSafe(
            True
        )
    if isinstance(schema, list):
        elements = F.try_variant_get(document, path, "array<variant>")
        return F.forall(
            elements, lambda element: conforms(element, schema[0])
        ).eqNullSafe(True)

    checks = [is_object(document, path)] if _all_optional(schema) else []
    for name, field, optional in _iter_fields(schema):
        check = conforms(document, field, f"{path}.{name}")
        if optional:
            actual = F.try_variant_get(document, f"{path}.{name}", "variant")
            check |= actual.isNull() | F.is_variant_null(actual)
        checks.append(check)
    return reduce(and_, checks)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def _iter_fields(schema: dict) -> Iterator[tuple[str, JsonSchema, bool]]:
    return (
        (key.removesuffix("?"), field, key.endswith("?"))
        for key, field in schema.items()
    )


def _all_optional(schema: dict) -> bool:
    """Check whether all fields are optional. A required field implies its parent is an object."""
    return all(optional for _, _, optional in _iter_fields(schema))


def _collect_conformance_checks(
    value: Column,
    schema: JsonSchema,
    optional: bool,
    checks: list[Column],
    string_cols: list[Column],
) -> None:
    if isinstance(schema, dict):
        if not optional and _all_optional(schema):
            checks.append(value.isNotNull())
        for name, field, field_optional in _iter_fields(schema):
            _collect_conformance_checks(
                value[name], field, field_optional, checks, string_cols
            )
    elif isinstance(schema, list):
        checks.append(
            F.forall(value, lambda element: definitely_conforms(element, schema[0]))
        )
    elif schema in (DIGITS, OPEN_OBJECT):
        check = (
            F.schema_of_variant(value) == STRING
            if schema == DIGITS
            else is_object(value)
        )
        checks.append(check | value.isNull() if optional else check)
    else:
        if not optional:
            checks.append(value.isNotNull())
        if schema == STRING:
            string_cols.append(value)
