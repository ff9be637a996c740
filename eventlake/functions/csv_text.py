"""CSV formatting and parsing for flat rows: comma-delimited, no header, double-quoted strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlake.schemas import Field, FieldType

_FIELD_PATTERN = r'(?:"[^",]*+"|[^",]*+)'


def format_csv_record(fields: Sequence[Field]) -> Column:
    """Format flat columns as a CSV record with quoted strings and unquoted numbers.

    Spark's CSV writer quotes either every value or only those that need it, and supports one schema
    per write. Formatting records here lets a single write include every event kind.
    """
    return F.concat_ws(",", *[_format_field(field) for field in fields])


def _format_field(field: Field) -> Column:
    value, quote = F.col(field.name), F.lit('"')
    if field.flat_type != StringType():
        return F.coalesce(value.cast("string"), F.lit(""))
    if field.form is FieldType.OBJECT:
        value = F.replace(value, quote, F.lit('""'))
    return F.concat(quote, value, quote)


def split_fields(line: Column, count: int) -> Column:
    """Split a line into ``count`` unquoted fields; null on a count mismatch or embedded quote."""
    well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z"
    )
    return F.when(well_formed, F.split(F.replace(line, F.lit('"')), ","))


def field_count(record: Column) -> Column:
    """Count the fields in a CSV record, ignoring commas inside quotes."""
    return F.regexp_count(F.regexp_replace(record, '"[^"]*"', ""), F.lit(",")) + 1
