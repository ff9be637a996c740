"""Event timestamp and date key expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?\z"
)
_LENGTH_WITHOUT_ZONE = len("YYYY-MM-DD hh:mm:ss")


def parse_event_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD``, ``T`` or a space, ``hh:mm:ss`` and an optional ``Z`` or ``±hh:mm``.

    Defaults to UTC if there is no offset. Returns null for other formats or invalid dates or times.
    """
    with_zone = F.when(
        F.length(text) == _LENGTH_WITHOUT_ZONE, F.concat(text, F.lit("Z"))
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), with_zone.otherwise(text).try_cast("timestamp")
    )


def instant(moment: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or ISO 8601 string. Naive values are UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((moment - _EPOCH) // timedelta(microseconds=1)))


def time_bucket(moment: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's half-open time bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(moment) / bucket_seconds)


def hour_of_day(moment: Column | str) -> Column:
    """Return the UTC hour of the day (0-23)."""
    return F.pmod(time_bucket(moment, HOUR_SECONDS), 24).cast("int")


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_seconds(time_bucket(moment, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(moment, DAY_SECONDS).cast("int"))


def utc_month(moment: Column | str) -> Column:
    """Return the first day of the month as a cheap grouping key. Format it with ``month_text``."""
    return F.trunc(utc_day(moment), "month")


def utc_text(moment: Column | str) -> Column:
    """Format a timestamp like ``2015-06-01 09:30:00``, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(moment), epoch).cast("string")


def month_text(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``, e.g. ``2015-06``."""
    # Avoid date_format, which converts through the session time zone.
    iso_date = (F.col(day) if isinstance(day, str) else day).cast("string")
    return F.substring(iso_date, 1, len("YYYY-MM"))


def month_key(day: Column | str) -> Column:
    """Return the integer month key for a date, e.g. ``201506``."""
    return F.year(day) * 100 + F.month(day)


def partition_name(day: Column | str) -> Column:
    """Return the monthly partition name for a date, e.g. ``push_y2015m06``."""
    return F.concat(F.lit("push_y"), F.translate(month_text(day), "-", "m"))


def index_name(day: Column | str) -> Column:
    """A date's month as ``push_2015.06``."""
    return F.concat(F.lit("push_"), F.translate(month_text(day), "-", "."))
