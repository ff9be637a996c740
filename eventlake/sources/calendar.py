"""Calendar periods and their expected hourly archives, named ``YYYY-MM-DD-H.json.gz``."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import DAY_SECONDS, HOUR_SECONDS

FIRST_YEAR = 2015
ARCHIVES_PER_DAY = 24

# The hour is not zero-padded.
_HOURLY_ARCHIVE = r"\A\d{4}-\d\d-\d\d-(?:1?\d|2[0-3])\.json\.gz\z"


def archive_day(file_name: Column) -> Column:
    """Extract the date from an hourly archive's file name, or return null for any other file."""
    day = F.substring(file_name, 1, len("YYYY-MM-DD")).try_cast("date")
    return F.when(file_name.rlike(_HOURLY_ARCHIVE), day)


@dataclass(frozen=True)
class Period:
    """The valid dates in a range of years, optionally filtered by month and day of month."""

    first_year: int
    last_year: int
    month: int | None = None
    day: int | None = None

    def __post_init__(self) -> None:
        valid_month = self.month is None or 1 <= self.month <= 12
        valid_day = self.day is None or 1 <= self.day <= 31
        if not (
            valid_month and valid_day and 1 <= self.first_year <= self.last_year <= 9999
        ):
            raise ValueError(f"no such period: {self}")

    @classmethod
    def of(
        cls, year: int | None = None, month: int | None = None, day: int | None = None
    ) -> Period:
        """Create a period. Omitted parts match all values; years default to 2015 to the present."""
        if year is None:
            return cls(FIRST_YEAR, datetime.now(timezone.utc).year, month, day)
        return cls(year, year, month, day)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period from ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``."""
        if not re.fullmatch(r"\d{4}(-\d\d){0,2}", text):
            raise ValueError(f"{text!r} is not YYYY, YYYY-MM or YYYY-MM-DD")
        return cls.of(*map(int, text.split("-")))

    def __contains__(self, day: date) -> bool:
        in_year_range = self.first_year <= day.year <= self.last_year
        return (
            in_year_range
            and self.month in (None, day.month)
            and self.day in (None, day.day)
        )

    def includes(self, day: Column) -> Column:
        """Return a predicate that matches dates in the period."""
        in_period = F.year(day).between(self.first_year, self.last_year)
        if self.month:
            in_period &= F.month(day) == self.month
        if self.day:
            in_period &= F.dayofmonth(day) == self.day
        return in_period

    def selects(self, file_name: Column) -> Column:
        """Return a predicate for the period's archives. The name range enables filter pushdown."""
        lower_bound = (
            f"{self.first_year:04d}-{self.month or 1:02d}-{self.day or 1:02d}-"
        )
        upper_bound = (
            f"{self.last_year:04d}-{self.month or 12:02d}-{self.day or 31:02d}-~"
        )
        return file_name.between(lower_bound, upper_bound) & self.includes(
            archive_day(file_name)
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``day`` in the period."""
        start_date = date(self.first_year, 1, 1)
        end_date = date(self.last_year, 12, 31)
        offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
        day = F.date_add(
            F.lit(start_date.isoformat()).cast("date"), F.col("id").cast("int")
        )
        return offsets.select(day.alias("day")).filter(self.includes(F.col("day")))

    def archives(self, spark: SparkSession) -> DataFrame:
        """Return ``file_name`` and ``hour_start`` for the 24 archives expected each day."""
        hours = F.explode(F.sequence(F.lit(0), F.lit(ARCHIVES_PER_DAY - 1))).alias(
            "hour"
        )
        start = (
            F.unix_date("day").cast("bigint") * DAY_SECONDS
            + F.col("hour") * HOUR_SECONDS
        )
        file_name = F.format_string(
            "%s-%d.json.gz", F.col("day").cast("string"), "hour"
        )
        return (
            self.days(spark)
            .select("day", hours)
            .select(
                file_name.alias("file_name"),
                F.timestamp_seconds(start).alias("hour_start"),
            )
        )


ALL_TIME = Period(1, 9999)
