"""Aggregate expressions shared by the queries that summarize stored partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    """Return ``count(*)`` aliased as ``row_count``."""
    return F.count("*").alias("row_count")


def time_span() -> list[Column]:
    """Return the minimum and maximum event time as ``first_at`` and ``last_at``."""
    return [F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")]
