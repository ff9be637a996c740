"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlake.queries import (
    conversions,
    events,
    insights,
    loads,
    streams,
    upkeep,
    workload,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in the query modules that takes a ``data_dir``."""
    return {
        name: function
        for module in (workload, events, conversions, loads, upkeep, streams, insights)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
