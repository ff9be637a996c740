"""DuckDB reference SQL that defines each query's expected result independently of Spark."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
# SQL that computes the exact values for the queries that return estimates.
EXACT_FOLDER = SQL_FOLDER / "exact"

# CTEs in ``sql/shared`` that any statement may reference. Each may depend on earlier entries.
SHARED_RELATIONS = (
    "checked_events",
    "valid_events",
    "flat_envelopes",
    "flat_kinds",
    "csv_fields",
    "checked_pushes",
    "filed_pushes",
    "loadable_pushes",
    "feed_pushes",
    "archive_days",
    "workload_answers",
)


def load_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load each ``<query>.sql`` in a folder and prepend the shared CTEs it depends on."""
    return {
        path.stem: _prepend_shared_ctes(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }


def _prepend_shared_ctes(statement: str) -> str:
    ctes: list[str] = []
    for name in reversed(SHARED_RELATIONS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            body = (SQL_FOLDER / "shared" / f"{name}.sql").read_text()
            ctes.insert(0, f"{name} AS (\n{body})")
    # A first line such as "-- archive_lines: rough_lines" aliases the second table as the first.
    if alias_match := re.match(r"-- (\w+): (\w+)\n", statement):
        ctes.insert(0, "{} AS (FROM {})".format(*alias_match.groups()))
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
