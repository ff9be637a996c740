"""Run a text report on a directory of Parquet tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventlake.llm import queries
from eventlake.session import build_session

REPORTS = (
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.license_matches,
    queries.quality_rule_verdicts,
    queries.token_counts,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, reusing the active SparkSession if there is one."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m eventlake.llm", description=__doc__
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports[args.report](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
