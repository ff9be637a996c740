"""Tests for parsing flat CSV records into typed columns.

All input built here, including deliberately corrupted data, is synthetic.
"""

import pytest

from eventlake.operators.records import parse_records, split_records
from eventlake.schemas import PULL_REQUEST, PUSH
from tests.brute_force import typed_push
from tests.samples import (
    make_table_df,
    corrupt_lines,
    push_line,
    make_edge_case_push_lines,
)
from tests.support import assert_same_rows


def make_flat_lines_df(spark, lines: list[str]):
    return make_table_df(
        spark, "flat_lines", [(n, "file", line) for n, line in enumerate(lines)]
    )


def test_valid_and_rejected_rows_match_python_reference_for_every_line(spark):
    valid_lines = [
        push_line(1),
        push_line(2, quoted=False, created_at="2016-02-29 23:59:59-11:30"),
    ]
    lines = make_edge_case_push_lines() + corrupt_lines(valid_lines, 20_000)
    expected = list(enumerate(map(typed_push, lines)))
    valid_df, rejected_df = split_records(
        parse_records(make_flat_lines_df(spark, lines))
    )
    assert_same_rows(
        valid_df.select("line_id", *PUSH.columns),
        [(n, *values) for n, values in expected if isinstance(values, tuple)],
    )
    assert_same_rows(
        rejected_df.select("line_id", "line", "reason"),
        [(n, lines[n], reason) for n, reason in expected if isinstance(reason, str)],
    )


def test_only_optional_columns_may_be_empty(spark):
    lines = [
        push_line(1, size='""'),
        push_line(2, size=" "),
        push_line(3, distinct_size=""),
    ]
    parsed_df = parse_records(make_flat_lines_df(spark, lines), optional=["size"])
    reasons = dict(parsed_df.select("id", "reason").collect())
    assert reasons == {1: None, 2: "bad_number", 3: "bad_number"}


def test_parse_records_rejects_event_types_with_quoted_json(spark):
    with pytest.raises(ValueError, match="read_flat_csv"):
        parse_records(make_flat_lines_df(spark, []), PULL_REQUEST)
