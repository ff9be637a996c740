"""Tests for column expressions.

All input generated here, including deliberately corrupted input, is synthetic test data.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from eventlake.functions import csv_text, text, times
from tests.samples import SPECIAL_CHARS_TEXT
from tests.support import collect_rows, utc


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        results = [
            value
            for (value,) in collect_rows(input_df.select(expression(F.col("value"))))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_sanitize_text_replaces_each_unsafe_character_with_space(check):
    cases = {
        SPECIAL_CHARS_TEXT: " a b c d e f g h i j é\u2028😀 ",
        "a,b;c\r\n": "a b c  ",
        None: "",
    }
    check(text.sanitize_text, cases)


def test_labels_are_escaped_and_joined(check):
    cases = {("a;b", "c"): "a.,b;c", (): "", (None, "x", "x"): ";x;x"}
    check(text.join_labels, cases, "array<string>")


def test_whole_number_parses_only_ascii_int64(check):
    valid = {
        "0": 0,
        "-7": -7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["", "-", "+1", " 1", "1\n", "1.0", "1e3", "٣", str(2**63), None]
    check(text.whole_number, valid | dict.fromkeys(invalid))


def test_decode_hash_requires_exactly_40_hex_digits(check):
    invalid = [
        "abc",
        "zz" * 20,
        "a" * 39,
        "a" * 42,
        "a" * 40 + "\n",
        "é" * 20,
        "",
        None,
    ]
    check(text.decode_hash, {"aB" * 20: b"\xab" * 20} | dict.fromkeys(invalid))


def test_repo_owner_splits_on_last_or_first_slash(check):
    check(
        text.repo_owner,
        {"a/b": "a", "a/b/c": "a/b", "a": "", "/": "", "😀\n/é/": "😀\n/é"},
    )
    check(
        lambda name: text.repo_owner(name, "first"), {"a/b/c": "a", "a": "a", "/x": ""}
    )
    with pytest.raises(ValueError, match="unknown owner mode"):
        text.repo_owner(F.col("name"), "middle")


def test_only_ascii_letters_are_lowercased(check):
    check(text.ascii_lower, {"ÉmIL@İ.Example": "Émil@İ.example", None: None})


def test_parse_event_time_accepts_only_valid_timestamps(check):
    valid = {
        "2015-01-01T15:00:00-08:00": utc("2015-01-01T23:00"),
        "2015-01-01T15:00:00+18:00": utc("2014-12-31T21:00"),
        "2015-01-01T15:00:00-00:30": utc("2015-01-01T15:30"),
        "2016-02-29 15:00:00Z": utc("2016-02-29T15:00"),
        "2018-03-11 02:30:00": utc("2018-03-11T02:30"),
        "1500-01-01T00:00:00Z": utc("1500-01-01"),
    }
    invalid = [
        "2015-02-29T00:00:00Z",
        "2015-01-01T24:00:00Z",
        "2015-01-01T23:59:60Z",
        "2015-01-01T15:00:00+18:01",
        "2015-01-01T15:00:00+01:60",
        "2015-01-01T15:00:00+0100",
        "2015-01-01T15:00:00.0Z",
        "2015-01-01t15:00:00z",
        "2015-01-01T15:00:00Z\n",
        "0000-01-01T00:00:00Z",
        "2015-01-01",
        None,
    ]
    check(times.parse_event_time, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("key", "first_of_june", "before_epoch"),
    [
        (times.hour_of_day, 0, 23),
        (times.hour_start, utc("2015-06-01"), utc("1969-12-31T23:00")),
        (times.utc_day, date(2015, 6, 1), date(1969, 12, 31)),
        (times.utc_month, date(2015, 6, 1), date(1969, 12, 1)),
        (times.utc_text, "2015-06-01 00:10:00", "1969-12-31 23:59:59"),
    ],
)
def test_calendar_keys_are_in_utc(check, key, first_of_june, before_epoch):
    cases = {
        utc("2015-06-01T00:10"): first_of_june,
        utc("1969-12-31T23:59:59.9"): before_epoch,
    }
    check(key, cases, "timestamp")


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (times.month_text, "2018-12"),
        (times.month_key, 201812),
        (times.partition_name, "push_y2018m12"),
        (times.index_name, "push_2018.12"),
    ],
)
def test_month_formats(check, name, expected):
    check(name, {date(2018, 12, 31): expected}, "date")


def test_split_fields_strips_only_enclosing_quotes(check):
    valid = {'"a", b ,""': ("a", " b ", ""), ",,": ("", "", "")}
    invalid = [
        "a,b",
        "a,b,c,",
        '"a,b",c',
        '",b,c',
        'a"b,c,d',
        '"a" ,b,c',
        '"""",b,c',
        "",
    ]
    check(lambda line: csv_text.split_fields(line, 3), valid | dict.fromkeys(invalid))


def test_quoted_commas_do_not_count_as_separators(check):
    check(csv_text.field_count, {'"a",,"{""x"":1,""y"":2}"': 3, '""': 1})
