"""Tests for converting archive folders and URLs to CSV files and Parquet tables.

All input generated here, including deliberately corrupted input, is synthetic test data.
"""

import csv
import gzip
from datetime import date
from pathlib import Path

import pytest

from eventlake import schemas
from eventlake.operators.events import InvalidInput
from eventlake.operators.flatten import flatten
from eventlake.plans import convert, load, publish, route
from eventlake.queries.conversions import convert_remote_archives
from eventlake.session import settings
from eventlake.sources import remote
from eventlake.sources.calendar import Period
from eventlake.sources.flat_files import read_flat_csv
from eventlake.storage import files
from eventlake.storage.flat_output import FlatOutput
from eventlake.storage.layouts import find_layout
from tests.brute_force import get_reject_reason, summarize_response
from tests.samples import (
    make_archive_df,
    digest,
    event_line,
    generate_mutated_lines,
    make_edge_case_lines,
    write_daily_archives,
    write_lines,
)
from tests.support import assert_same_rows, run_duckdb, get_sample_dir

PUSH_LINE = event_line("PushEvent")
WATCH_LINE = event_line("WatchEvent")
SEPTEMBER = Period.of(2018, 9)


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "archives"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def list_output_files(output: FlatOutput, kind: str) -> list[Path]:
    return [
        file for folder in output.paths(kind) for file in Path(folder).glob("2018-*")
    ]


def count_rows_per_partition(spark, output_dir: str) -> dict:
    counts_df = FlatOutput(spark, output_dir).records().groupBy("day", "kind").count()
    return {(day, kind): count for day, kind, count in counts_df.collect()}


def test_csv_round_trip_preserves_all_event_kinds(spark, source, out):
    lines = [*generate_mutated_lines(), *make_edge_case_lines()]
    write_daily_archives(source, "2018-09-19", lines)
    kinds = list(schemas.KINDS.values())
    output = convert.convert_day(spark, "2018-09-19", str(source), out, kinds=kinds)

    csv.field_size_limit(1 << 20)
    for kind in kinds:
        expected = flatten(make_archive_df(spark, lines), kind, keep=()).collect()
        assert_same_rows(read_flat_csv(spark, output.paths(kind.name), kind), expected)
        (file,) = list_output_files(output, kind.name)
        with gzip.open(file, "rt", encoding="utf-8", newline="") as csv_file:
            text_rows = [
                ["" if value is None else str(value) for value in row]
                for row in expected
            ]
            assert_same_rows(list(csv.reader(csv_file)), text_rows)
    rejected = [
        (get_reject_reason(line), line) for line in lines if get_reject_reason(line)
    ]
    assert_same_rows(output.rejects().select("reason", "line"), rejected)


def test_uncompressed_csv_quotes_only_strings_and_uses_crlf(spark, source, out):
    write_daily_archives(
        source,
        "2018-09-19",
        [event_line("WatchEvent", actor={"id": None, "login": " é,"})],
    )
    output = convert.convert_day(spark, "2018-09-19", str(source), out, gzip=False)
    (file,) = list_output_files(output, "watchevent")
    assert file.suffix == ".csv" and "/month=2018-09/day=2018-09-19/" in str(file)
    assert (
        file.read_bytes()
        == '"101",," é ",5,"ann/tools","2018-09-19T10:00:00Z"\r\n'.encode()
    )
    assert output.paths("pushevent") == []


def test_rerun_overwrites_only_its_day_partitions(spark, source, out):
    for day in ("2018-08-31", "2018-09-01", "2018-09-30"):
        write_daily_archives(source, day, [WATCH_LINE], hours=[5])
    for month in ("2018-08", "2018-09", "2018-09"):
        convert.convert_month(spark, month, str(source), out)
    write_daily_archives(source, "2018-09-01", [event_line("ForkEvent")], hours=[5])
    convert.convert_day(spark, "2018-09-01", str(source), out)
    assert count_rows_per_partition(spark, out) == {
        ("2018-08-31", "watchevent"): 1,
        ("2018-09-01", "forkevent"): 1,
        ("2018-09-30", "watchevent"): 1,
    }


def test_strict_conversion_raises_and_preserves_existing_output(spark, source, out):
    def convert_strict():
        convert.convert_day(spark, "2018-09-19", str(source), out, strict=True)

    write_daily_archives(source, "2018-09-19", [WATCH_LINE], hours=range(23))
    with pytest.raises(InvalidInput, match="missing archive 2018-09-19-23.json.gz"):
        convert_strict()
    write_daily_archives(source, "2018-09-19", [], hours=[23])
    convert_strict()
    write_daily_archives(source, "2018-09-19", [WATCH_LINE, "{"], hours=[23])
    with pytest.raises(InvalidInput, match="2018-09-19-23.json.gz: bad_json"):
        convert_strict()
    assert count_rows_per_partition(spark, out) == {("2018-09-19", "watchevent"): 1}


def test_converts_arbitrary_files_as_named_batch(spark, source, out):
    write_lines(source / "a.json", [WATCH_LINE])
    write_lines(source / "b.json.gz", [WATCH_LINE, "{"])
    for batch, pattern in [("one", "*.json*"), ("both", "*.json*"), ("one", "a.json")]:
        output = convert.convert_files(spark, f"{source}/{pattern}", out, batch)
    assert dict(output.records().groupBy("batch").count().collect()) == {
        "one": 1,
        "both": 2,
    }
    assert [row.batch for row in output.rejects().collect()] == ["both"]
    with pytest.raises(ValueError, match="other columns"):
        convert.convert_day(spark, "2018-09-19", str(source), out)
    with pytest.raises(ValueError, match="batch name"):
        convert.convert_files(spark, str(source), out, "../up")


def test_converted_files_can_be_imported(spark, source, out, tmp_path):
    write_daily_archives(source, "2018-09-19", [PUSH_LINE, WATCH_LINE])
    write_daily_archives(source, "2018-09-20", [PUSH_LINE])
    convert.convert_month(spark, "2018-09", str(source), out)
    table = load.create_table(spark, str(tmp_path / "push"), "file_month")
    report_df = load.import_files(table, out, "09-19")
    assert dict(report_df.select("file_path", "status").collect()) == {
        "2018-09/2018-09-19/2018-09-19_pushevent.csv.gz": "loaded",
        "2018-09/2018-09-19/2018-09-19_push_commit.csv.gz": "skipped",
        "2018-09/2018-09-19/2018-09-19_watchevent.csv.gz": "skipped",
    }
    stored_df = table.read().select("id", "head", "distinct_size", "file_partition")
    assert_same_rows(stored_df, [(101, digest("head"), 1, "push_y2018m09")])


@pytest.fixture
def mixed_days(source) -> str:
    """Write days 1 to 5: complete, missing an hour, with a blank line, corrupt gzip, and empty."""
    write_daily_archives(source, "2018-09-01", [PUSH_LINE, PUSH_LINE, WATCH_LINE])
    write_daily_archives(source, "2018-09-02", [PUSH_LINE], hours=range(23))
    write_daily_archives(source, "2018-09-03", [PUSH_LINE, ""])
    write_daily_archives(source, "2018-09-04", [PUSH_LINE] * 50)
    corrupt_file = source / "2018-09-04-0.json.gz"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-12])
    write_daily_archives(source, "2018-09-05", [])
    return str(source)


EXPECTED_MIXED_STATUSES = [
    (date(2018, 9, 1), 24, 0, "published", 2),
    (date(2018, 9, 2), 23, 0, "missing_archive", 0),
    (date(2018, 9, 3), 24, 1, "invalid_line", 0),
    (date(2018, 9, 4), 24, 1, "invalid_line", 0),
    (date(2018, 9, 5), 24, 0, "published", 0),
]


def test_publishes_only_complete_valid_days_idempotently(spark, mixed_days, out):
    for _ in range(2):
        report_df = publish.publish_complete_days(spark, mixed_days, out, SEPTEMBER)
        assert report_df.count() == 30
        assert_same_rows(
            report_df.filter("archives_found > 0").drop("run"), EXPECTED_MIXED_STATUSES
        )
        assert count_rows_per_partition(spark, out) == {("2018-09-01", "pushevent"): 2}
        rejects_df = FlatOutput(spark, out).rejects().select("day", "reason")
        assert_same_rows(
            rejects_df, [("2018-09-03", "bad_json"), ("2018-09-04", "unreadable_file")]
        )


def test_publishes_days_from_remote_source(spark, mixed_days, out, monkeypatch):
    # Use file:// URLs in place of HTTP URLs.
    download = remote.download
    monkeypatch.setattr(remote, "is_remote", lambda location: True)
    monkeypatch.setattr(remote, "download", lambda urls: download(urls, attempts=1))
    report_df = publish.publish_complete_days(
        spark, Path(mixed_days).as_uri(), out, SEPTEMBER
    )
    assert_same_rows(
        report_df.filter("archives_found > 0").drop("run"), EXPECTED_MIXED_STATUSES
    )


def test_interrupted_publish_commits_nothing_and_can_resume(
    spark, mixed_days, out, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    publish.publish_complete_days(spark, mixed_days, out, SEPTEMBER)
    committed_paths = FlatOutput(spark, out).paths("pushevent")
    write_daily_archives(Path(mixed_days), "2018-09-02", [PUSH_LINE], hours=[23])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", raise_interrupt)
        publish.publish_complete_days(spark, mixed_days, out, SEPTEMBER, resume=True)
    assert count_rows_per_partition(spark, out) == {("2018-09-01", "pushevent"): 2}

    report_df = publish.publish_complete_days(
        spark, mixed_days, out, SEPTEMBER, resume=True
    )
    assert report_df.count() == 28
    output = FlatOutput(spark, out)
    assert set(committed_paths) < set(output.paths("pushevent"))
    assert list(count_rows_per_partition(spark, out).values()) == [2, 2]
    first_run_by_day = {
        day.day: run for day, run in publish.published_days(output).collect()
    }
    assert first_run_by_day == {1: 1, 2: 2, 5: 1}


def test_failed_url_does_not_block_other_urls(spark, source, out):
    valid_url = write_lines(
        source / "good.json.gz", [PUSH_LINE, "{", WATCH_LINE]
    ).as_uri()
    missing_url = (source / "absent.json.gz").as_uri()
    for _ in range(2):
        report_df = convert.convert_addresses(
            spark, [valid_url, missing_url, "?", valid_url], out, attempts=1
        )
        expected_failures = [(url, "http_error", 0, 0, 0) for url in (missing_url, "?")]
        assert_same_rows(report_df, [(valid_url, "ok", 3, 1, 1), *expected_failures])
    output = FlatOutput(spark, out)
    assert read_flat_csv(spark, output.paths("pushevent"), schemas.PUSH).count() == 1
    assert_same_rows(output.rejects().drop("batch"), [(2, valid_url, "bad_json", "{")])


def test_resolves_urls_from_local_folder(spark, source, out):
    write_lines(source / "odd [1] +%41" / "a.json.gz", [PUSH_LINE])
    urls = ["https://host.invalid/a.json.gz", "https://host.invalid/b.json.gz"]
    report_df = convert.convert_addresses(
        spark, urls, out, local_folder=str(source), kinds=schemas.DEFAULT_KINDS
    )
    assert_same_rows(
        report_df, [(urls[0], "ok", 1, 0, 1), (urls[1], "http_error", 0, 0, 0)]
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_recorded_response_conversion_matches_python_reference(
    spark, awkward_dir, dataset
):
    data_dir = awkward_dir if dataset == "awkward" else get_sample_dir("sf0.01")
    query = "SELECT url, http_status, body FROM archive_replies ORDER BY fetched_at, reply_id"
    latest_by_url = {
        response[0]: response for response in run_duckdb(query, data_dir)[1]
    }
    expected = [summarize_response(*response) for response in latest_by_url.values()]
    assert {row[1] for row in expected} == {"ok", "http_error", "bad_body"}
    assert_same_rows(convert_remote_archives(spark, data_dir), expected)


def test_routed_tables_contain_all_columns_for_each_kind(spark, source, out):
    lines = [event_line(event_type) for event_type in schemas.PAYLOAD_SHAPES] + [
        WATCH_LINE,
        "{",
    ]
    write_lines(source / "any.json", lines)
    for _ in range(2):
        route.route_events(spark, str(source), out)
    routed = route.read_routed(spark, out)
    for kind in schemas.DEFAULT_KINDS:
        kind_df = (
            route.routed_table(routed, kind)
            .filter("month = '2018-09'")
            .select(*kind.columns)
        )
        assert (
            assert_same_rows(
                kind_df, flatten(make_archive_df(spark, lines), kind, keep=())
            )
            > 0
        )
    assert_same_rows(
        route.routed_rejects(routed).drop("line_id"), [("any.json", "bad_json", "{")]
    )


def test_pushes_violating_table_schema_are_quarantined(spark, source, out):
    invalid_lines = {
        "bad_number": event_line("PushEvent", payload__size=None),
        "bad_time": event_line("PushEvent", created_at="2018-09-19,10:00:00"),
        "bad_hash": event_line("PushEvent", payload__head="abc"),
        "bad_payload": event_line("PushEvent", payload__commits=None),
    }
    write_lines(source / "a.json.gz", [PUSH_LINE, WATCH_LINE, *invalid_lines.values()])
    table = load.create_table(spark, out)
    route.load_archives(table, str(source))
    assert table.read().count() == 1
    assert dict(table.rejects().select("reason", "line").collect()) == invalid_lines


def count_lines_by_name(folder: str | Path, pattern: str) -> dict[str, int]:
    """Count lines per matching gzip file, reading directly from disk as an external tool would."""
    matches = sorted(Path(folder).rglob(pattern))
    assert len({file.name for file in matches}) == len(matches)
    return {
        file.name: len(gzip.decompress(file.read_bytes()).splitlines())
        for file in matches
    }


def test_suffix_glob_finds_no_duplicate_rows_after_rerun(spark, source, tmp_path):
    out = str(tmp_path / "out[1]")
    write_daily_archives(source, "2018-09-19", [PUSH_LINE] * 3)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        convert.convert_day(spark, "2018-09-19", str(source), out)
    assert count_lines_by_name(out, "*pushevent.csv.gz") == {
        "2018-09-19_pushevent.csv.gz": 2,
        "2018-09-19.part2_pushevent.csv.gz": 1,
    }
    output = convert.convert_day(spark, "2018-09-19", str(source), out)
    assert count_lines_by_name(out, "*pushevent.csv.gz") == {
        "2018-09-19_pushevent.csv.gz": 3
    }
    assert (
        sum(
            count_lines_by_name(
                output.unused_writes()[-1], "2*pushevent*_replaced"
            ).values()
        )
        == 3
    )
    assert count_rows_per_partition(spark, out)["2018-09-19", "pushevent"] == 3


def test_duplicate_archives_in_backup_folder_are_ignored(spark, source, out, caplog):
    write_daily_archives(source, "2018-09-01", [PUSH_LINE])
    write_daily_archives(source / "1-backup", "2018-09-01", [PUSH_LINE] * 5)
    report_df = publish.publish_complete_days(
        spark, str(source), out, Period.of(2018, 9, 1)
    )
    assert report_df.select("archives_found", "pushes_written").collect() == [(24, 1)]
    assert caplog.text.count("1-backup") == 24


def test_invalid_utf8_rejects_only_affected_line(spark, source, out):
    write_daily_archives(
        source, "2018-09-19", [WATCH_LINE] * 100 + [WATCH_LINE.replace("ann", "\udce9")]
    )
    output = convert.convert_day(spark, "2018-09-19", str(source), out)
    assert count_rows_per_partition(spark, out) == {("2018-09-19", "watchevent"): 100}
    rejected = ("bad_encoding", WATCH_LINE.replace("ann", "\ufffd"))
    assert output.rejects().select("reason", "line").collect() == [rejected]


def test_convert_each_file_writes_next_to_input_and_supports_reruns(spark, source):
    inputs = {
        "a_1.json": [WATCH_LINE, "{"],
        "a_1.json.gz": [WATCH_LINE],
        "b [2].gz": [PUSH_LINE],
    }
    paths = [str(write_lines(source / name, lines)) for name, lines in inputs.items()]
    convert.convert_each_file(spark, paths)
    original_mtime = (source / "a_1_watchevent.csv.gz").stat().st_mtime_ns
    write_lines(source / "b [2].gz", [WATCH_LINE] * 3)
    (output,) = convert.convert_each_file(spark, paths[-1:])
    expected = {"a_1_watchevent.csv.gz": 2, "b [2]_watchevent.csv.gz": 3}
    assert count_lines_by_name(source, "*.csv.gz") == expected
    assert dict(output.records().groupBy("output_name").count().collect()) == expected
    assert (source / "a_1_watchevent.csv.gz").stat().st_mtime_ns == original_mtime
    assert output.rejects().select("file_name", "reason").collect() == [
        ("a_1.json", "bad_json")
    ]


def test_load_archives_rejects_rows_outside_partition_range(spark, source, out):
    in_range_line = event_line("PushEvent", created_at="2015-02-28T23:59:59Z")
    write_lines(source / "a.json.gz", [PUSH_LINE, in_range_line])
    table = load.create_table(
        spark, out, find_layout("monthly", months=["2015-01", "2015-02"])
    )
    route.load_archives(table, str(source))
    assert list(table.writes_per_partition()) == ["push_y2015m02"]
    assert table.rejects().select("reason", "line").collect() == [
        ("out_of_range", PUSH_LINE)
    ]
