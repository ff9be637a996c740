"""Tests for calendar period selection, file sources and HTTP sources.

All input built here, including deliberately corrupted data, is synthetic.
"""

import gzip
import http.client
import io
import random
import urllib.error
from datetime import date
from types import SimpleNamespace

import pytest

from eventlake.sources import bodies, line_files, remote
from eventlake.sources.archives import open_archives, resolve_source, scan_calendar
from eventlake.sources.calendar import Period
from eventlake.sources.dataset import Dataset
from eventlake.sources.flat_files import scan_dataset
from eventlake.streaming.sources import stream_push_files
from tests.samples import write_daily_archives, write_lines
from tests.support import assert_same_rows, get_physical_plan, utc


@pytest.mark.parametrize(
    ("period", "archives"),
    [
        (Period.parse("2016-02"), 696),
        (Period.of(2015, 2), 672),
        (Period.of(2015, 2, 30), 0),
        (Period.of(2015, day=31), 7 * 24),
        (Period(2015, 2018, 2, 29), 24),
    ],
)
def test_period_selects_only_valid_dates(spark, period, archives):
    manifest_df = period.archives(spark)
    assert manifest_df.count() == archives
    all_archives_df = Period(2014, 2019).archives(spark)
    assert_same_rows(
        all_archives_df.filter(period.selects(all_archives_df.file_name)), manifest_df
    )


def test_period_years_default_to_2015_through_present():
    assert date(2015, 1, 1) in Period.of() and date(2014, 12, 31) not in Period.of()
    assert date(date.today().year - 1, 3, 9) in Period.of(month=3)


@pytest.mark.parametrize("text", ["2018-13", "2018-00", "2018-09-32", "2018-9", "soon"])
def test_invalid_periods_are_rejected(text):
    with pytest.raises(ValueError):
        Period.parse(text)


def test_files_are_decompressed_by_extension_and_preserve_line_order(spark, tmp_path):
    root = tmp_path / "odd name+%20"
    lines = ["first", "", "x" * 200_000, "a\rb", "last"]
    names = ["a.json.gz", "b.json", "c [1]+%41.json.GZ"]
    for name in names:
        write_lines(root / "deep" / name, lines)
    rows = open_archives(spark, str(root)).lines().orderBy("line_id").collect()
    for name in names:
        assert [row.line for row in rows if row.file_name == name] == lines


def test_calendar_scan_reads_only_selected_archives(spark, tmp_path):
    write_daily_archives(tmp_path, "2018-09-19", ["a", "b"], hours=[3, 10])
    write_lines(tmp_path / "2018-09-19-07.json.gz", ["stray"])
    write_daily_archives(tmp_path, "2018-09-20", ["other day"], hours=[0])
    period = Period.parse("2018-09-19")
    scan_df = scan_calendar(spark, str(tmp_path), period)
    assert scan_df.count() == 24
    assert_same_rows(
        scan_df.filter("present OR line_count > 0"),
        [
            ("2018-09-19-3.json.gz", utc("2018-09-19T03:00"), True, 2),
            ("2018-09-19-10.json.gz", utc("2018-09-19T10:00"), True, 0),
        ],
    )
    assert len(open_archives(spark, str(tmp_path), period).lines().inputFiles()) == 2


def test_period_without_files_has_no_lines(spark, tmp_path):
    assert open_archives(spark, str(tmp_path), Period.of(2016)).lines().count() == 0


def test_dataset_scan_recurses_and_filters_by_regex(spark, tmp_path):
    root = tmp_path / "data set 2018-"
    write_lines(root / "2018-01-01_pushevent.csv.gz", ["a", "", "a"], "\r\n")
    write_lines(root / "x y/z/2018-01-01_pushevent.csv.gz", [])
    write_lines(root / "x y/2018-02-01_PUSHEVENT.CSV.GZ", ["a"])
    write_lines(root / "2018-03-01_pushevent.csv.gz", ["a"])
    write_lines(root / "2018-01-02_pushevent.csv.gz.tmp", ["a"])
    assert_same_rows(
        scan_dataset(spark, str(root), "2018-0[12]"),
        [
            ("2018-01-01_pushevent.csv.gz", "import", 3),
            ("x y/z/2018-01-01_pushevent.csv.gz", "import", 0),
            ("x y/2018-02-01_PUSHEVENT.CSV.GZ", "skip", 1),
        ],
    )


def test_resolve_source_prefers_non_empty_directory_over_host(spark, tmp_path):
    host = "https://host.example"
    assert resolve_source(spark, str(tmp_path / "absent"), host) == host
    assert resolve_source(spark, str(tmp_path), host) == host
    write_daily_archives(tmp_path, "2018-09-19", [], hours=[0])
    assert resolve_source(spark, str(tmp_path), host) == str(tmp_path)


@pytest.mark.parametrize("piece_bytes", [1, 7, 1000, 1 << 20])
def test_line_splitting_is_independent_of_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr(bodies, "PIECE_BYTES", piece_bytes)
    rng = random.Random(piece_bytes)
    lines = [("é😀\r" * rng.randrange(40)).encode() for _ in range(50)] + [b"end"]
    text = b"\n".join(lines)
    body = gzip.compress(text[:1001]) + gzip.compress(b"") + gzip.compress(text[1001:])
    chunks = list(bodies.content("a.gz", body))
    assert max(map(len, chunks)) <= piece_bytes
    assert sum(bodies.split_lines(chunks), []) == lines
    assert bodies.is_readable("a.gz", body)
    assert not any(
        bodies.is_readable("a.gz", body[:-num_bytes]) for num_bytes in (1, 8, 9, 30)
    )


def make_http_response(body: bytes, missing: int = 0) -> http.client.HTTPResponse:
    """Build an HTTP response truncated ``missing`` bytes short of its Content-Length."""
    stream = io.BytesIO(
        b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + body
    )
    stream.truncate(len(stream.getvalue()) - missing)
    response = http.client.HTTPResponse(SimpleNamespace(makefile=lambda mode: stream))
    response.begin()
    return response


@pytest.fixture
def pending(monkeypatch) -> list:
    """Mock ``urlopen`` and return its queue of responses, HTTP error codes or exceptions."""
    responses = []

    def fake_urlopen(url, timeout):
        response = responses.pop(0)
        if isinstance(response, Exception):
            raise response
        if isinstance(response, int):
            raise urllib.error.HTTPError(url, response, "refused", None, None)
        return response

    monkeypatch.setattr(remote.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(remote, "time", SimpleNamespace(sleep=lambda seconds: None))
    return responses


@pytest.mark.parametrize(
    ("answers", "status", "lines", "requests"),
    [
        ([503, TimeoutError(), make_http_response(b"data")], "ok", ["data"], 3),
        ([404, make_http_response(b"data")], "http_error", [], 1),
        (
            [503, 503, ConnectionResetError(), make_http_response(b"data")],
            "http_error",
            [],
            3,
        ),
        ([make_http_response(b"\xff"), make_http_response(b"data")], "bad_body", [], 1),
    ],
)
def test_requests_retry_only_transient_errors(
    pending, answers, status, lines, requests
):
    pending += answers
    *chunks, status_row = remote.request(
        "https://host.example/a.json", attempts=3, timeout=1
    )
    assert (status_row[1], [line for chunk in chunks for line in chunk[3]]) == (
        status,
        lines,
    )
    assert len(answers) - len(pending) == requests


def test_downloads_are_chunked_and_incomplete_attempts_are_discarded(
    spark, pending, monkeypatch
):
    monkeypatch.setattr(bodies, "PIECE_BYTES", 64)
    lines = [f"line {number}" for number in range(300)]
    body = gzip.compress("\n".join(lines).encode())
    pending += [
        make_http_response(body, missing=100),
        make_http_response(body),
        make_http_response(body[:-100]),
    ]
    chunk_rows = [
        row for url in ("retried.gz", "cut.gz") for row in remote.request(url, 3, 1)
    ]
    assert max(sum(map(len, row[3])) for row in chunk_rows) < 2 * 64
    assert sum(len(row[3]) for row in chunk_rows) > 2 * len(lines)

    schema = "file_name string, status string, lines_before long, lines array<string>, attempt int"
    chunks_df = remote.filter_completed_chunks(
        spark.createDataFrame(chunk_rows, schema)
    )
    expected = [
        ("retried.gz", "ok", *line) for line in [(None, None), *enumerate(lines, 1)]
    ]
    assert_same_rows(
        remote.explode_chunk_lines(chunks_df),
        [*expected, ("cut.gz", "bad_body", None, None)],
    )


def test_valid_files_are_read_once_without_python_udfs(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(line_files, "_find_damaged")
    write_daily_archives(tmp_path, "2018-09-19", ["a"])
    lines_df = open_archives(spark, str(tmp_path)).read(lambda files: files.lines())
    assert lines_df.count() == 1 and "Python" not in get_physical_plan(lines_df)


def test_corrupt_files_do_not_affect_valid_files(spark, tmp_path):
    rng = random.Random(1)
    body = gzip.compress("".join(f"{rng.random()}\n" for _ in range(20_000)).encode())
    corrupt_files = {
        "cut [1] +%41.gz": body[: len(body) // 2],
        "no-trailer.gz": body[:-3],
        "checksum.gz": body[:-8] + bytes(4) + body[-4:],
        "length.gz": body[:-4] + bytes(4),
        "scrambled.gz": body[:10] + b"\xff" * 50 + body[60:],
        "page.gz": b"<html>The service is busy.</html>",
    }
    for name, content in {**corrupt_files, "sound.gz": body + body}.items():
        (tmp_path / name).write_bytes(content)
    lines_df = open_archives(spark, str(tmp_path)).derive(lambda files: files.lines())
    counts_df = lines_df.groupBy("file_name", lines_df.line.isNull()).count()
    assert_same_rows(
        counts_df,
        [("sound.gz", False, 40_000), *((name, True, 1) for name in corrupt_files)],
    )


def test_dataset_scan_includes_paths_spark_treats_as_hidden(spark, tmp_path):
    names = [
        "_old/a_pushevent.csv.gz",
        "x/.y/_z/b_pushevent.csv.gz",
        "x/_c_pushevent.csv.gz",
    ]
    for name in [*names, "_SUCCESS"]:
        write_lines(tmp_path / name, ["a"])
    assert_same_rows(
        scan_dataset(spark, str(tmp_path)), [(name, "import", 1) for name in names]
    )


def test_dataset_path_is_not_treated_as_glob(spark, tmp_path):
    for dir_name in ("tables[1]", "tables1"):
        lines_df = spark.createDataFrame([(1, dir_name)], "line_id bigint, line string")
        lines_df.write.parquet(str(tmp_path / dir_name / "push_feed.parquet"))
    dataset = Dataset(spark, str(tmp_path / "tables[1]"))
    assert_same_rows(dataset.table("push_feed").select("line"), [("tables[1]",)])
    with pytest.raises(ValueError, match="wildcard"):
        dataset.stream("push_feed")


@pytest.mark.parametrize(
    ("root", "odd_name"), [("in[1]", "c"), ("in", "c[1]"), ("in", "{c}/d")]
)
def test_stream_reads_each_file_once_when_path_has_glob_characters(
    spark, tmp_path, root, odd_name
):
    names, streamed_rows = ("a", "b", odd_name), []
    for name in names:
        file = tmp_path / root / f"{name}_pushevent.csv.gz"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(gzip.compress(f"{name}\n{name}\n".encode()))

    lines_df = stream_push_files(spark, str(tmp_path / root)).select("line_id", "line")
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    )
    writer = writer.trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert_same_rows(
        streamed_rows, [(line_id, name) for name in names for line_id in (1, 2)]
    )
