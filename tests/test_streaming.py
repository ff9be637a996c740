"""Streaming results match batch results regardless of batch size, arrival order and restarts.

All input built here, including the deliberately corrupted data, is synthetic.
"""

import os
import shutil
from pathlib import Path

import pytest

from eventlake import schemas
from eventlake.operators.flatten import flatten
from eventlake.plans.convert import convert_day
from eventlake.plans.route import routed_rejects, routed_table
from eventlake.queries import streams
from eventlake.queries.statements import load_statements
from eventlake.sources.dataset import Dataset
from eventlake.storage.indexes import read_indexes, read_quarantine
from eventlake.storage.table import Table
from eventlake.streaming import ingest, summaries
from eventlake.streaming.sources import stream_archives, stream_push_files
from tests.samples import (
    make_archive_df,
    event_line,
    push_line,
    write_daily_archives,
    write_lines,
)
from tests.support import assert_same_as_sql, assert_same_rows, data_files, utc

STATEMENTS = {
    name: text for name, text in load_statements().items() if name.startswith("stream_")
}


def remove_last_checkpoint_commit(output_path: str) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(output_path, "_progress", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_stream_matches_sql_with_small_out_of_order_batches_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def run_with_restarts(spark, data_dir, job, source="push_feed"):
        input_dir = tmp_path / f"{source}.parquet"
        output_path = str(tmp_path / "out")
        input_dir.mkdir()
        for part_file in sorted(Path(data_dir, f"{source}.parquet").iterdir()):
            shutil.copy(part_file, input_dir)
            job(
                Dataset(spark, str(tmp_path)).stream(source, max_bytes=1), output_path
            ).awaitTermination()
            remove_last_checkpoint_commit(output_path)
        return output_path

    monkeypatch.setattr(streams, "_run", run_with_restarts)
    assert_same_as_sql(
        getattr(streams, name)(spark, awkward_dir), STATEMENTS[name], awkward_dir
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a push file with a given mtime and runs a job to completion."""
    input_dir = tmp_path / "feed"
    output_path = str(tmp_path / "out")

    def write_and_run(job, received_at: str, lines: list[str], **options) -> str:
        file_name = f"{received_at.replace(':', '')}_pushevent.csv.gz"
        file_path = write_lines(input_dir / file_name, lines, "\r\n")
        os.utime(file_path, (utc(received_at).timestamp(),) * 2)
        job(
            stream_push_files(spark, str(input_dir)), output_path, **options
        ).awaitTermination()
        return output_path

    return write_and_run


def make_push_line_at(event_time: str, **overrides) -> str:
    return push_line(1, created_at=f"{event_time}Z", **overrides)


def test_routes_late_events_by_event_month_and_preserves_malformed_lines(
    spark, deliver
):
    index_root = deliver(
        ingest.stream_to_monthly, "2018-12-01", [push_line(1, quoted=False), "junk"]
    )
    assert_same_rows(
        read_indexes(spark, index_root).select("index_name", "id", "reason", "line"),
        [("push_2015.06", 1, None, None), ("push_2018.12", None, "bad_fields", "junk")],
    )


def test_backfill_accepts_out_of_order_files_and_quarantines_invalid_lines(
    spark, deliver
):
    deliver(ingest.stream_backfill, "2018-12-01", [push_line(1), push_line(1)])
    index_root = deliver(
        ingest.stream_backfill, "2015-06-02", [push_line(2), push_line(3, size="")]
    )
    assert sorted(row.id for row in read_indexes(spark, index_root).collect()) == [
        1,
        1,
        2,
    ]
    rejected_df = read_quarantine(spark, index_root).select("file_path", "reason")
    assert rejected_df.collect() == [("2015-06-02_pushevent.csv.gz", "bad_number")]


def test_archives_are_flattened_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "archives"
    output_path = str(tmp_path / "out")
    lines = [event_line(kind.event_type) for kind in schemas.KINDS.values()]
    write_lines(input_dir / "2018-09-19-0.json.gz", lines[:3])
    query = ingest.stream_convert_archives(
        stream_archives(spark, str(input_dir)), output_path, "1 second"
    )
    try:
        query.processAllAvailable()
        for name, content in [
            ("2018-09-19-1", [*lines[3:], "{"]),
            ("2018-09-19-01", lines),
        ]:
            write_lines(tmp_path / "upload.gz", content).rename(
                input_dir / f"{name}.json.gz"
            )
        query.processAllAvailable()
    finally:
        query.stop()
    converted_df = ingest.read_converted(spark, output_path)
    for kind in schemas.DEFAULT_KINDS:
        expected_df = flatten(make_archive_df(spark, lines), kind, keep=())
        assert_same_rows(
            routed_table(converted_df, kind).select(*kind.columns), expected_df
        )
    assert routed_rejects(converted_df).select("reason", "line").collect() == [
        ("bad_json", "{")
    ]


def test_late_event_merges_sessions_without_rewriting_older_days(spark, deliver):
    job = summaries.stream_actor_sessions
    table_path = deliver(
        job, "2018-09-01T12:00", [make_push_line_at("2018-09-01T11:00:00")]
    )
    (old_day_file,) = data_files(Table.open(spark, table_path))
    deliver(
        job,
        "2018-09-06T01:00",
        [
            make_push_line_at("2018-09-05T23:30:00"),
            make_push_line_at("2018-09-06T00:30:00"),
        ],
    )
    assert Table.open(spark, table_path).read().count() == 3
    deliver(
        job,
        "2018-09-07T00:00",
        [
            make_push_line_at("2018-09-06T00:00:00"),
            make_push_line_at("2018-09-05T23:59:59"),
            "",
        ],
    )

    table = Table.open(spark, table_path)
    assert_same_rows(
        table.read().select("session_start", "session_end", "pushes"),
        [
            (utc("2018-09-01T11:00"), utc("2018-09-01T11:00"), 1),
            (utc("2018-09-05T23:30"), utc("2018-09-06T00:30"), 3),
        ],
    )
    assert old_day_file in data_files(table)
    assert_same_rows(table.rejects().select("reason"), [("too_late",), ("bad_fields",)])


def test_future_timestamp_does_not_drop_subsequent_events(spark, deliver):
    job = summaries.stream_hourly_counts
    deliver(
        job,
        "2018-09-01T12:00",
        [
            make_push_line_at("2030-01-01T00:00:00"),
            make_push_line_at("2018-09-01T11:00:00"),
        ],
    )
    deliver(job, "2018-09-01T12:01", ["junk"])
    table_path = deliver(
        job, "2018-09-01T12:02", [make_push_line_at("2018-09-01T11:59:59")]
    )
    counts_df = Table.open(spark, table_path).read().select("hour_start", "pushes")
    assert_same_rows(counts_df, [(utc("2030-01-01"), 1), (utc("2018-09-01T11:00"), 2)])


def test_repo_heads_update_every_batch_without_rewriting_inactive_repos(spark, deliver):
    job = summaries.stream_repo_heads
    table_path = deliver(
        job, "2018-08-01", [make_push_line_at("2018-08-01T00:00:00", repo_id=6), "junk"]
    )
    (inactive_repo_file,) = data_files(Table.open(spark, table_path))
    batches = [
        ("09", ["old"], "old", 1),
        ("11", ["z", "a"], "a", 3),
        ("10", ["late"], "a", 4),
    ]
    for day, (month, repo_names, *expected) in enumerate(batches, 1):
        lines = [
            make_push_line_at(f"2018-{month}-01T00:00:00", repo_name=name)
            for name in repo_names
        ]
        table = Table.open(spark, deliver(job, f"2018-12-0{day}", lines))
        actual_df = table.read().filter("repo_id = 5").select("repo_name", "pushes")
        assert_same_rows(actual_df, [expected])
    assert inactive_repo_file in data_files(table) and table.rejects().count() == 1


def test_late_event_rewrites_only_affected_day_of_sessions(spark, deliver):
    job = summaries.stream_actor_sessions
    table_path = deliver(
        job,
        "2018-09-01T12:00",
        [make_push_line_at(f"2018-09-0{day}T11:00:00") for day in range(1, 6)],
    )
    files_before = set(data_files(Table.open(spark, table_path)))
    deliver(job, "2018-09-01T13:00", [make_push_line_at("2018-09-01T02:00:00")])
    table = Table.open(spark, table_path)
    assert (table.read().count(), len(files_before - set(data_files(table)))) == (6, 1)


def test_top_repos_retains_rejected_lines_across_batches(spark, deliver):
    deliver(summaries.stream_top_repos, "2018-09-01", [push_line(1), "junk", "junk"])
    table = Table.open(
        spark, deliver(summaries.stream_top_repos, "2018-09-02", [push_line(2)])
    )
    assert (
        table.read().select("cnt").collect() == [(2,)] and table.rejects().count() == 2
    )


def test_backfill_quarantines_corrupt_file_and_writes_one_file_per_month(
    spark, tmp_path
):
    input_dir = tmp_path / "feed [1] +%41"
    index_root = tmp_path / "indexes"
    lines = [make_push_line_at(f"2018-0{month}-01T00:00:00") for month in (1, 2, 3)]
    for i in range(12):
        last_file = write_lines(
            input_dir / f"{i}_pushevent.csv.gz", [*lines, "\udce9"][: 3 + i]
        )
    last_file.write_bytes(last_file.read_bytes()[:-9])
    ingest.stream_backfill(
        stream_push_files(spark, str(input_dir)), str(index_root)
    ).awaitTermination()
    assert read_indexes(spark, str(index_root)).count() == 33
    reason_counts_df = read_quarantine(spark, str(index_root)).groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {
        "bad_encoding": 10,
        "unreadable_file": 1,
    }
    assert len(list(index_root.rglob("*.parquet"))) == 4


def test_converted_days_are_ingested_once_in_size_limited_batches(spark, tmp_path):
    csv_dir = f"{tmp_path}/csv"
    index_root = f"{tmp_path}/indexes"

    def convert_and_backfill(*days: str) -> int:
        for day in days:
            write_daily_archives(
                tmp_path / "archives", day, [event_line("PushEvent")] * 2, hours=[0]
            )
            convert_day(spark, day, f"{tmp_path}/archives", csv_dir)
        query = ingest.stream_backfill(
            stream_push_files(spark, csv_dir, max_bytes=1), index_root
        )
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    assert convert_and_backfill("2018-09-01", "2018-09-02") == 2
    assert convert_and_backfill("2018-09-02") == 0
    assert read_indexes(spark, index_root).count() == 4


def test_dedup_compacts_files_at_max_appends(spark, deliver):
    for day in (1, 2, 3):
        lines = [push_line(day), push_line(1, quoted=False)]
        table_path = deliver(
            ingest.stream_dedup, f"2018-09-0{day}", lines, max_appends=3
        )
    table = Table.open(spark, table_path)
    assert (table.read().count(), len(data_files(table))) == (3, 1)


def test_reject_folders_are_compacted_as_batches_accumulate(
    spark, deliver, monkeypatch
):
    monkeypatch.setattr("eventlake.storage.table.MAX_LOOSE_REJECT_FOLDERS", 2)
    for day in range(1, 8):
        table_path = deliver(
            summaries.stream_actor_sessions, f"2018-09-0{day}", [f"junk {day}"]
        )
    table = Table.open(spark, table_path)
    assert_same_rows(
        table.rejects().select("line"), [(f"junk {n}",) for n in range(1, 8)]
    )
    assert len(table.folders("rejects")) == 3


def test_stream_logs_hidden_input_paths(spark, tmp_path, caplog):
    for name in ("_old/a", "x/.b", "c"):
        write_lines(tmp_path / f"{name}_pushevent.csv.gz", [push_line(1)])
    for name in ("_SUCCESS", "_notes/a.txt"):
        write_lines(tmp_path / name, ["no pushes"])
    stream_push_files(spark, str(tmp_path))
    logged_paths = {
        record.args[0].partition(f"{tmp_path}/")[2] for record in caplog.records
    }
    assert logged_paths == {"_old", "x/.b_pushevent.csv.gz"}
