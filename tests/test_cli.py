"""Test the CLI end to end, from archive ingestion to query results.

All input in this module, including the deliberately malformed records, is synthetic.
"""

import itertools
import shlex

import pytest

from eventlake import cli
from tests.samples import event_line, push_line, write_daily_archives, write_lines
from tests.support import get_sample_dir


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns any result rows."""
    run_ids = itertools.count()

    def invoke(command: str):
        result_path = tmp_path / f"result-{next(run_ids)}"
        args = [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
        cli.main([*args, "--save", str(result_path)], spark)
        return (
            spark.read.parquet(str(result_path)).collect()
            if result_path.exists()
            else None
        )

    write_daily_archives(
        tmp_path / "archives", "2018-09-19", [event_line("PushEvent")] * 2
    )
    write_daily_archives(tmp_path / "archives", "2018-09-20", ["{"], hours=[0])
    write_lines(
        tmp_path / "flat" / "2015-06-01_pushevent.csv.gz", [push_line(1), "junk"]
    )
    return invoke


def test_convert_load_and_query(run):
    run("convert 2018-09 @archives @csv")
    assert [row.action for row in run("scan @csv --filter pushevent")] == ["import"]
    run("create @push --layout clustered --codec gzip")
    run("import @csv @push --filter 2018-")
    statistics = run("finish @push")
    assert len(statistics) == 10 and run("statistics @push") == statistics
    assert run("sql @push 'SELECT count(*) AS n FROM push'") == [(2,)]
    assert ("regexp", "", 2) in run("workload @push --login ann")
    assert len(run("preview @push --limit 2")) == 2
    results = run("compare @push @layouts --login ann --between 2018-01-01 2019-01-01")
    assert [row.cnt for row in results] == [2] * 35


def test_inspect_and_publish_archives(run):
    assert (
        sum(row.present for row in run("calendar @archives --year 2018 --month 9"))
        == 25
    )
    assert [row.reason for row in run("validate @archives")] == ["bad_json"]
    days = run("publish @archives @csv --year 2018 --day 19 --no-gzip")
    assert [row.pushes_written for row in days if row.status == "published"] == [2]
    assert (
        run("fetch @fetched file://@archives/2018-09-19-0.json.gz")[0].pushes_written
        == 2
    )
    assert dict(run("route @archives @routed")) == {
        "pushevent": 2,
        "push_commit": 4,
        "rejected": 1,
    }
    assert run("top-repos @archives @push") == [("ann/tools", 2)]


def test_rebuild_and_repair(run, capsys):
    assert [row.line for row in run("check @flat")] == ["junk"]
    assert [row.status for row in run("import-events @flat @events")] == ["refused"]
    run("rebuild @flat @push --layout monthly --months 2015-01 2018-12 --lenient")
    run("import @flat @push --lenient")
    run("dedup @push @clean")
    assert len(run("preview @clean --limit 9")) == 1
    duplicates_sql = "'SELECT id FROM push EXCEPT ALL SELECT id FROM clean'"
    assert run(f"sql @push {duplicates_sql} --also clean @clean") == [(1,)]
    assert run("merge @flat @push") == [("replaced", 1)]
    assert [row.in_both for row in run("reconcile @flat @push")] == [1]
    run("unused @push")
    assert capsys.readouterr().out.count("/push/rows/write=") == 2


def test_streaming_commands(run):
    run("backfill @flat @indexes")
    assert run("sql @indexes 'SELECT id FROM push' --indexes 'push*'") == [(1,)]
    run("stream dedup @flat @distinct")
    assert len(run("preview @distinct")) == 1
    run("import @flat @distinct --lenient")
    assert len(run("rejects @distinct")) == 2
    run("stream-archives @archives @tables")


def test_builtin_query_prints_results(spark, capsys):
    cli.main(["query", "count_by_owner", get_sample_dir("sf0.001")], spark)
    assert "|first|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "convert 2018-09-20 @archives @csv --strict",
            "missing archive 2018-09-20-1.json.gz",
        ),
        ("import @flat @absent", "no table at"),
    ],
)
def test_invalid_input_prints_error_and_exits_nonzero(run, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
