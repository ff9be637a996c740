"""Tests that jobs produce the same results from a folder of gzip files and from a LineTable."""

from collections import defaultdict
from pathlib import Path

from eventlake.plans import load, publish
from eventlake.sources.calendar import Period
from eventlake.sources.dataset import Dataset
from eventlake.sources.line_files import LineTable
from eventlake.storage.flat_output import FlatOutput
from tests.samples import write_lines
from tests.support import assert_same_rows, get_sample_dir


def write_to_folder(line_table: LineTable, folder: Path, line_ending: str) -> str:
    lines_by_file = defaultdict(list)
    for _, name, line in sorted(line_table.lines().collect()):
        lines_by_file[name].append(line)
    for (name,) in line_table.files().select(line_table.key).collect():
        write_lines(folder / name, lines_by_file[name], line_ending)
    return str(folder)


def test_publish_results_match_for_folder_and_table_sources(spark, tmp_path):
    table = Dataset(spark, get_sample_dir("sf0.01")).archives(with_listing=True)
    sources = {
        "table": table,
        "folder": write_to_folder(table, tmp_path / "archives", "\n"),
    }
    reports = [
        publish.publish_complete_days(
            spark, source, f"{tmp_path}/{name}", Period.of(2018)
        )
        for name, source in sources.items()
    ]
    assert assert_same_rows(*reports) == 365
    assert (
        assert_same_rows(
            *[FlatOutput(spark, f"{tmp_path}/{n}").records() for n in sources]
        )
        > 0
    )


def test_import_results_match_for_folder_and_table_sources(spark, tmp_path):
    table = Dataset(spark, get_sample_dir("sf0.01")).flat_files()
    sources = {
        "table": table,
        "folder": write_to_folder(table, tmp_path / "flat", "\r\n"),
    }
    targets = [
        load.create_table(spark, f"{tmp_path}/{name}", "file_month") for name in sources
    ]
    assert assert_same_rows(*map(load.import_files, targets, sources.values())) > 0
    assert assert_same_rows(*[target.read() for target in targets]) > 0
