"""Tests for flat file imports and table maintenance.

All input generated here, including deliberately corrupted input, is synthetic test data.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlake.analytics.workload import run_sql
from eventlake.functions.times import instant
from eventlake.plans import load, repair, retention, upkeep
from eventlake.queries.statements import EXACT_FOLDER, load_statements
from eventlake.queries.upkeep import analyze_table, estimate_query_sizes
from eventlake.schemas import ISSUE, PUSH
from eventlake.sources.dataset import Dataset
from eventlake.storage import files
from eventlake.storage.layouts import LAYOUTS, find_layout
from eventlake.storage.table import Table
from tests.samples import (
    make_table_df,
    make_issue_line,
    push_line,
    make_push_row,
    write_lines,
)
from tests.support import (
    assert_same_rows,
    data_files,
    get_physical_plan,
    run_duckdb,
    get_sample_dir,
)

JUNE = "2015-06-01_pushevent.csv.gz"
JULY = "a/b/2015-07-01_pushevent.csv.gz"


@pytest.fixture
def folder(tmp_path) -> str:
    """Write two valid push files, one with an invalid line, one corrupt gzip, and other kinds."""
    root = tmp_path / "flat"
    write_lines(
        root / JUNE, [push_line(1), push_line(1), push_line(2, quoted=False)], "\r\n"
    )
    write_lines(root / JULY, [push_line(3, created_at="2015-07-01 00:00:00")])
    write_lines(
        root / "2016-01-01_pushevent.csv.gz", [push_line(4), push_line(5, head="x")]
    )
    corrupt_file = write_lines(
        root / "2016-01-02_pushevent.csv.gz", map(push_line, range(100, 900))
    )
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-100])
    write_lines(root / "2016-01-02_issuesevent.csv.gz", [make_issue_line(6)], "\r\n")
    write_lines(root / "2016-01-02_watchevent.csv.gz", ["anything"])
    return str(root)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "push")


def ids(spark, path: str) -> list[int]:
    return sorted(row.id for row in Table.open(spark, path).read().collect())


def test_import_is_atomic_per_file(spark, folder, path):
    table = load.create_table(spark, path)
    assert_same_rows(
        load.import_files(table, folder).drop("run"),
        [
            (JUNE, "loaded", 3, 0, None),
            (JULY, "loaded", 1, 0, None),
            ("2016-01-01_pushevent.csv.gz", "refused", 2, 1, "bad_hash"),
            ("2016-01-02_pushevent.csv.gz", "refused", 1, 1, "unreadable_file"),
            ("2016-01-02_issuesevent.csv.gz", "skipped", 0, 0, None),
            ("2016-01-02_watchevent.csv.gz", "skipped", 0, 0, None),
        ],
    )
    assert ids(spark, path) == [1, 1, 2, 3]
    rejects_df = table.rejects().select("reason", "line")
    assert_same_rows(
        rejects_df, [("bad_hash", push_line(5, head="x")), ("unreadable_file", None)]
    )


def test_lenient_import_skips_only_invalid_lines(spark, folder, path):
    load.import_files(load.create_table(spark, path), folder, lenient=True)
    assert ids(spark, path) == [1, 1, 2, 3, 4]


def test_reimport_appends_duplicates_and_preserves_existing_files(spark, folder, path):
    load.import_files(load.create_table(spark, path), folder, "2015")
    existing_files = set(data_files(Table.open(spark, path)))
    load.import_files(load.create_table(spark, path), folder, "^a/")
    assert ids(spark, path) == [1, 1, 2, 3, 3]
    assert existing_files < set(data_files(Table.open(spark, path)))


@pytest.mark.parametrize("layout", ["monthly", "file_month"])
def test_import_rejects_files_outside_partition_range(spark, folder, path, layout):
    table = load.create_table(
        spark, path, find_layout(layout, months=["2015-01", "2015-06"])
    )
    report_df = load.import_files(table, folder, "2015").select("file_path", "reason")
    assert dict(report_df.collect()) == {JUNE: None, JULY: "out_of_range"}


@pytest.mark.parametrize(
    "step",
    [(Table, "append"), (Table, "quarantine"), (files, "create_text")],
    ids=lambda s: s[1],
)
def test_interrupted_import_loads_each_file_exactly_once(
    spark, folder, path, monkeypatch, step
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    load.import_files(load.create_table(spark, path), folder, "2015-06", resume=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*step, raise_interrupt)
        load.import_files(Table.open(spark, path), folder, resume=True)
    assert ids(spark, path) == [1, 1, 2]
    for _ in range(2):
        load.import_files(Table.open(spark, path), folder, resume=True)
        assert ids(spark, path) == [1, 1, 2, 3]
        assert Table.open(spark, path).rejects().count() == 2


def test_rejected_file_loads_after_repair(spark, folder, path):
    table = load.create_table(spark, path)
    repaired_file = "2016-01-01_pushevent.csv.gz"
    load.import_files(table, folder, resume=True)
    write_lines(Path(folder, repaired_file), [push_line(4)])
    load.import_files(table, folder, resume=True)
    loaded_df = (
        load.get_latest_file_reports(table)
        .filter("status = 'loaded'")
        .select("file_path", "run")
    )
    assert dict(loaded_df.collect()) == {JUNE: 1, JULY: 1, repaired_file: 2}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_rebuild_overwrites_compacts_and_analyzes_table(spark, folder, path, layout):
    Table.from_rows(
        make_table_df(spark, "push", [make_push_row(99)]), path, "time_chunks"
    )
    load.rebuild_table(spark, folder, layout, "2015", path)
    table = Table.open(spark, path)
    assert (table.layout.name, ids(spark, path)) == (layout, [1, 1, 2, 3])
    assert {row.row_count for row in table.statistics().collect()} == {4}
    assert {row.files for row in upkeep.file_counts(table).collect()} == {1}


def test_rebuild_with_unknown_layout_leaves_table_unchanged(spark, folder, path):
    Table.from_rows(make_table_df(spark, "push", [make_push_row(99)]), path)
    with pytest.raises(ValueError, match="unknown layout"):
        load.rebuild_table(spark, folder, "heap", "", path)
    assert ids(spark, path) == [99]


def test_files_are_routed_to_tables_by_event_kind(spark, folder, path):
    report_df = load.load_event_tables(spark, folder, path, "2015-07|2016-01-02")
    assert_same_rows(
        report_df.select("table_name", "status"),
        [
            ("push_event", "loaded"),
            ("push_event", "refused"),
            ("issue_event", "loaded"),
            (None, "skipped"),
        ],
    )
    issues_df = Table.open(spark, f"{path}/issue_event").read()
    assert issues_df.schema == ISSUE.table_schema
    assert issues_df.select("id", "issue_title", "labels").collect() == [(6, " t ", "")]


def test_compaction_sorts_and_merges_only_fragmented_partitions(spark, path):
    table = Table.create(spark, path, "clustered")
    table.append(
        make_table_df(spark, "push", [make_push_row(0, created_at="2016-01-01")])
    )
    (unfragmented_file,) = data_files(table)
    for name in "cabb":
        table.append(make_table_df(spark, "push", [make_push_row(1, repo_name=name)]))
    snapshot_df = Table.open(spark, path).read()

    upkeep.compact_table(table)
    (compacted_file,) = set(data_files(table)) - {unfragmented_file}
    assert pq.ParquetFile(compacted_file).read()["repo_name"].to_pylist() == list(
        "abbc"
    )
    assert assert_same_rows(table.read(), snapshot_df) == 5
    upkeep.compact_table(table)
    assert set(data_files(table)) == {unfragmented_file, compacted_file}


def test_compaction_restores_sort_order_across_full_size_appended_files(spark, path):
    table = Table.create(spark, path, "clustered")
    for start_id in (0, 1):
        rows = [
            make_push_row(n, repo_name=f"{n:04d}") for n in range(start_id, 4000, 2)
        ]
        single_partition_df = make_table_df(spark, "push", rows).coalesce(1)
        table.append_distributed(table.layout.with_partition(single_partition_df))
    upkeep.compact_table(table, target_bytes=data_files(table)[0].stat().st_size)
    ids_per_file = [
        pq.ParquetFile(file).read()["id"].to_pylist() for file in data_files(table)
    ]
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == list(range(4000))


@pytest.mark.parametrize("layout", ["plain", "monthly", "clustered"])
def test_compaction_splits_large_partition_into_files_near_target_size(
    spark, path, layout
):
    push_df = Dataset(spark, get_sample_dir("sf0.1")).push()
    single_month_df = push_df.withColumn(
        "created_at", F.lit(make_push_row(1)["created_at"])
    )
    table = Table.create(spark, path, layout)
    table.append_distributed(
        table.layout.with_partition(single_month_df).repartition(40)
    )
    target_bytes = 1 << 20
    upkeep.compact_table(table, target_bytes)
    sizes = [file.stat().st_size for file in data_files(table)]
    assert (
        3 <= len(sizes) <= 8
        and target_bytes / 3 < min(sizes)
        and max(sizes) < 1.5 * target_bytes
    )
    assert table.read().select(*PUSH.columns).exceptAll(single_month_df).isEmpty()
    assert table.read().count() == push_df.count()


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_statistics_are_exact_except_distinct_count(spark, awkward_dir, dataset):
    data_dir = awkward_dir if dataset == "awkward" else get_sample_dir("sf0.1")
    _, expected_rows = run_duckdb(
        load_statements(EXACT_FOLDER)["column_statistics"], data_dir
    )
    statistics = sorted(analyze_table(spark, data_dir).collect())
    for (*actual, estimate), (*expected, distinct) in zip(
        statistics, expected_rows, strict=True
    ):
        assert actual == expected
        assert abs(estimate - distinct) <= max(2, 0.05 * distinct)


def test_statistics_persist_until_table_data_changes(spark, path):
    df = make_table_df(spark, "push", [make_push_row(1)])
    upkeep.analyze_table(Table.from_rows(df, path))
    assert Table.open(spark, path).statistics().count() == 10
    Table.open(spark, path).append(df)
    assert Table.open(spark, path).statistics() is None


@pytest.mark.parametrize("layout", ["plain", "monthly", "month_end", "time_chunks"])
def test_merge_is_idempotent_and_moves_updated_rows_across_partitions(
    spark, folder, path, layout
):
    existing_rows = [make_push_row(3, created_at="2017-01-01")] * 2 + [
        make_push_row(9, created_at="2018-01-01")
    ] * 2
    table = Table.from_rows(make_table_df(spark, "push", existing_rows), path, layout)
    unaffected_file = data_files(table)[-1]
    write_lines(Path(folder, "z/2015-08-01_pushevent.csv.gz"), [push_line(1, size=77)])

    outcomes_df = repair.merge_pushes(table, folder)
    assert dict(outcomes_df.collect()) == {
        1: "inserted",
        2: "inserted",
        3: "replaced",
        4: "inserted",
    }
    assert ids(spark, path) == [1, 2, 3, 4, 9, 9]
    assert table.read().filter("id = 1").first()["size"] == 77
    assert layout == "plain" or unaffected_file in data_files(table)
    merged_df = table.read()
    assert {row.outcome for row in repair.merge_pushes(table, folder).collect()} == {
        "replaced"
    }
    assert_same_rows(table.read(), merged_df)
    assert table.rejects().count() == 2


def test_invalid_utf8_rejects_only_affected_line(spark, tmp_path, path):
    lines = [*map(push_line, range(100)), push_line(7) + "\udce9"]
    write_lines(tmp_path / "flat" / JUNE, lines, "\r\n")
    report_df = load.import_files(
        load.create_table(spark, path), f"{tmp_path}/flat", lenient=True
    )
    assert report_df.drop("run").collect() == [(JUNE, "loaded", 101, 1, "bad_encoding")]
    assert ids(spark, path) == list(range(100))


def test_deduplication_shuffles_once_and_output_table_accepts_imports(
    spark, folder, path
):
    df = make_table_df(spark, "push", [make_push_row(7)] * 3)
    assert get_physical_plan(repair.deduplicate_by_id(df)).count(") Exchange") == 1
    repair.dedup_pushes(df, path)
    load.import_files(table := Table.open(spark, path), folder, "2015-07")
    assert dict(table.read().select("id", "copies").collect()) == {7: 3, 3: 1}


@pytest.mark.parametrize("layout", ["plain", "month_end"])
def test_optimizer_uses_table_statistics(spark, tmp_path, capsys, layout):
    df = make_table_df(
        spark, "push", [make_push_row(n, repo_id=n % 7) for n in range(70)]
    )
    path = f"{tmp_path}/it's"
    Table.from_rows(df.limit(5), path, layout)
    upkeep.analyze_table(Table.from_rows(df, path, layout))
    push_df = Table.open(spark, path).read()
    assert_same_rows(push_df.select(*PUSH.columns), df)
    run_sql(push_df, "SELECT repo_id, count(*) FROM push GROUP BY 1").explain("cost")
    plan = capsys.readouterr().out
    assert "rowCount=70)" in plan and "rowCount=7)" in plan


def test_catalog_statistics_cover_string_and_double_columns(spark, path):
    df = spark.range(1, 6).selectExpr(
        "repeat('x', id) word", "id / 2 half", "array(id) ids"
    )
    upkeep.analyze_table(table := Table.from_rows(df, path))
    table.register("described")
    try:
        assert (
            dict(spark.sql("DESCRIBE EXTENDED described word").collect())["max_col_len"]
            == "5"
        )
        assert (
            dict(spark.sql("DESCRIBE EXTENDED described half").collect())["max"]
            == "2.5"
        )
    finally:
        spark.sql("DROP TABLE described")


def test_estimates_time_range_row_counts_without_scanning_data(spark, path):
    push_df = Dataset(spark, get_sample_dir("sf0.01")).push()
    skewed_time = F.when(F.col("id") % 3 == 0, instant("2016-05-05")).otherwise(
        F.col("created_at")
    )
    table = Table.from_rows(
        push_df.withColumn("created_at", skewed_time).repartition(5), path
    )
    upkeep.analyze_table(table)
    ranges = [("2015-06-01", "2016-05-05"), ("2016-05-05", "2016-05-05T00:00:01")]
    ranges.append(("2030-01-01", "2031-01-01"))
    exact_counts = [table.between(*bounds).count() for bounds in ranges]
    total = push_df.count()
    for file in data_files(table):
        file.write_bytes(b"opening this would fail the query")
    for bounds, count in zip(ranges, exact_counts):
        assert (
            abs(upkeep.estimate_rows_between(table, *bounds).first()[0] - count)
            < 0.005 * total
        )


@pytest.mark.parametrize("dataset", ["sample", "empty"])
def test_estimates_are_updated_after_each_import(spark, empty_dir, dataset):
    data_dir = empty_dir if dataset == "empty" else get_sample_dir("sf0.01")
    _, exact_counts = run_duckdb(load_statements(EXACT_FOLDER)["query_sizes"], data_dir)
    estimates = {
        row[:2]: row.estimate for row in estimate_query_sizes(spark, data_dir).collect()
    }
    for (
        import_number,
        row_count,
        repo_names,
        before_hashes,
        rows_in_range,
    ) in exact_counts:
        assert estimates[import_number, "rows"] == row_count
        assert estimates[import_number, "repo_names"] == pytest.approx(
            repo_names, rel=0.05
        )
        assert estimates[import_number, "before_hashes"] == pytest.approx(
            before_hashes, rel=0.05
        )
        assert (
            abs(estimates[import_number, "rows_in_range"] - rows_in_range)
            <= 0.005 * row_count
        )


def test_retention_recovers_from_interrupt_and_includes_late_data(
    spark, path, tmp_path, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    def expire(cutoff: str) -> list:
        summary = retention.expire_old_months(
            table, f"{tmp_path}/summary", cutoff, free=True
        )
        return summary.read().select("pushes", "commits").collect()

    rows = [
        make_push_row(1),
        make_push_row(1, distinct_size=None),
        make_push_row(2, created_at="2016-01-01"),
    ]
    table = Table.from_rows(make_table_df(spark, "push", rows), path, "clustered")
    expired_file, retained_file = data_files(table)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "retire", raise_interrupt)
        expire("2016-01-01")
    assert ids(spark, path) == [1, 1, 2]
    table.append(make_table_df(spark, "push", [make_push_row(3)]))
    assert (
        expire("2016-01-01") == expire("2016-01-01") == expire("2015-01-01") == [(3, 2)]
    )
    assert data_files(table) == [retained_file] and not expired_file.exists()
