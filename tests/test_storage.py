"""Tests for atomic writes, table layouts and monthly indexes.

All input built here, including deliberately corrupted data, is synthetic.
"""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlake.analytics.workload import (
    Workload,
    look_up,
    run_workload,
    top_repos_between,
)
from eventlake.plans.compare import compare_storage_usage, write_layouts
from eventlake.schemas import PUSH
from eventlake.session import scratch_path, settings
from eventlake.sources.dataset import Dataset
from eventlake.storage import files, layouts
from eventlake.storage.indexes import read_indexes, write_indexes
from eventlake.storage.store import Store
from eventlake.storage.table import Table
from tests.samples import make_table_df, make_push_row
from tests.support import (
    assert_same_rows,
    data_files,
    get_physical_plan,
    get_sample_dir,
)

TIME_PARTITIONED_LAYOUTS = ["monthly", "clustered", "month_end", "time_chunks"]


def test_transaction_is_visible_only_after_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.add("numbers", spark.range(3))
    with store.change():
        store.retire("numbers")
        store.add("numbers", spark.range(10))
        assert Store(spark, str(tmp_path)).section("numbers").count() == 3
    assert Store(spark, str(tmp_path)).section("numbers").count() == 10


def test_failed_transaction_rolls_back_without_deleting_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.add("numbers", spark.range(3))
    with pytest.raises(RuntimeError), store.change():
        store.notes["half"] = "done"
        store.add("numbers", spark.range(10))
        raise RuntimeError("stopped")
    for reader in (store, Store(spark, str(tmp_path))):
        assert (reader.section("numbers").count(), reader.notes) == (3, {})
    (orphan_path,) = store.unused_writes()
    assert spark.read.parquet(orphan_path).count() == 10


def test_second_concurrent_writer_fails_with_commit_conflict(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.add("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        second_writer.add("numbers", spark.range(10))
    assert Store(spark, str(tmp_path)).section("numbers").count() == 3


def test_stale_writer_can_commit_after_refresh(spark, tmp_path):
    stale_writer = Store(spark, str(tmp_path))
    other_writer = Store(spark, str(tmp_path))
    for _ in range(2):
        other_writer.add("numbers", spark.range(3))
    stale_writer.refresh()
    stale_writer.add("numbers", spark.range(1))
    assert Store(spark, str(tmp_path)).section("numbers").count() == 7


def test_existing_table_rejects_layout_or_schema_mismatch(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Table.open(spark, path)
    layout = layouts.find_layout(
        "time_chunks", chunk_seconds=60, months=("2015-01", "2015-02")
    )
    Table.create(spark, path, layout).append(
        make_table_df(spark, "push", [make_push_row(1)])
    )
    assert Table.create(spark, path, layout).read().count() == 1
    with pytest.raises(ValueError, match="another layout"):
        Table.create(spark, path, "time_chunks")
    with pytest.raises(ValueError, match="other columns"):
        Table.create(spark, path, layout, spark.range(1).schema)


@pytest.mark.parametrize(
    "name", [name for name in layouts.LAYOUTS if name != "file_month"]
)
def test_layout_preserves_rows_and_query_results(spark, awkward_dir, tmp_path, name):
    push_df = Dataset(spark, awkward_dir).push()
    workload = Workload("zuvreliq", "zuvreliq")
    Table.from_rows(push_df, str(tmp_path), name)
    table = Table.open(spark, str(tmp_path))
    assert_same_rows(table.read().select(*PUSH.columns), push_df)
    assert_same_rows(run_workload(table, workload), run_workload(push_df, workload))


@pytest.mark.parametrize("name", TIME_PARTITIONED_LAYOUTS)
def test_time_range_filter_prunes_partitions(spark, tmp_path, name):
    timestamps = ["2015-05-01", "2015-06-01", "2015-09-30T23:59:59", "2015-10-01"]
    rows = [
        make_push_row(n, created_at=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    table = Table.from_rows(make_table_df(spark, "push", rows), str(tmp_path), name)
    for file in data_files(table):
        if pq.ParquetFile(file).read()["id"][0].as_py() in (0, 3):
            file.write_bytes(b"opening this would fail the query")
    assert table.between("2015-06-01", "2015-10-01").count() == 2
    assert top_repos_between(table, "2015-06-01", "2015-10-01").collect() == [
        ("ann/tools", 2)
    ]


def test_clustered_partitions_are_sorted_across_files(spark, many_tasks, tmp_path):
    push_df = Dataset(spark, get_sample_dir("sf0.01")).push()
    table = Table.from_rows(push_df, str(tmp_path), "clustered")
    sort_keys = [
        (
            file.parent.name,
            row["repo_name"].encode(),
            row["actor_login"].encode(),
            row["before"],
        )
        for file in data_files(table)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(sort_keys) == push_df.count() and sort_keys == sorted(sort_keys)


def test_duplicate_rows_are_written_by_multiple_tasks(spark, many_tasks, tmp_path):
    columns = [F.lit(value).alias(name) for name, value in make_push_row(1).items()]
    duplicates_df = spark.range(0, 6000, numPartitions=6).select(*columns)
    table = Table.from_rows(duplicates_df, str(tmp_path), "clustered")
    row_counts = [pq.read_metadata(file).num_rows for file in data_files(table)]
    assert sum(row_counts) == 6000 and max(row_counts) <= 2000


def test_compression_codec_is_configurable(spark, tmp_path):
    layout = layouts.find_layout("columnar", codec="gzip")
    table = Table.from_rows(
        make_table_df(spark, "push", [make_push_row(1)]), str(tmp_path), layout
    )
    assert (
        pq.read_metadata(data_files(table)[-1]).row_group(0).column(0).compression
        == "GZIP"
    )


def test_min_max_stats_prune_most_row_groups_for_each_lookup_column(spark, tmp_path):
    def random_letters(seed: int):
        return F.concat(
            *[F.char(97 + F.pmod(F.hash("id", F.lit(seed + n)), 26)) for n in range(2)]
        )

    columns = {name: F.lit(value) for name, value in make_push_row(1).items()}
    columns["created_at"] = F.timestamp_seconds(1_420_070_400 + F.col("id") * 25)
    columns["repo_name"] = F.concat(F.char(97 + F.col("id") % 4), random_letters(0))
    columns["actor_login"], columns["head"] = random_letters(5), F.unhex(
        F.sha1(F.col("id").cast("string"))
    )
    options = {**layouts.RANGE_SKIPPING.parquet_options, "parquet.block.size": "65536"}
    layout = layouts.find_layout("range_skipping", parquet_options=options)
    table = Table.from_rows(
        spark.range(400_000).withColumns(columns), str(tmp_path), layout
    )

    footers = [pq.read_metadata(file) for file in data_files(table)]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    time_filter = {
        "created_at": make_push_row(1, created_at="2015-02-10")["created_at"]
    }
    for name, value in {**time_filter, "repo_name": "bmm", "actor_login": "mm"}.items():
        column_stats = [
            group.column(PUSH.columns.index(name)).statistics for group in row_groups
        ]
        assert sum(
            stats.min <= value <= stats.max for stats in column_stats
        ) < 0.4 * len(row_groups)
    plan = get_physical_plan(look_up(table, ("2015-02-01", "2015-03-01"), "bmm", "mm"))
    for pushed_filter in (
        "LessThan(created_at",
        "EqualTo(repo_name,bmm)",
        "EqualTo(actor_login,mm)",
    ):
        assert pushed_filter in plan


def test_index_pattern_treats_only_asterisk_as_wildcard(spark, tmp_path):
    rows = [
        make_push_row(1, created_at="2016-01-01"),
        make_push_row(2, created_at="2017-01-31T23:59"),
    ]
    write_indexes(make_table_df(spark, "push", rows), str(tmp_path))
    expected = {"push*": 2, "*.01": 2, "push_2016.*": 1, "push_2017.01": 1}
    for pattern in (
        *expected,
        "push_201_.01",
        "push%",
        "push_201?.01",
        "push_2016",
        "push\\_*",
    ):
        assert read_indexes(spark, str(tmp_path), pattern).count() == expected.get(
            pattern, 0
        )


def test_time_range_filter_prunes_indexes(spark, tmp_path):
    write_indexes(make_table_df(spark, "push", [make_push_row(1)]), str(tmp_path))
    top_repos_df = top_repos_between(
        read_indexes(spark, str(tmp_path)), "2015-06-01", "2015-10-01"
    )
    (filters,) = [
        line
        for line in get_physical_plan(top_repos_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert (
        "push_2015.06" in filters
        and "push_2015.09" in filters
        and top_repos_df.count() == 1
    )


def test_storage_usage_matches_files_on_disk(spark, tmp_path):
    push_df = Dataset(spark, get_sample_dir("sf0.001")).push()
    tables = write_layouts(push_df, str(tmp_path), ["plain", "monthly"])
    expected = [
        (
            name,
            len({f.parent for f in paths}),
            len(paths),
            sum(f.stat().st_size for f in paths),
        )
        for name, paths in zip(tables, map(data_files, tables.values()))
    ]
    assert_same_rows(compare_storage_usage(tables), expected)


def test_writes_preserve_session_config(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "5m"}):
        original_conf = spark.conf.getAll
        Table.from_rows(
            make_table_df(spark, "push", [make_push_row(1)]), str(tmp_path)
        ).read()
        assert spark.conf.getAll == original_conf


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    path = scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "step"
    )
    assert path.startswith("hdfs:///shared/eventlake/step-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_cluster_session({}), "step")


@pytest.mark.parametrize("name", ["out[1]", "out{a}", "out *?"])
def test_glob_characters_in_table_path_are_literal(spark, tmp_path, name):
    path = f"{tmp_path}/{name}/t"
    Table.from_rows(make_table_df(spark, "push", [make_push_row(1)]), path, "monthly")
    assert Table.open(spark, path).read().first().partition_name == "push_y2015m06"


def test_store_finds_latest_commit_with_few_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    exists_calls = []
    original_exists = files.exists
    for version in range(1, 101):
        with store.change():
            store.notes["number"] = version
        assert version > 9 or Store(spark, str(tmp_path)).notes == {"number": version}
    monkeypatch.delattr(files, "list_names")
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert (
        Store(spark, str(tmp_path)).notes == {"number": 100} and len(exists_calls) <= 14
    )


def test_cleanup_deletes_only_owned_unreferenced_directories(spark, tmp_path):
    push_df = make_table_df(
        spark, "push", [make_push_row(1), make_push_row(2, created_at="2016-01-01")]
    )
    Table.from_rows(push_df, f"{tmp_path}/own", "monthly")
    shutil.copytree(tmp_path / "own", tmp_path / "foreign")
    for name, num_deleted in (("own", 1), ("foreign", 0)):
        table = Table.open(spark, f"{tmp_path}/{name}")
        table.retire_partitions(["push_y2015m06"])
        assert (table.free_unused(), len(table.unused_writes())) == (
            num_deleted,
            1 - num_deleted,
        )
        assert [row.id for row in table.read().collect()] == [2]
