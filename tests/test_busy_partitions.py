"""Test that routing writes all events and no task buffers a whole skewed (kind, month) partition.

All events in this module are synthetic.
"""

from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.plans import route
from eventlake.session import settings
from eventlake.sources.dataset import Dataset
from eventlake.streaming import ingest
from tests.samples import event_line
from tests.support import assert_same_rows, measure_peak_task_memory


@pytest.fixture(params=["stream", "batch"])
def store_events(request, spark, tmp_path):
    """Provide a function that routes the archive lines in ``tmp_path`` and returns the output."""
    dataset = Dataset(spark, str(tmp_path))
    output_dir = str(tmp_path / "out")

    def run() -> DataFrame:
        if request.param == "batch":
            return route.route_events(spark, dataset.archives(), output_dir)
        ingest.stream_convert_archives(
            dataset.stream("archive_lines"), output_dir
        ).awaitTermination()
        return ingest.read_converted(spark, output_dir)

    return run


def write_events(
    spark, data_dir: Path, count: int, template: str, replacement: Column
) -> None:
    """Write numbered copies of ``template`` to eight files, replacing ``GAP`` with ``replacement``."""
    lines_df = spark.range(count, numPartitions=8).select(
        F.col("id").alias("line_id"),
        F.lit("2018-09-19-0.json.gz").alias("file_name"),
        F.replace(F.lit(template), F.lit("GAP"), replacement).alias("line"),
    )
    lines_df.write.parquet(str(data_dir / "archive_lines.parquet"))


def test_skewed_partition_is_split_across_tasks(spark, tmp_path, store_events):
    count, body_bytes = 8000, 20_000
    comment = event_line("IssueCommentEvent", payload__comment__body="GAP")
    write_events(spark, tmp_path, count, comment, F.randstr(body_bytes, seed=1))
    results = []
    peak_bytes = measure_peak_task_memory(
        spark, tmp_path, lambda: results.append(store_events())
    )
    assert peak_bytes < count * body_bytes / 2
    expected = [(line_id, "issuecommentevent", "2018-09") for line_id in range(count)]
    assert_same_rows(results[0].select("line_id", "kind", "month"), expected)


def test_single_task_writes_one_complete_file_per_partition(
    spark, tmp_path, store_events
):
    watch = event_line("WatchEvent", created_at="GAP-09-19T00:00:00Z")
    write_events(spark, tmp_path, 400, watch, (2000 + F.col("id") % 20).cast("string"))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        stored_df = store_events()
    expected = [
        (line_id, "watchevent", f"{2000 + line_id % 20}-09") for line_id in range(400)
    ]
    assert_same_rows(stored_df.select("line_id", "kind", "month"), expected)
    assert len(stored_df.inputFiles()) == 20
