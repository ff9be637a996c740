"""Monthly indexes: one Parquet partition per month, named ``push_YYYY.MM`` and selected by wildcard."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlake.schemas import PUSH
from eventlake.session import settings
from eventlake.storage.files import exists, escape_glob
from eventlake.storage.layouts import Layout
from eventlake.storage.store import WRITE_SETTINGS, listing_settings

# Lines rejected by a stream are stored alongside the indexes so that one commit covers both.
QUARANTINE = "quarantine"

INDEX_LAYOUT = Layout("indexes", "index_name")

# Per-line columns that streaming writes add to the push columns. Batch writes leave these null.
LINE_FIELDS = [
    StructField("line_id", LongType()),
    StructField("file_path", StringType()),
    StructField("reason", StringType()),
    StructField("line", StringType()),
]
INDEX_SCHEMA = StructType(
    [*PUSH.table_schema, *LINE_FIELDS, StructField("index_name", StringType())]
)


def write_indexes(push_df: DataFrame, root: str) -> None:
    """Append push events to their monthly indexes."""
    if exists(push_df.sparkSession, f"{root}/_spark_metadata"):
        raise ValueError(
            f"{root} belongs to a stream; readers would not see a batch write"
        )
    output_df = INDEX_LAYOUT.with_partition(push_df.select(*PUSH.columns))
    writer = INDEX_LAYOUT.distribute(output_df).write.partitionBy("index_name")
    with settings(push_df.sparkSession, WRITE_SETTINGS):
        writer.mode("append").parquet(root)


def read_indexes(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read the indexes matching ``pattern`` as one DataFrame; ``*`` matches any text.

    Other indexes are pruned. If ``root`` is a streaming sink, only committed files are read.
    """
    like_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    index_name = F.col("index_name")
    return _read(spark, root).filter(
        index_name.like(like_pattern) & (index_name != QUARANTINE)
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines quarantined by a stream, with their rejection reason."""
    quarantine_df = _read(spark, root).filter(F.col("index_name") == QUARANTINE)
    return quarantine_df.select(*[field.name for field in LINE_FIELDS])


def _read(spark: SparkSession, root: str) -> DataFrame:
    with settings(spark, listing_settings(spark)):
        return spark.read.schema(INDEX_SCHEMA).parquet(escape_glob(root))
