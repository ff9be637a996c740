"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.text import hash_text


def expand_struct_once(df: DataFrame, column: str) -> DataFrame:
    """Expand an expensive struct column into its fields, evaluating it only once per row.

    Catalyst's predicate pushdown inlines a projected expression into the filter once per
    reference. It does not do so through a generator, so a single-row ``inline`` acts as a barrier.
    """
    return df.selectExpr(f"* EXCEPT ({column})", f"inline(array({column}))")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python workers."""
    nulls = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_hex_hashes(df: DataFrame) -> DataFrame:
    """Convert every binary column to a lowercase hex string."""
    return df.withColumns(
        {name: hash_text(name) for name, dtype in df.dtypes if dtype == "binary"}
    )


def top_per_group(
    df: DataFrame, group_key: str, order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
