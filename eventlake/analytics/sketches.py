"""Aggregations that use compact, mergeable sketches to avoid large shuffles."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import month_text, utc_day, utc_month
from eventlake.operators.frames import with_hex_hashes

# 2**14 registers: 8 KiB per sketch and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_summaries(push: DataFrame) -> DataFrame:
    """Return exact push counts and actor and repository HyperLogLog sketches per ``month``."""
    monthly = push.groupBy(utc_month("created_at").alias("month")).agg(
        F.count("*").alias("pushes"),
        F.hll_sketch_agg("actor_id", HLL_LG_CONFIG_K).alias("actor_sketch"),
        F.hll_sketch_agg("repo_id", HLL_LG_CONFIG_K).alias("repo_sketch"),
    )
    return monthly.withColumn("month", month_text("month"))


def active_counts(summaries: DataFrame) -> DataFrame:
    """Count pushes and estimate distinct actors and repositories per month, year and ``all``.

    Requires only the output of ``monthly_summaries``. A month may have multiple summary rows,
    e.g. one per load.
    """
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("pushes").alias("pushes"),
            _estimate_union_cardinality("actor_sketch").alias("actors"),
            _estimate_union_cardinality("repo_sketch").alias("repos"),
        )
    )


def rolling_actors(push: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct ``actors`` over the trailing ``days`` days for each ``day`` with pushes."""
    daily = push.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("pushes"),
        F.hll_sketch_agg("actor_id", HLL_LG_CONFIG_K).alias("sketch"),
    )
    # Explode daily sketches, rather than raw rows, into every rolling window that includes them.
    exploded = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    merged = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.sum(F.when(F.col("age") == 0, F.col("pushes"))).alias("pushes"),
        _estimate_union_cardinality("sketch").alias("actors"),
    )
    return merged.filter(F.col("pushes").isNotNull())


def frequent_before(push: DataFrame, support: float = 0.001) -> DataFrame:
    """Return the ``before`` hashes whose fraction of rows exceeds ``support``, with their ``cnt``.

    The first pass counts rows per hash bucket, using a fixed number of counters per task. A
    frequent hash always falls in a frequent bucket, so the second pass counts only hashes in those
    buckets. There are no false negatives and the counts are exact (Fang et al., "Computing Iceberg
    Queries Efficiently", 1998).
    """
    if not 0 < support < 1:
        raise ValueError("support must lie between 0 and 1")
    # Use enough buckets that infrequent hashes fill each to only about 1/16 of the threshold.
    bucket = F.pmod(F.xxhash64("before"), math.ceil(16 / support)).alias("bucket")
    hashes = push.select("before", bucket)
    is_frequent = F.col("cnt") > push.agg(F.count("*") * support).scalar()
    # Fewer than 1 / support buckets can be frequent, which bounds the broadcast size.
    frequent_buckets = (
        hashes.groupBy("bucket").agg(F.count("*").alias("cnt")).filter(is_frequent)
    )
    candidates = hashes.join(
        F.broadcast(frequent_buckets.select("bucket")), "bucket", "left_semi"
    )
    counts = candidates.groupBy("before").agg(F.count("*").alias("cnt"))
    return with_hex_hashes(counts.filter(is_frequent))


def size_quantiles(
    push: DataFrame,
    quantiles: Mapping[str, float] = SIZE_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return push counts and approximate size quantiles per ``month``, excluding null sizes."""
    accuracy = math.ceil(1 / rank_error)
    monthly = (
        push.filter(F.col("size").isNotNull())
        .groupBy(utc_month("created_at").alias("month"))
        .agg(
            F.count("*").alias("pushes"),
            F.percentile_approx("size", list(quantiles.values()), accuracy).alias(
                "sizes"
            ),
        )
    )
    quantile_cols = [F.col("sizes")[i].alias(name) for i, name in enumerate(quantiles)]
    return monthly.select(month_text("month").alias("month"), "pushes", *quantile_cols)


def _estimate_union_cardinality(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
