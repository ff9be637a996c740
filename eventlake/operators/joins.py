"""A lookup join that handles data skew by salting hot keys.

Adaptive query execution can also split a hot key, but it detects skew by compressed size. Duplicate
rows compress to almost nothing, so it misses the worst case. This join uses row counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import get_parallelism, materialize

_BUCKETS_PER_CORE = 32


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-aware ``df.join(lookup, keys, how)``; ``lookup`` has at most a few rows per key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise hot keys are salted
    across several tasks, and only their lookup rows are replicated. Detecting hot keys takes an
    extra pass over the join keys, so both sides should ideally be read from files.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the lookup's copies")
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(keys)
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    # Count rows in a fixed number of hash buckets to bound the size of the hot key table.
    parallelism = get_parallelism(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), _BUCKETS_PER_CORE * parallelism)
    bucket_counts = df.groupBy(bucket.alias("_bucket")).count()
    relative_load = (
        F.col("count") * parallelism / bucket_counts.agg(F.sum("count")).scalar()
    )
    salt_counts = bucket_counts.select(
        "_bucket", F.ceil(4 * relative_load).alias("_salts")
    )
    hot_buckets = materialize(salt_counts.filter(F.col("_salts") > 1), "hot-keys")
    if hot_buckets.isEmpty():
        return df.join(lookup, keys, how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_bucket", bucket).join(
            F.broadcast(hot_buckets), "_bucket", "left"
        )
        return joined.fillna(1, "_salts")

    # Salt by partition ID rather than row position, so task retries produce the same salts.
    salt = F.pmod(F.spark_partition_id(), F.col("_salts")).alias("_salt")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    # Equal keys only produce the same hash if their types match.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted = with_salt_count(df).select(*df.columns, salt)
    replicated_lookup = with_salt_count(lookup).select(*lookup.columns, all_salts)
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Check Spark's size estimate (file size, for stored data) against the broadcast threshold."""
    limit = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )
