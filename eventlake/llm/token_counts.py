"""Compute and cache token counts per distinct text and tokenizer version."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.columns import valid_utf8_text
from eventlake.llm.frames import with_lookup
from eventlake.llm.presence import KeyFilter
from eventlake.llm.tasks import map_texts
from eventlake.llm.tokenization import TokenizerFile
from eventlake.session import materialize
from eventlake.storage.files import exists, escape_glob

CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns computed from the normalised text.

    ``cache_path`` is a Parquet table of counts keyed by content digest and tokenizer version,
    created if missing. Each distinct uncached text is encoded once and its count appended. Entries
    are immutable, so an interrupted or repeated job leaves a valid cache.

    Normalisation replaces null with an empty string (zero tokens) and repairs invalid UTF-8, then
    applies ``normalise`` if given. All rows are preserved, including duplicates; ids are not used.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    content = normalise(valid_utf8_text()) if normalise else valid_utf8_text()
    content = F.coalesce(content, F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    tokenizer_version = tokenizer.version_digest()

    texts = docs.select(digest.alias("digest"), content.alias("text"))
    misses = _find_cache_misses(
        texts, _read_cached_counts(spark, cache_path, tokenizer_version)
    )
    if misses is not None:
        get_encoder = tokenizer.on_workers(spark)

        def count_batch_tokens(batch: pa.Array) -> pa.Array:
            return get_encoder().encode(batch).value_lengths()

        counts = misses.select(
            "digest", map_texts(count_batch_tokens, "bigint").alias("n_tokens")
        )
        entries = counts.hint("rebalance", "digest").withColumn(
            "tokenizer", F.lit(tokenizer_version)
        )
        entries.write.mode("append").partitionBy("tokenizer").parquet(cache_path)

    sized_docs = docs.withColumn("n_bytes", F.octet_length(content).cast("bigint"))
    return with_lookup(
        sized_docs,
        digest,
        _read_cached_counts(spark, cache_path, tokenizer_version),
        "n_tokens",
    )


def _read_cached_counts(
    spark: SparkSession, cache_path: str, tokenizer_version: str
) -> DataFrame:
    if exists(spark, cache_path):
        entries = spark.read.schema(CACHE_SCHEMA).parquet(escape_glob(cache_path))
    else:
        entries = spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    version_entries = entries.filter(F.col("tokenizer") == tokenizer_version)
    return version_entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _find_cache_misses(texts: DataFrame, cached_counts: DataFrame) -> DataFrame | None:
    """Return the uncached rows of ``texts`` deduplicated by digest, or None if all are cached.

    Digests are joined first, and bitmap filters are built from the result. A text is shuffled only
    if the filters cannot prove that it is either already cached, or both new and unique.
    """
    digest_stats = texts.groupBy("digest").count().join(cached_counts, "digest", "left")
    is_new = F.col("n_tokens").isNull()
    digest_stats = digest_stats.select(
        "digest",
        is_new.alias("is_new"),
        (is_new & (F.col("count") == 1)).alias("is_sole"),
    )
    digest_stats = materialize(digest_stats, "digests")
    new_digests = digest_stats.filter("is_new").select("digest")
    if new_digests.isEmpty():
        return None
    cached_or_duplicate = KeyFilter.of(digest_stats.filter("NOT is_sole"), "digest")
    candidates = KeyFilter.of(new_digests, "digest").possible(
        cached_or_duplicate.possible(texts)
    )
    confirmed_misses = candidates.dropDuplicates(["digest"]).join(
        new_digests, "digest", "left_semi"
    )
    return cached_or_duplicate.absent(texts).unionByName(confirmed_misses)
