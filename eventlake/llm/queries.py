"""Queries that run the text operators with fixed parameters on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``)
and ``benchmark`` (``item_id``, ``text``). Each query covers every document. Large results, such as
token ids, are reduced to digests that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    decontamination,
    licenses,
    packing,
    pii,
    quality_rules,
    simhash,
)
from eventlake.llm.language_model import LanguageModel
from eventlake.llm.quality_classifier import THRESHOLD, QualityClassifier
from eventlake.llm.token_counts import count_tokens
from eventlake.session import scratch_path
from eventlake.storage.files import escape_glob, make_temporary_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = LanguageModel.train(
        docs.filter(~is_held_out), _make_temp_path(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.statistics.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with spans as ``license:start:end``."""
    matches = F.col("license_matches")
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(matches).cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        F.array_max(matches["containment"]).alias("best_containment"),
        _format_spans(matches, "license").alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(docs, _read_training_labels(spark, data_dir))
    return quality_rules.apply_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, starting from a cold cache."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, COUNTING_TOKENIZER, _make_temp_path(spark, "token-counts")
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    scored = train_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the seed spans."""
    annotated_docs = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    spans = F.col("pii_spans")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    seed_spans = F.filter(spans, lambda span: span["kind"] != pii.DISCOVERED_KIND)
    return annotated_docs.select(
        "doc_id",
        *(count_spans(kind.name) for kind in pii.SEED_KINDS),
        F.sha2(_format_spans(seed_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(docs, PACKING_TOKENIZER, PACKING_END_ID)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def train_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the documents in ``data_dir``, excluding held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return QualityClassifier.train(docs, _read_training_labels(spark, data_dir))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_label_held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def _is_label_held_out() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _make_temp_path(spark: SparkSession, label: str) -> str:
    return f"{make_temporary_folder(spark, scratch_path(spark, label))}/{label}"
