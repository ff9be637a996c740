"""A word n-gram model of a whole corpus, stored as sharded Elias-Fano tries on shared storage.

The model is not pruned, so it grows with the corpus and no single machine holds all of it. To score
texts, their n-grams are shuffled to the owning shard, which returns partial sums per document
(Brants et al., "Large Language Models in Machine Translation", 2007).

Smoothing. The add-one unigram probability serves as a Dirichlet prior, to which the weighted counts
for each context are added::

    p(w | u v) = (p(w) + a(v) c(v w) + 8 a(v) c(u v w)) / (1 + a(v) c(v) + 8 a(v) c(u v))

The denominator depends only on the n-gram ending at the previous word, so it is included in that
n-gram's cost (Heafield et al., "Language Model Rest Costs and Space-Efficient Storage", 2012). Trie
paths store n-grams in reverse, so a token needs just one quantised value from one path of one trie.

Sharding. Paths are partitioned by the n-gram's last word. The most common words would cause skew,
so their counts are broadcast and their keys are salted with the previous word. During training,
paths are first grouped by the previous word, where their counts sum to that word's count. This
total is shuffled with each path to its shard, so every context is weighted by its global count.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.columns import doc_id, valid_utf8_text
from eventlake.llm.ngram_trie import Level, NgramTrie, build_levels
from eventlake.llm.packets import (
    PACKET_SCHEMA,
    shuffle_packets,
    pack,
    sum_by_key,
    unpack,
)
from eventlake.llm.tasks import cache_per_worker, iter_text_blocks
from eventlake.llm.words import WordBatch, mix64
from eventlake.session import materialize, settings
from eventlake.storage import files

ORDER = 2
SHARD_TOKENS = 2_000_000
# Number of words whose counts are broadcast. Their ranks serve as ids and fit two bytes in packets.
COMMON_WORDS = 65_000
# Log10 probabilities are quantised to multiples of 1 / STEPS_PER_DECADE.
STEPS_PER_DECADE = 256

# A context with this count gets an interpolation weight of 1/3; very frequent ones approach 1/2.
_PRIOR_COUNT = 200
# Each additional word of context multiplies the weight of a count by this factor.
_CONTEXT_GAIN = 8
# End-of-text token id, also used as padding before the start of a text.
_END_TOKEN = 0
_NULL_ID = -(1 << 63)
_BLOCK_BYTES = 6 << 20
_METADATA_FILE = "model.json"
# Delete a job's shuffle files as soon as it ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCORE_SUMS_SCHEMA = "doc_id bigint, n_tokens bigint, n_unknown bigint, cost bigint, unigram_score double"


@dataclass(frozen=True)
class ModelStatistics:
    """Model statistics shared with every task, bounded in size by the number of common words."""

    order: int
    shards: int
    texts: int
    tokens: int
    distinct_tokens: int
    common_hashes: list[int]
    common_counts: list[int]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model in a directory that all executors can access through ``pyarrow.fs``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended per
    text. Words are identified by 62 bits of their hash.
    """

    path: str
    statistics: ModelStatistics

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str,
        order: int = ORDER,
        shard_tokens: int = SHARD_TOKENS,
        common_words: int = COMMON_WORDS,
    ) -> LanguageModel:
        """Count all n-grams in the ``text`` column and write the model to ``path``.

        ``path`` must be new or empty. A model trained on no documents scores every text as zero.
        """
        spark = docs.sparkSession
        if order < 2:
            raise ValueError("order must be at least 2")
        if files.has_entries(spark, path):
            raise FileExistsError(f"{path} is not empty")
        texts = docs.select(valid_utf8_text().alias("text"))
        statistics = _collect_statistics(texts, order, shard_tokens, common_words)
        model = cls(files.qualified_uri(spark, path), statistics)
        get_worker = cache_per_worker(spark, _Worker, model.path, asdict(statistics))

        counts = texts.mapInArrow(
            lambda batches: get_worker().send_counts(batches), PACKET_SCHEMA
        )
        counts = shuffle_packets(counts, statistics.shards, whole_lanes=True)
        counts = counts.mapInArrow(
            lambda batches: get_worker().count_contexts(batches), PACKET_SCHEMA
        )
        # Write a file for every shard, even an empty one, so a missing file is always an error.
        sharded_counts = shuffle_packets(counts, statistics.shards, whole_lanes=True)
        trie_sizes = sharded_counts.mapInArrow(
            lambda batches: get_worker().build_tries(batches), "bytes bigint"
        )
        with settings(spark, _SHUFFLE_CLEANUP_CONF):
            total_bytes = trie_sizes.agg(F.sum("bytes")).collect()[0][0]
        metadata = json.dumps({"bytes": total_bytes, "statistics": asdict(statistics)})
        files.create_text(spark, f"{path}/{_METADATA_FILE}", metadata)
        return model

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Open a fully trained model stored at ``path``."""
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        return cls(
            files.qualified_uri(spark, path), ModelStatistics(**metadata["statistics"])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return token counts and log10 probabilities for each ``doc_id``.

        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``score`` is the log
        probability under the model, and ``unigram_score`` is the unquantised log probability under
        its add-one prior. A null or empty text has only an end token. Rows with the same id,
        including null, are aggregated into one row. Other columns are ignored.
        """
        spark = docs.sparkSession
        get_worker = cache_per_worker(
            spark, _Worker, self.path, asdict(self.statistics)
        )
        n_partitions = max(
            self.statistics.shards,
            2 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
        queries = texts.mapInArrow(
            lambda batches: get_worker().send_questions(batches), PACKET_SCHEMA
        )
        # Any task can open any shard, so the queries for a hot shard can be split across tasks.
        queries = shuffle_packets(queries, self.statistics.shards)
        partial_scores = queries.mapInArrow(
            lambda batches: get_worker().answer(batches, n_partitions), PACKET_SCHEMA
        )
        return (
            shuffle_packets(partial_scores, n_partitions)
            .mapInArrow(_sum_partial_scores, _SCORE_SUMS_SCHEMA)
            .groupBy(F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"))
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                (F.sum("n_tokens") - F.sum("n_unknown")).alias("n_known"),
                F.sum("unigram_score").alias("unigram_score"),
                (-F.sum("cost") / STEPS_PER_DECADE).alias("score"),
            )
        )


def _collect_statistics(
    texts: DataFrame, order: int, shard_tokens: int, common_words: int
) -> ModelStatistics:
    partial_counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    with settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        counts = materialize(counts, "vocabulary")
    end_token_count = F.sum(F.when(F.col("word").isNull(), F.col("count")))
    n_texts, n_tokens, n_distinct = counts.agg(
        end_token_count, F.sum("count"), F.count("*")
    ).first()
    word_counts = counts.filter(F.col("word").isNotNull())
    top_words = (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(common_words)
        .toArrow()
        .to_pydict()
    )
    n_shards = math.ceil((n_tokens or 1) / shard_tokens)
    return ModelStatistics(
        order,
        n_shards,
        n_texts or 0,
        n_tokens or 0,
        n_distinct,
        top_words["word"],
        top_words["count"],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts by word hash. The row with a null word holds the number of texts."""
    for batch in batches:
        hashes, counts = [], []
        for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            vocab_hashes, vocab_indices = WordBatch.split(
                batch["text"][block]
            ).vocabulary()
            hashes.append(vocab_hashes.view(np.int64))
            counts.append(np.bincount(vocab_indices))
        if hashes:
            word_counts = sum_by_key([np.concatenate(hashes)], [np.concatenate(counts)])
            yield pa.record_batch(word_counts, ["word", "count"])
            yield pa.record_batch(
                [pa.nulls(1, pa.int64()), [len(batch)]], ["word", "count"]
            )


def _sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in _SCORE_SUMS_SCHEMA.split(",")]
    for _, chunks in unpack(batches):
        for doc_ids, *counts, unigram_scores in chunks:
            yield pa.record_batch(
                sum_by_key([doc_ids], [*counts, unigram_scores.view(np.float64)]),
                column_names,
            )


def _hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(n_partitions)).view(np.int64)


def _context_weights(
    unigrams: Level, contexts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Return each unigram's weight. ``context_counts`` is nonzero only for rare ``contexts``."""
    counts = unigrams.counts.copy()
    is_rare = context_counts > 0
    counts[np.searchsorted(unigrams.words, contexts[is_rare])] = context_counts[is_rare]
    return 1 / (counts + _PRIOR_COUNT)


class _Worker:
    """Executor-side steps of training and scoring."""

    def __init__(self, path: str, statistics: dict):
        self._system, self._folder = fs.FileSystem.from_uri(
            path.replace("s3a://", "s3://", 1)
        )
        self._model = stats = ModelStatistics(**statistics)
        self._common_hashes = pa.array(stats.common_hashes, pa.int64())
        self._common_counts = np.array([stats.texts, *stats.common_counts], np.int64)
        self._total = stats.tokens + stats.distinct_tokens + 1

    def send_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield packets of path counts, partitioned like shards but keyed on the previous word."""
        for batch in batches:
            for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                text_indices, paths = self._paths(batch["text"][block])
                *paths, counts = sum_by_key(paths, [np.ones_like(text_indices)])
                yield pack(
                    self._shards(paths[1::-1]), [*paths, counts], self._model.shards
                )

    def count_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield packets of distinct paths by shard, with their counts and rare-context counts."""
        for _, chunks in unpack(batches):
            table = np.zeros((self._model.order + 1, 0), np.int64)
            for chunk in chunks:
                table = np.hstack([table, chunk])
                table = np.stack(sum_by_key(table[:-1], table[-1:]))
            *paths, counts = table
            # Every word is followed by a token, and all paths with the same rare context word are
            # in this partition, so their counts sum to that word's global count.
            is_rare = paths[1] >= len(self._common_counts)
            context_counts = np.zeros_like(counts)
            context_indices = np.unique(paths[1][is_rare], return_inverse=True)[1]
            context_counts[is_rare] = np.bincount(context_indices, counts[is_rare])[
                context_indices
            ]
            yield pack(
                self._shards(paths),
                [*paths, counts, context_counts],
                self._model.shards,
            )

    def build_tries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write the trie for each shard. The output is deterministic, so retries are idempotent."""
        self._system.create_dir(self._folder)
        for shard, chunks in unpack(batches):
            table = np.hstack([np.zeros((self._model.order + 2, 0), np.int64), *chunks])
            levels = self._with_common_words(build_levels(table[:-2], table[-2]))
            weights = _context_weights(levels[0], table[1], table[-1])
            trie_bytes = NgramTrie.encode(levels, self._costs(levels, weights))
            temp_path = f"{self._file(shard)}.{uuid.uuid4().hex}.draft"
            with self._system.open_output_stream(temp_path) as stream:
                stream.write(trie_bytes)
            self._system.move(temp_path, self._file(shard))
            yield pa.record_batch([[len(trie_bytes)]], ["bytes"])

    def send_questions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield query packets of per-document path counts, partitioned by shard."""
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(_NULL_ID).to_numpy()
            for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                text_indices, paths = self._paths(batch["text"][block])
                columns = sum_by_key(
                    [doc_ids[block][text_indices], *paths], [np.ones_like(text_indices)]
                )
                yield pack(self._shards(columns[1:]), columns, self._model.shards)

    def answer(
        self, batches: Iterator[pa.RecordBatch], n_partitions: int
    ) -> Iterator[pa.RecordBatch]:
        """Look up each shard's queries and yield packets of partial sums, keyed by document."""
        unknown_cost = round(math.log10(self._total) * STEPS_PER_DECADE)
        for shard, chunks in unpack(batches):
            trie = self._open(shard)
            for chunk in chunks:
                counts, costs = trie.look_up(chunk[1:-1], unknown_cost)
                # Round to multiples of a power of two so floating-point sums are order-independent.
                unigram_scores = (
                    np.rint(np.log10((counts + 1) / self._total) * 2.0**36) / 2.0**36
                )
                values = [
                    chunk[-1] * value
                    for value in (1, counts == 0, costs, unigram_scores)
                ]
                sums = sum_by_key(chunk[:1], values)
                # Keep adjacent ids in the same partition so the deltas between them stay small.
                yield pack(
                    _hash_partition(sums[0] >> 6, n_partitions), sums, n_partitions
                )

    def _paths(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's text index and reversed n-gram (its id, the previous id, etc.)."""
        words = WordBatch.split(texts)
        hashes, vocab_indices = words.vocabulary()
        ranks = (
            pc.index_in(hashes.view(np.int64), self._common_hashes)
            .fill_null(-1)
            .to_numpy()
        )
        rare_ids = (hashes >> np.uint64(2)).view(np.int64) + len(self._common_counts)
        paths = [
            np.insert(
                np.where(ranks < 0, rare_ids, ranks + 1)[vocab_indices],
                words.bounds[1:],
                _END_TOKEN,
            )
        ]
        paths.append(np.roll(paths[0], 1))
        while len(paths) < self._model.order:
            paths.append(
                np.where(paths[-1] == _END_TOKEN, _END_TOKEN, np.roll(paths[-1], 1))
            )
        return np.repeat(np.arange(len(texts)), words.counts() + 1), paths

    def _shards(self, paths: list[np.ndarray]) -> np.ndarray:
        salt = np.where(paths[0] < len(self._common_counts), paths[1], 0).view(
            np.uint64
        )
        return _hash_partition(mix64(paths[0]) + salt, self._model.shards)

    def _with_common_words(self, levels: list[Level]) -> list[Level]:
        """Add a unigram node for every common word to the shard, using its global count."""
        unigrams, bigrams, *higher_orders = levels
        n_common = len(self._common_counts)
        is_rare = unigrams.words >= len(self._common_counts)
        node_indices = np.where(
            is_rare, n_common + np.cumsum(is_rare) - 1, unigrams.words
        )
        keys = np.concatenate([np.arange(n_common), unigrams.words[is_rare]])
        counts = np.concatenate([self._common_counts, unigrams.counts[is_rare]])
        return [
            Level(np.zeros_like(keys), keys, counts),
            Level(
                node_indices[bigrams.parents],
                node_indices[bigrams.words],
                bigrams.counts,
            ),
            *(
                level._replace(words=node_indices[level.words])
                for level in higher_orders
            ),
        ]

    def _costs(self, levels: list[Level], weights: np.ndarray) -> list[np.ndarray]:
        """Return each node's quantised cost: -log10(its numerator / next token's denominator)."""
        unigrams = levels[0]
        gains = [_CONTEXT_GAIN**depth for depth in range(len(levels) - 1)]
        numerator = (unigrams.counts + 1) / self._total
        denominator = 1 + weights * unigrams.counts
        # Nothing follows an end token, so it takes the denominator of its text's first token,
        # whose context consists entirely of end tokens.
        denominator[_END_TOKEN] = 1 + weights[_END_TOKEN] * unigrams.counts[
            _END_TOKEN
        ] * sum(gains)
        word_weight = np.where(unigrams.words == _END_TOKEN, 0, weights)
        context_weight = None
        ratios = [denominator / numerator]
        for (parents, words, counts), gain, next_gain in zip(
            levels[1:], gains, [*gains[1:], 0]
        ):
            word_weight = word_weight[parents]
            context_weight = (
                weights[words] if context_weight is None else context_weight[parents]
            )
            numerator = numerator[parents] + gain * context_weight * counts
            denominator = denominator[parents] + next_gain * word_weight * counts
            ratios.append(denominator / numerator)
        return [
            np.rint(np.log10(ratio) * STEPS_PER_DECADE).astype(np.int64)
            for ratio in ratios
        ]

    def _open(self, shard: int) -> NgramTrie:
        """Memory-map a shard on the local filesystem, or read it from remote storage."""
        is_local = isinstance(self._system, fs.LocalFileSystem)
        open_file = pa.memory_map if is_local else self._system.open_input_file
        with open_file(self._file(shard)) as file:
            return NgramTrie(file.read_buffer())

    def _file(self, shard: int) -> str:
        return f"{self._folder}/shard-{shard:08d}.trie"
