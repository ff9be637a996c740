"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Tasks run online updates
on their shard of the examples, and their states are averaged after each epoch (McDonald et
al., "Distributed Training Strategies for the Structured Perceptron", 2010).

N-grams are built from both words and word shapes, since shapes generalise to words unseen in the
training data. For the same reason, each n-gram also contributes to a feature for its frequency
within the text.
"""

from __future__ import annotations

import json
import math
import string
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.frames import sample_labelled_docs
from eventlake.llm.tasks import map_texts, iter_text_blocks
from eventlake.llm.words import WordBatch, hash_ngrams, mix64
from eventlake.session import materialize
from eventlake.storage import files

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

_LEARNER_BYTES = 8 << 20
_MAX_LEARNERS = 64
# Each learner makes repeated passes over its shard to reach at least this many updates per epoch.
_UPDATES_PER_EPOCH = 2500
# Caps the size of the broadcast weights and of the learner states collected to the driver.
_MAX_HASH_BITS = 22
# Number of log2 bins for n-gram frequencies.
_REPEAT_CLASSES = 6

# Maps a word's first or last byte to its character class for word shape features.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class ClassifierConfig:
    """Feature settings (``ngram_words``, ``hash_bits``) and optimiser hyperparameters."""

    ngram_words: int = 2
    hash_bits: int = 18
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1
    epochs: int = 3

    def __post_init__(self):
        if not 1 <= self.hash_bits <= _MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be between 1 and {_MAX_HASH_BITS}")

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative loss."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class SparseRows(NamedTuple):
    """A sparse matrix in COO format with one row per text. Duplicate entries are summed."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with one weight per hash bucket."""

    settings: ClassifierConfig
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ClassifierConfig = ClassifierConfig(),
        max_examples: int = MAX_EXAMPLES,
    ) -> QualityClassifier:
        """Train on at most ``max_examples`` documents selected by ``sample_labelled_docs``.

        ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad. With no usable labels,
        the model scores every text 0.5 and so rejects none.
        """
        sample = materialize(
            sample_labelled_docs(docs, labels, max_examples), "examples"
        )
        total_bytes = sample.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        num_learners = min(math.ceil(total_bytes / _LEARNER_BYTES), _MAX_LEARNERS)
        state = np.zeros((2, 1 << settings.hash_bits), np.float32)
        shards = sample.withColumn("learner", F.pmod("draw", F.lit(num_learners)))
        for _ in range(settings.epochs if num_learners else 0):
            state = _train_averaged_epoch(shards, state, settings)
        return cls(settings, settings.weights(*state))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by ``save``."""
        payload = json.loads(files.read_text(spark, path))
        settings = ClassifierConfig(**payload["settings"])
        weights = np.zeros(1 << settings.hash_bits, np.float32)
        weights[payload["buckets"]] = payload["weights"]
        return cls(settings, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings and non-zero weights to a new JSON file at ``path``."""
        buckets = np.flatnonzero(self.weights)
        payload = {
            "settings": asdict(self.settings),
            "buckets": buckets.tolist(),
            "weights": self.weights[buckets].tolist(),
        }
        files.create_text(spark, path, json.dumps(payload))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is good.

        Only ``text`` is read. Null and empty texts are scored using only the bias term.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self._probability(docs.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        settings = self.settings

        def score_block(texts: pa.Array) -> pa.Array:
            rows, buckets, values = extract_hashed_features(texts, settings)
            return pa.array(
                _sigmoid(np.bincount(rows, values * broadcast_weights.value[buckets]))
            )

        return map_texts(score_block, "double")


def extract_hashed_features(texts: pa.Array, settings: ClassifierConfig) -> SparseRows:
    """Extract a bias term and, per n-gram feature group, square roots of relative frequencies."""
    words = WordBatch.split(texts)
    hash_bits = settings.hash_bits
    text_indices = words.owners()
    all_rows = np.arange(len(texts))
    feature_groups = [
        SparseRows(all_rows, np.zeros_like(all_rows), np.ones(len(texts)))
    ]

    def add_feature_group(
        rows: np.ndarray, buckets: np.ndarray, counts: np.ndarray
    ) -> None:
        feature_groups.append(
            SparseRows(rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows]))
        )

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - hash_bits)).view(np.int64)

    for keys, include_repetition in (
        (words.hashes(), True),
        (_word_shapes(words), False),
    ):
        for n in range(1, settings.ngram_words + 1):
            hashes, positions = hash_ngrams(keys, text_indices, n)
            flat_indices = text_indices[positions] << hash_bits | to_buckets(hashes)
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            add_feature_group(
                flat_indices >> hash_bits, flat_indices & (1 << hash_bits) - 1, counts
            )
            if include_repetition:
                freq_bins = np.minimum(
                    np.log2(counts).astype(np.int64), _REPEAT_CLASSES - 1
                )
                totals = np.bincount(
                    (flat_indices >> hash_bits) * _REPEAT_CLASSES + freq_bins, counts
                )
                rows, freq_bins = np.divmod(np.flatnonzero(totals), _REPEAT_CLASSES)
                buckets = to_buckets(mix64(n * _REPEAT_CLASSES + freq_bins))
                add_feature_group(rows, buckets, totals[totals > 0])
    return SparseRows(*map(np.concatenate, zip(*feature_groups)))


def ftrl_update(
    state: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    label: int,
    settings: ClassifierConfig,
) -> None:
    """Update the accumulators ``z`` and ``n``, the rows of ``state``, in place for one example.

    ``buckets`` must not contain duplicates.
    """
    z, n = state[0][buckets], state[1][buckets]
    weights = settings.weights(z, n)
    gradient = (_sigmoid(weights @ values) - label) * values
    updated_n = n + gradient**2
    state[0][buckets] = (
        z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / settings.alpha * weights
    )
    state[1][buckets] = updated_n


def _train_averaged_epoch(
    shards: DataFrame, state: np.ndarray, settings: ClassifierConfig
) -> np.ndarray:
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def run_learner(shard: pa.Table) -> pa.Table:
        updated_state = _train_shard(
            shard.sort_by("draw"), broadcast_state.value, settings
        ).astype(np.float32)
        return pa.table(
            {"learner": shard["learner"][:1], "state": [updated_state.tobytes()]}
        )

    states_df = shards.groupBy("learner").applyInArrow(
        run_learner, "learner bigint, state binary"
    )
    states = [
        np.frombuffer(row.state, np.float32) for row in sorted(states_df.collect())
    ]
    broadcast_state.unpersist()
    return np.mean(states, axis=0).reshape(state.shape)


def _train_shard(
    shard: pa.Table, initial_state: np.ndarray, settings: ClassifierConfig
) -> np.ndarray:
    texts = shard["text"].combine_chunks()
    hash_bits = settings.hash_bits
    examples = []
    for block in iter_text_blocks(texts):
        rows, buckets, values = extract_hashed_features(texts[block], settings)
        flat_indices, inverse = np.unique(
            rows << hash_bits | buckets, return_inverse=True
        )
        buckets = (flat_indices & (1 << hash_bits) - 1).astype(np.int32)
        values = np.bincount(inverse, values).astype(np.float32)
        row_offsets = np.searchsorted(
            flat_indices >> hash_bits, np.arange(block.stop - block.start + 1)
        )
        examples += [
            (buckets[start:end], values[start:end])
            for start, end in pairwise(row_offsets)
        ]

    state = initial_state.astype(np.float64)
    labels = shard["label"].to_pylist()
    for _ in range(math.ceil(_UPDATES_PER_EPOCH / len(labels))):
        for (buckets, values), label in zip(examples, labels):
            ftrl_update(state, buckets, values, label, settings)
    return state


def _word_shapes(words: WordBatch) -> np.ndarray:
    """Encode each word's shape: the classes of its first and last bytes, and its binned length."""
    first_class = _SHAPE_OF_BYTE[words.data[words.starts]]
    last_class = _SHAPE_OF_BYTE[words.data[words.ends - 1]]
    length_bin = np.minimum((words.ends - words.starts) // 3, 5).view(np.uint64)
    return (first_class << np.uint64(16)) + (last_class << np.uint64(8)) + length_bin


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
