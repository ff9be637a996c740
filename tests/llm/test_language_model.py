"""Tests for compressed sequences, the trie and the n-gram model, using list and dict references."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm import packets, queries
from eventlake.llm.elias_fano import EliasFano, PackedInts
from eventlake.llm.language_model import STEPS_PER_DECADE, LanguageModel
from eventlake.llm.ngram_trie import NgramTrie, build_levels
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    tokenize_words,
)
from tests.support import get_sample_dir

END_TOKEN = None
non_negative_ints = st.one_of(
    st.integers(0, 70), st.integers(0, 70_000), st.integers(0, 1 << 62)
)
no_deadline = settings(deadline=None, database=None)


class ReferenceModel:
    """Reference n-gram model that applies the smoothing formula per token, without quantization."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[i:] for i in range(order))
            self.contexts.update(ngram[i:-1] for i in range(order))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = [END_TOKEN] * (self.order - 1) + tokenize_words(text) + [END_TOKEN]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def prior(self, word) -> float:
        return (self.counts[(word,)] + 1) / (
            self.contexts[()] + len(self.vocabulary) + 1
        )

    def probability(self, ngram) -> float:
        base_weight = 1 / (self.counts[ngram[-2:-1]] + 200)
        weights = {n: base_weight * 8 ** (n - 2) for n in range(2, self.order + 1)}
        numerator = self.prior(ngram[-1]) + sum(
            w * self.counts[ngram[-n:]] for n, w in weights.items()
        )
        return numerator / (
            1 + sum(w * self.contexts[ngram[-n:-1]] for n, w in weights.items())
        )


@no_deadline
@given(
    st.lists(non_negative_ints, max_size=200), st.lists(non_negative_ints, max_size=20)
)
def test_elias_fano_matches_sorted_list(values, extra_targets):
    values, targets = sorted(values), values + extra_targets
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_exact_match = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


def test_integer_encodings_are_compact():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000 * 256, 100_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 10.1
    small_values = values % 1000 - 500
    packed = PackedInts(PackedInts.encode(small_values))
    assert (
        packed.width == 10
        and (packed[np.arange(len(small_values))] == small_values).all()
    )


@no_deadline
@given(
    *[st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 5, 1 << 61])] * 3), max_size=30)]
    * 2
)
def test_trie_finds_longest_stored_prefix(stored_paths, query_paths):
    def to_path_array(rows):
        return np.array(rows, np.int64).reshape(-1, 3).T

    levels = build_levels(to_path_array(stored_paths), np.ones(len(stored_paths)))
    values = [
        (10 * level.counts + depth).astype(np.int64)
        for depth, level in enumerate(levels)
    ]
    counts, actual_values = NgramTrie(NgramTrie.encode(levels, values)).look_up(
        to_path_array(query_paths), -1
    )
    prefix_counts = Counter(
        path[: depth + 1] for path in stored_paths for depth in range(3)
    )
    # Every word has a top-level node, even if no path starts with it.
    prefix_counts.update({(word,): 0 for path in stored_paths for word in path})
    for path, count, value in zip(query_paths, counts, actual_values):
        prefix_values = [
            10 * prefix_counts[path[: d + 1]] + d
            for d in range(3)
            if path[: d + 1] in prefix_counts
        ]
        assert (count, value) == (prefix_counts[path[:1]], [-1, *prefix_values][-1])


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(0, 3), *[st.integers(-(1 << 63), (1 << 63) - 1)] * 2)
    )
)
def test_packets_round_trip(rows):
    lanes, *columns = np.array(rows, np.int64).reshape(-1, 3).T
    unpacked = packets.unpack([packets.pack(lanes, columns, 4)])
    actual = [
        (lane, *row) for lane, chunks in unpacked for chunk in chunks for row in chunk.T
    ]
    assert sorted(actual) == sorted(rows)


@pytest.mark.parametrize(
    ("order", "common_words", "fan_out"), [(2, 65_000, 1024), (3, 25, 2)]
)
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, common_words, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    train_docs = [
        *make_edge_case_docs(),
        *((i, generate_text(i, 80)) for i in range(40)),
    ]
    eval_docs = [
        *train_docs,
        *((500 + i, generate_text(500 + i, 60, 9000)) for i in range(20)),
    ]
    path = str(tmp_path / "a model")
    LanguageModel.train(
        make_docs_df(spark, train_docs), path, order, 5000, common_words
    )
    model = LanguageModel.open(spark, path)
    reference = ReferenceModel([text for _, text in train_docs], order)
    assert (
        model.statistics.shards > 5
        and model.statistics.tokens == reference.contexts[()]
    )

    ngrams_by_doc = defaultdict(list)
    for doc_id, text in eval_docs:
        ngrams_by_doc[doc_id] += reference.grams(text)
    rows = records(model.score(make_docs_df(spark, eval_docs)))
    assert len(rows) == len(ngrams_by_doc)
    for row in rows:
        ngrams = ngrams_by_doc[row["doc_id"]]
        assert row["n_tokens"] == len(ngrams)
        assert row["n_known"] == sum(ngram[-1:] in reference.counts for ngram in ngrams)
        expected_unigram_score = sum(
            math.log10(reference.prior(ngram[-1])) for ngram in ngrams
        )
        assert row["unigram_score"] == pytest.approx(expected_unigram_score, rel=1e-10)
        expected = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        assert row["score"] == pytest.approx(
            expected, abs=0.5 * len(ngrams) / STEPS_PER_DECADE
        )

    for ngram in ngrams_by_doc[500][:4]:
        total = sum(
            reference.probability((*ngram[:-1], word))
            for word in [*reference.vocabulary, "unseen"]
        )
        assert total == pytest.approx(1)


def test_rare_contexts_are_weighted_by_their_own_count(spark, tmp_path):
    texts = ["the " * 5000, *(f"first{n} second{n} " * (n + 1) for n in range(12))]
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    reference = ReferenceModel(texts, 2)
    model = LanguageModel.train(
        docs_df, str(tmp_path), shard_tokens=1000, common_words=1
    )
    for row in records(model.score(docs_df)):
        ngrams = reference.grams(texts[row["doc_id"]])
        expected = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        assert row["score"] == pytest.approx(
            expected, abs=0.5 * len(ngrams) / STEPS_PER_DECADE
        )


def test_model_outperforms_baseline_on_held_out_documents(spark):
    rows = records(
        queries.language_model_scores(spark, get_sample_dir("sf0.1")).filter("held_out")
    )
    assert (
        sum(row["base_score"] for row in rows) < sum(row["score"] for row in rows) < 0
    )


def test_handles_empty_input(spark, tmp_path):
    model = LanguageModel.train(make_docs_df(spark, []), str(tmp_path))
    assert model.score(make_docs_df(spark, [])).collect() == []
    assert model.score(make_docs_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    with pytest.raises(FileExistsError):
        LanguageModel.train(make_docs_df(spark, []), str(tmp_path))
