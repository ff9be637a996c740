"""Tests for the quality rules and classifier, covering exact statistics and held-out accuracy."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventlake.llm import quality_rules, queries
from eventlake.llm.decision_lists import Condition, Rule, learn_decision_list
from eventlake.llm.frames import sample_labelled_docs
from eventlake.llm.quality_classifier import (
    QualityClassifier,
    ClassifierConfig,
    ftrl_update,
)
from tests.llm import corpus
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
)
from tests.support import get_sample_dir


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def assert_accurate_on_held_out(predictions: dict[int, bool]) -> None:
    held_out = [
        row
        for row in corpus.load_sample_table("labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    ]
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        ids = {row["doc_id"] for row in held_out if row["quality"] == label}
        class_preds = [predictions[doc_id] for doc_id in ids & predictions.keys()]
        assert len(class_preds) >= 5 and class_preds.count(
            bool(label)
        ) >= min_recall * len(class_preds)


def reference_statistics(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_statistics_match_reference_and_rules_apply_in_order(spark):
    texts = [
        "a a a a",
        "a b c",
        "x y\n \nx y\nx y\r\n \nX y",
        f"{generate_text(1, 60)} #<>",
        "z " * 9000,
    ]
    docs = [
        *make_edge_case_docs(),
        *enumerate(texts),
        *((i, generate_text(i, 60, 12)) for i in range(10, 30)),
    ]
    symbol_rule = Rule(
        (Condition("symbols_per_word", True, 0.04), Condition("n_words", True, 20))
    )
    length_rule = Rule((Condition("n_words", False, 65),))
    result_df = quality_rules.apply_rules(
        make_docs_df(spark, docs), [symbol_rule, length_rule]
    )
    corpus.assert_no_python_udfs(result_df)
    rows = records(result_df)
    assert_extra_columns_preserved(rows)
    assert len(rows) == len(docs)
    for row in rows:
        expected = reference_statistics(row["text"])
        assert {name: row[name] for name in expected} == expected
        first_match = (
            symbol_rule
            if row["doc_id"] == 3
            else length_rule if row["n_words"] <= 65 else None
        )
        failed_rule = first_match and str(first_match)
        assert (row["failed_rule"], row["kept"]) == (
            failed_rule,
            not (failed_rule or row["base_failed"]),
        )


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(4)
    train_features, test_features = (
        dict(zip("abcd", rng.random((4, 3000)))) for _ in range(2)
    )

    def get_true_labels(features):
        return (features["a"] > 0.85) | ((features["b"] <= 0.3) & (features["c"] > 0.6))

    rules = learn_decision_list(
        train_features, get_true_labels(train_features) ^ (rng.random(3000) < 0.02)
    )
    predicted = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (
        2 <= len(rules) <= 4
        and (predicted == get_true_labels(test_features)).mean() > 0.985
    )
    assert learn_decision_list(train_features, rng.random(3000) < 0.1) == []


def test_learned_rules_are_accurate(spark):
    rows = records(queries.quality_rule_verdicts(spark, get_sample_dir("sf0.01")))
    assert_accurate_on_held_out(
        {r["doc_id"]: r["kept"] for r in rows if r["n_words"] >= 50}
    )


def test_classifier_is_accurate(spark):
    rows = records(queries.quality_scores(spark, get_sample_dir("sf0.01")))
    assert_accurate_on_held_out({row["doc_id"]: row["predicted"] == 1 for row in rows})


def test_ftrl_update_matches_published_algorithm():
    config = ClassifierConfig(alpha=0.5, l1=0.3, l2=0.2)
    rng = np.random.default_rng(1)
    state = np.zeros((2, 8))
    z = [0.0] * 8
    n = [0.0] * 8
    for _ in range(200):
        buckets, values, label = (
            rng.permutation(8)[:3],
            rng.random(3),
            int(rng.integers(2)),
        )
        ftrl_update(state, buckets, values, label, config)
        weights = [
            (
                (math.copysign(0.3, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
                if abs(z[i]) > 0.3
                else 0
            )
            for i in buckets
        ]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, weight, gradient in zip(buckets, weights, error * values):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weight
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_classifier_handles_edge_cases(spark):
    # Synthetic texts, deliberately corrupted.
    corrupted_docs = [(i, generate_text(i, 60).replace(" ", "### ")) for i in range(20)]
    docs = [
        *make_edge_case_docs(),
        *corrupted_docs,
        *((i, generate_text(i, 60)) for i in range(20, 60)),
    ]
    labels = [(i, int(i >= 20)) for i in range(0, 60, 2)] + [
        (900, 1),
        (None, 0),
        (901, None),
    ]
    model = QualityClassifier.train(
        make_docs_df(spark, docs), make_labels_df(spark, labels)
    )
    rows = records(model.score(make_docs_df(spark, docs)))
    assert_extra_columns_preserved(rows)
    assert len(rows) == len(docs) and all(0 <= row["score"] <= 1 for row in rows)
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert scores[900] == scores[901] == scores[902]
    assert all((scores[i] >= 0.5) == (i >= 20) for i in range(60))
    assert model.keep_good(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("share_in_use", [0, 0.5])
def test_classifier_save_and_load_round_trip(spark, tmp_path, share_in_use):
    rng = np.random.default_rng(2)
    path = str(tmp_path / "model[1].json")
    weights = rng.standard_normal(256, np.float32) * (rng.random(256) < share_in_use)
    model = QualityClassifier(ClassifierConfig(ngram_words=3, hash_bits=8), weights)
    model.save(spark, path)
    loaded_model = QualityClassifier.open(spark, path)
    assert (
        loaded_model.settings == model.settings
        and (loaded_model.weights == weights).all()
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_empty_labels_reject_no_additional_documents(spark):
    docs_df = make_docs_df(spark, [(1, generate_text(1, 60))])
    labels_df = make_labels_df(spark, [])
    assert quality_rules.learn_rules(docs_df, labels_df) == []
    assert quality_rules.apply_rules(docs_df, []).first().kept
    assert quality_rules.apply_rules(make_docs_df(spark, []), []).collect() == []
    assert (
        QualityClassifier.train(docs_df, labels_df).score(docs_df).first().score == 0.5
    )


def test_sampling_respects_limit_and_skips_invalid_or_conflicting_labels(spark):
    docs_df = make_docs_df(spark, [(i % 10, f"text {i}") for i in range(30)])
    labels_df = make_labels_df(
        spark, [(0, 0), (0, 1), (1, None), (2, 7), (3, 1), (3, 1), (4, 0), (5, 1)]
    )
    assert sorted(
        row.label for row in sample_labelled_docs(docs_df, labels_df, 9).collect()
    ) == [0, 1, 1]
    assert sample_labelled_docs(docs_df, labels_df, 2).count() == 2
