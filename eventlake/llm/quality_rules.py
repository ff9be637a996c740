"""Interpretable quality rules on text statistics: two base rules and a learned decision list.

The statistics and rules are built-in expressions, evaluated in one pass without a shuffle.
Only the threshold search runs on the driver, using the statistics of a bounded labelled sample.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.columns import let, valid_utf8_text
from eventlake.llm.decision_lists import Rule, learn_decision_list
from eventlake.llm.frames import sample_labelled_docs, with_struct_fields

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_EXAMPLES = 10_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics for ``text``, all zero if it is null. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    - ``n_symbols`` (characters in ``#*$%&|<>``) and ``n_capitals`` (A to Z);
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """

    def build_stats_struct(text: Column, words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in stats.items())
        )

    def compute_stats(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        return let(
            words,
            lambda words: let(
                lines, lambda lines: build_stats_struct(text, words, lines)
            ),
        )

    return with_struct_fields(docs, let(valid_utf8_text(), compute_stats))


def feature_columns() -> dict[str, Column]:
    """Return the features available to rules, derived from the ``with_statistics`` columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rejection rules on at most ``max_examples`` documents from ``sample_labelled_docs``.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad. Examples that fail the base
    rules are excluded because they are rejected anyway. With no bad examples, returns no rules.
    """
    sample = with_statistics(sample_labelled_docs(docs, labels, max_examples))
    features = feature_columns()
    rows = sorted(
        sample.select(
            "draw", _fails_base_rules(), "label", *features.values()
        ).collect()
    )
    examples = np.array([row[2:] for row in rows if not row[1]], float).reshape(
        -1, 1 + len(features)
    )
    return learn_decision_list(dict(zip(features, examples.T[1:])), examples[:, 0] == 0)


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression returning the first matching rule's description, or null."""
    features = feature_columns()
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the statistics, ``base_failed``, ``failed_rule`` and ``kept`` (true if no rule failed).

    ``base_failed`` flags texts that are too short (including null and empty ones) or too
    repetitive. No rows are dropped, and each is evaluated on its text alone.
    """
    rule_results = {
        "base_failed": _fails_base_rules(),
        "failed_rule": first_failed_rule(rules),
    }
    passes_rules = ~F.col("base_failed") & F.col("failed_rule").isNull()
    return (
        with_statistics(docs).withColumns(rule_results).withColumn("kept", passes_rules)
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, so this takes O(n log n) time even for very long texts.
    """

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                F.get(ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram
    )
    covered_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(words) > REPEAT_WINDOW, covered_count).otherwise(0)
