"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlake.llm.decontamination import GAP, find_contamination, remove_contamination
from eventlake.llm.window_filter import WindowFilter
from tests.llm.brute_force import WORD_PATTERN, reference_overlap
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
    tokenize_words,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(6, 1 << 20), (10, 400), (1, 1 << 20)]
)
def test_contamination_matches_reference(spark, window, shard_bytes):
    # A tiny vocabulary makes items share substrings and contain each other.
    rng = random.Random(window)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice(" ,\n") for _ in range(num_words)
        )

    items = [(i, make_text(rng.choice([4, 5, 7, 12, 30]))) for i in range(30)]
    items += [(30, None), (31, "?!"), (None, "two words"), (3, make_text(9))]
    items += [items[0], (40, items[1][1])]
    docs = [
        (i, f"{make_text(i)} other {make_text(9)}{items[i % 30][1]}") for i in range(60)
    ]
    docs += make_edge_case_docs()
    result_df = find_contamination(
        make_docs_df(spark, docs), make_benchmark_df(spark, items), window, shard_bytes
    )
    rows = records(result_df)
    assert_extra_columns_preserved(rows)
    actual = [
        (row["doc_id"], row["n_words"], row["n_hit"], row["item_ids"]) for row in rows
    ]
    assert_same_rows(
        actual, [(i, *reference_overlap(text, items, window)) for i, text in docs]
    )
    for row in rows:
        for span in row["spans"]:
            span_words = tokenize_words(row["text"], WORD_PATTERN)[
                span["first_word"] : span["end_word"]
            ]
            assert (
                tokenize_words(row["text"][span["start"] : span["end"]], WORD_PATTERN)
                == span_words
            )


def test_removes_contaminated_passages_and_preserves_clean_text(spark):
    item = generate_text(70, 25)
    prefix = f"Ünï 😀 {generate_text(71, 40)}"
    suffix = generate_text(72, 40)
    excerpt = " ".join(item.split()[5:17])
    near_miss = (4, f"{prefix} {' '.join(item.split()[:9])}")
    docs = [
        (1, f"{prefix}\n{item.upper()}. {suffix} ({excerpt})"),
        (2, f"Q: {item}"),
        near_miss,
    ]
    docs_df = make_docs_df(spark, [*docs, *make_edge_case_docs()]).withColumn(
        "n_chars", F.lit(-1)
    )
    rows = records(remove_contamination(docs_df, make_benchmark_df(spark, [(1, item)])))
    assert_extra_columns_preserved(rows)
    assert list(rows[0]) == docs_df.columns
    cleaned = f"{prefix}\n{GAP}. {suffix} ({GAP})"
    expected = [
        (1, cleaned, len(cleaned)),
        *((*doc, -1) for doc in [near_miss, *make_edge_case_docs()]),
    ]
    assert_same_rows(
        [(row["doc_id"], row["text"], row["n_chars"]) for row in rows], expected
    )
    matches_df = find_contamination(
        make_docs_df(spark, docs), make_benchmark_df(spark, [(1, item)])
    )
    assert_same_rows(
        matches_df.select("doc_id", "longest_match"), [(1, 25), (2, 25), (4, 0)]
    )


@pytest.mark.parametrize("item_bytes", [1, 2000, 40_000])
def test_window_filter_has_no_false_negatives_at_any_size(item_bytes):
    items = [generate_text(n, 40) for n in range(200)] + ["Short, item!", "", "?"]
    window_filter = WindowFilter.sized_for(item_bytes, 10)
    for shard in (items[:120], [], items[120:]):
        window_filter.add(pa.array(shard, pa.string()))
    passages = [
        " ".join(item.split()[n % 31 :][:10]) for n, item in enumerate(items[:200])
    ]
    contaminated_texts = [
        *passages,
        *(f"{generate_text(7, 30)}\n{p.upper()}." for p in [*passages, "short item"]),
    ]
    assert all(window_filter.may_match(pa.array(contaminated_texts)).to_pylist())
    if item_bytes >= sum(map(len, items)):
        clean_texts = [generate_text(1000 + n, 300) for n in range(300)] + [
            "",
            "short",
            "item",
        ]
        assert window_filter.may_match(pa.array(clean_texts)).true_count <= 3


def test_corpus_scans_do_not_grow_with_shard_count(spark):
    items = [(n, generate_text(n, 30)) for n in range(12)]
    docs = [
        (n, f"{generate_text(100 + n, 50)} {items[n][1] if n < 12 else ''}")
        for n in range(40)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_docs_df(spark, docs, extra=False)
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    result_df = find_contamination(
        instrumented_df, make_benchmark_df(spark, items), shard_bytes=250
    )
    expected = [(n, [str(n)] if n < 12 else []) for n in range(40)]
    assert_same_rows(result_df.select("doc_id", "item_ids"), expected)
    assert rows_read.value <= 3 * len(docs)


@pytest.mark.parametrize("count", [1, 4])
def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch, count):
    items = [(n, generate_text(n, 30)) for n in range(count)]
    docs_df = make_docs_df(spark, [*items, (9, generate_text(9, 30))])
    benchmark_df = make_benchmark_df(spark, items)
    monkeypatch.setattr(
        type(benchmark_df), "toArrow", lambda _: pytest.fail("items were collected")
    )
    result_df = find_contamination(docs_df, benchmark_df, shard_bytes=100).select(
        "doc_id", "item_ids"
    )
    assert dict(result_df.collect()) == {9: []} | {n: [str(n)] for n in range(count)}


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    row = find_contamination(
        make_docs_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
