"""Tests for PII detection and redaction, checked against reference regexes. All PII is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlake.llm import pii
from tests.llm.brute_force import reference_seed_spans
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    records,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"@@..--__  \n+()%é😀07",
    *("ann", "a@b.c", "example.com", "1.2.3.4", "256", "0000255", "+1 (555) 010-0199"),
    *("4111 1111 1111 1111", "4111111111111112", "+30569309025904"),
]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    docs = [
        (i, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(600)
    ] + make_edge_case_docs()
    docs += [
        (1, "7 " * 30_000),
        (2, "a@" + "b." * 20_000 + "c"),
        (3, "x@y.z, 10.0.0.1; " * 2000),
    ]
    docs_df = make_docs_df(spark, docs)
    assert_no_python_udfs(pii.find_mentions(docs_df))
    rows = records(pii.find_personal_data(docs_df))
    assert_extra_columns_preserved(rows)
    assert len(rows) == len(docs)
    for row in rows:
        spans = [tuple(span.values()) for span in row["pii_spans"]]
        seed_spans = [span for span in spans if span[0] != pii.DISCOVERED_KIND]
        assert seed_spans == reference_seed_spans(row["text"])
        for _, start, end in set(spans) - set(seed_spans):
            assert all(
                end <= seed_span[1] or seed_span[2] <= start for seed_span in seed_spans
            )


def test_bootstrapping_discovers_new_identifiers_from_seeds(spark):
    lines = [f"Reach me at user{i}@example.com" for i in range(80)]
    # The first pattern extracts these values, which then provide support for a second pattern.
    lines += [
        f"{prefix} 555 01{i:02d}"
        for i in range(9)
        for prefix in ("reach me at", "my pager:")
    ]
    lines += ["my pager: user0@example.com"] * 3
    lines += [f"my pager: +1 555 010 9{i:03d}" for i in range(7)]
    lines += ["my pager: PG-77-12345", "elsewhere too PG-77-12345"]
    # Order numbers are rarely PII; duplicates of one seed match must not make the pattern reliable.
    lines += [f"order number {90000 + i}" for i in range(9)] + [
        "order number 10.1.1.1"
    ] * 99
    texts = (
        f"{generate_text(i, 5)} {line}\n{generate_text(-i, 5)}"
        for i, line in enumerate(lines)
    )
    docs_df = make_docs_df(spark, list(enumerate(texts)))

    def discover_identifiers(iterations: int) -> list[str]:
        rows = records(pii.find_personal_data(docs_df, pii.BootstrapConfig(iterations)))
        spans = [(row["text"], span) for row in rows for span in row["pii_spans"]]
        return sorted(
            t[s["start"] : s["end"]]
            for t, s in spans
            if s["kind"] == pii.DISCOVERED_KIND
        )

    first_iteration_values = sorted([f"555 01{i:02d}" for i in range(9)] * 2)
    assert discover_identifiers(1) == first_iteration_values
    assert discover_identifiers(3) == first_iteration_values + ["PG-77-12345"] * 2


def test_reliable_patterns_extract_short_identifiers(spark):
    # The addresses and usernames are synthetic.
    cases = {
        f"reach me at user{i}@example.com": "reach me at [EMAIL]" for i in range(40)
    }
    cases |= {
        f"reach me at {v}": "reach me at [IDENTIFIER]"
        for v in ("jdoe42", "PG-1234", "5")
    }
    cases |= {
        "jdoe42 closed PG-1234 in 5 days": "[IDENTIFIER] closed [IDENTIFIER] in 5 days"
    }
    # Short values also lower a pattern's precision, so a few IPs do not make this one reliable.
    cases |= {f"see page 10.0.0.{i}": "see page [IP]" for i in range(9)}
    cases |= {
        text: text for text in ("an mp3 file", *(f"see page {i}" for i in range(20)))
    }
    rows = records(
        pii.redact_personal_data(make_docs_df(spark, list(enumerate(cases))))
    )
    assert {row["doc_id"]: row["text"] for row in rows} == dict(
        enumerate(cases.values())
    )


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "é😀 ann@example.com, 10.0.0.1": "é😀 [EMAIL], [IP]",
        "+30569309025904 is both": "[PHONE] is both",
        "10.0.0.1@example.com.": "[EMAIL].",
        "a@b.c " * 300: "[EMAIL] " * 300,
    }
    docs_df = make_docs_df(
        spark, [*((None, text) for text in cases), *make_edge_case_docs()]
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(-1))
    result_df = pii.redact_personal_data(docs_df)
    assert_no_python_udfs(result_df)
    rows = records(result_df)
    assert_extra_columns_preserved(rows)
    assert result_df.columns == docs_df.columns
    expected = [(None, text, len(text)) for text in cases.values()]
    expected += [(*doc, -1) for doc in make_edge_case_docs()]
    assert_same_rows(
        [(row["doc_id"], row["text"], row["n_chars"]) for row in rows], expected
    )


def test_handles_empty_input(spark):
    assert pii.redact_personal_data(make_docs_df(spark, [])).collect() == []
